"""Exception types that callers may want to handle separately."""


class CheckFailedError(RuntimeError):
    """A data-quality check failed in strict mode."""


class NoTrainingDataError(ValueError):
    """No training samples are available."""


class NotTrainedError(RuntimeError):
    """A model was used or saved before it was trained."""


class InvalidModelError(ValueError):
    """A saved model is incomplete or was trained for a different task."""
