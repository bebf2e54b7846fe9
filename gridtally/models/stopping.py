"""Early stopping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass


def best_epoch(losses: Sequence[float]) -> int:
    """Return the index of the lowest validation loss, choosing the earliest on ties."""
    return min(range(len(losses)), key=losses.__getitem__)


@dataclass(frozen=True)
class EarlyStopping:
    """Stop after ``max_epochs``, or after ``patience`` consecutive epochs without improvement."""

    max_epochs: int
    patience: int

    def is_due(self, losses: Sequence[float]) -> bool:
        """Return whether training should stop, given the validation loss of every epoch so far."""
        if not losses:
            return False
        epochs_since_best = len(losses) - 1 - best_epoch(losses)
        return len(losses) >= self.max_epochs or epochs_since_best >= self.patience
