"""Column expressions for label encoding, decoding and numeric binning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.domain import TEMPERATURE_BANDS
from gridtally.functions.expressions import literal


def encode_label(column: str, codes: Mapping[str, int]) -> Column:
    """Map a label to its code, or to null if it is not in ``codes``."""
    cases = " ".join(
        f"WHEN {literal(label)} THEN {code}" for label, code in codes.items()
    )
    return F.expr(f"CASE {column} {cases} END")


def label_to_index(column: str, labels: Sequence[str], start: int = 0) -> Column:
    """Map a label to its index in ``labels``, or to null if it is unknown."""
    return encode_label(
        column, {label: index for index, label in enumerate(labels, start)}
    )


def index_to_label(column: str, labels: Sequence[str]) -> Column:
    """Map a zero-based index to its label, or to null if it is out of range."""
    return F.expr(f"get({literal(labels)}, {column})")


def temperature_band_no(column: str) -> Column:
    """Return the one-based temperature band number, or null if no band matches."""
    cases = " ".join(
        f"WHEN {column} > {low} AND {column} <= {high} THEN {band_no}"
        for band_no, (_, low, high) in enumerate(TEMPERATURE_BANDS, 1)
    )
    return F.expr(f"CASE {cases} END")


def tier_level(percentile: str) -> Column:
    """Bin a percentile into tertiles: 0 up to 1/3, 1 up to 2/3 and 2 above that."""
    return F.expr(f"int({percentile} > 1D / 3) + int({percentile} > 2D / 3)")


def argmax(probabilities: str) -> Column:
    """Return the zero-based index of the first maximum in an array."""
    return F.expr(
        f"int(array_position({probabilities}, array_max({probabilities}))) - 1"
    )
