"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Strict rules produce the base spans. Looser generators propose more candidates, such as national
phone numbers, short card numbers, IPv6 and obfuscated addresses, which boosted trees classify by
format and context. Everything runs per row in built-in SQL, with no Python on the executors and
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.expressions import literal
from gridtally.llm.frames import unpack_row_columns
from gridtally.llm.pii_examples import generate_synthetic_examples
from gridtally.llm.pii_formats import PII_KINDS, RULES
from gridtally.llm.pii_model import PiiModel, fit_pii, found, with_hints
from gridtally.llm.spans import replace_spans, with_span_coverage


def find_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Add the PII ``spans`` found in each row's full text, sorted by start offset.

    A span has a ``kind``, ``start`` and exclusive ``stop`` in code points, a ``score``, and
    ``is_base``. Base spans are always kept and score 1. Any other span is dropped if another span
    contains it; among identical spans, the base span or the first generator's is kept. If no
    ``model`` trained on your own annotated texts is given, one is fitted to the built-in formats.

    A null or empty text has no spans. Rows are processed independently, so duplicate rows get
    identical spans. Other columns don't affect the result.
    """
    model = model or fit_pii(generate_synthetic_examples(docs.sparkSession))
    base_spans = [found(rule, "row.text", score="1D", is_base="true") for rule in RULES]
    model_spans = (
        f"transform({model.accepted('row.text')},"
        " s -> struct(s.kind, s.start, s.stop, s.score, false AS is_base))"
    )
    filter_expr = "filter(ordered, (s, nth) -> s.is_base OR s.stop > covered[nth])"
    spans = with_span_coverage(
        f"concat({', '.join(base_spans)}, {model_spans})", filter_expr
    )
    rows = with_hints(docs.selectExpr("struct(*) AS row"), "row.text")
    return rows.select(unpack_row_columns(docs, spans=F.expr(spans)))


def redact_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Run :func:`find_pii` and replace each span in ``text`` with its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first. A null text stays null.
    """
    redacted = replace_spans("text", "spans", "'<' || upper(s.kind) || '>'")
    return find_pii(docs, model).withColumn("text", F.expr(redacted))


def format_spans(spans: str) -> Column:
    """Format spans as comma-separated ``kind:start:stop``, in ``PII_KINDS`` then start order."""
    label = "concat_ws(':', s.kind, s.start, s.stop) AS label"
    sort_struct = f"struct(array_position({literal(PII_KINDS)}, s.kind), s.start, s.stop, {label})"
    return F.expr(
        f"array_join(sort_array(transform({spans}, s -> {sort_struct})).label, ',')"
    )
