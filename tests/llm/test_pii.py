"""Tests for PII span detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest

from gridtally.llm import queries
from gridtally.llm.pii import find_pii, redact_pii
from gridtally.llm.pii_examples import generate_synthetic_examples
from gridtally.llm.pii_formats import PII_KINDS
from gridtally.llm.pii_model import fit_pii
from tests.llm.brute_force import find_base_pii_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

REDACTIONS = {
    "😀 mail ann.lee@mail.example.com, or 10.0.0.255.": "😀 mail <EMAIL>, or <IP>.",
    "pay 4111 1111 1111 1111 now": "pay <CARD> now",
    "+1 (202) 555-0143 4111111111111111": "<PHONE> <CARD>",
    "ring (202) 555-0143 today": "ring <PHONE> today",
    "Tel. 020 7946 0958": "Tel. <PHONE>",
    "Amex card 378282246310005.": "Amex card <CARD>.",
    "write to ann [at] example [dot] org soon": "write to <EMAIL> soon",
    "seen from 2001:db8:85a3::8a2e:370:7334 twice": "seen from <IP> twice",
}
NON_PII_TEXTS = [
    "On 2021-03-14 15:09:26 it cost 1,299,000,000 in all, or 12.345.678 elsewhere.",
    "Order 4829104857 has ISBN 978-3-161-48410-0 and needs version 3.12.1.",
    "The war (1914-1918) ended; pi is 3.14159265, and std::vector is at docs.example.com.",
    "Neither 999.999.999.999 nor 1.2.3.400 nor 4111 1111 1111 1112 is valid.",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_synthetic_examples(spark))


def format_spans(spans) -> str:
    return ",".join(f"{kind}:{start}:{stop}" for kind, start, stop in spans)


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        *"0129 .-+@(a😀\n",
        "255",
        "256",
        "007",
        "1.2.",
        "a@b.c",
        "4111 1111 ",
        "+49 30 1234",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *REDACTIONS,
        "a@b.c_d@e.f",
        "0" * 40 + "1.2.3.4",
        "1.2.3.4.5.6.7.8",
    ]
    rows = find_pii(documents(spark, enumerate(texts)), model).collect()
    assert {span.kind for row in rows for span in row.spans if span.is_base} == set(
        PII_KINDS
    )
    for row in rows:
        assert sorted(s[:3] for s in row.spans if s.is_base) == sorted(
            find_base_pii_spans(row.text)
        )


def test_model_redacts_pii_missed_by_rules_and_preserves_non_pii(spark, model):
    texts = [*REDACTIONS, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts * 2])
    )
    rows = redact_pii(docs.selectExpr("*", "1 AS spans"), model).collect()
    assert [row.text for row in rows] == [
        REDACTIONS.get(text, text) for text in texts * 2
    ]
    assert_conflicting_columns_preserved(rows)


def test_precision_and_recall_on_unseen_examples(spark, model):
    examples = generate_synthetic_examples(spark, 2000, seed=7).withColumnRenamed(
        "spans", "truth"
    )
    rows = list(enumerate(find_pii(examples, model).collect()))
    predicted_spans = {(i, *span[:3]) for i, row in rows for span in row.spans}
    true_spans = {(i, *span) for i, row in rows for span in row.truth}
    assert len(predicted_spans & true_spans) >= 0.98 * len(true_spans)
    # Base spans are kept even if they are false positives, so measure precision on model-added spans.
    model_spans = {
        (i, *span[:3]) for i, row in rows for span in row.spans if not span.is_base
    }
    assert (
        len(model_spans & true_spans) >= 0.98 * len(model_spans) > 0.5 * len(true_spans)
    )


def test_handles_long_repetitive_text_and_thousands_of_spans(spark, model):
    runs = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "1 " * 100_000,
        "+1" + " " * 200_000,
        "a:" * 90_000,
    ]
    texts = [*runs, "x@" + "a." * 100_000 + "b", "é 10.0.0.1 or " * 5000]
    texts.append(generate_text(0, 99_000) + " a@b.c")
    rows = redact_pii(documents(spark, enumerate(texts)), model).collect()
    assert [sum(span.is_base for span in row.spans) for row in rows] == [
        0,
        0,
        0,
        0,
        0,
        1,
        5000,
        1,
    ]
    assert rows[6].text == "é <IP> or " * 5000


def test_untrained_model_falls_back_to_rules_and_handles_empty_input(spark):
    untrained = fit_pii(generate_synthetic_examples(spark, 0))
    docs = documents(spark, [(1, "Tel. 020 7946 0958, a@b.c")])
    assert redact_pii(docs, untrained).first().text == "Tel. 020 7946 0958, <EMAIL>"
    assert redact_pii(documents(spark, []), untrained).isEmpty()


def test_report_runs_in_jvm_without_shuffle(spark, sample_dir, sample_texts):
    report = queries.pii_report(spark, sample_dir)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
    rows = report.collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        base_spans = find_base_pii_spans(sample_texts[row.doc_id])
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in base_spans) for kind in PII_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        )
        assert all(format_spans([span]) in row.spans.split(",") for span in base_spans)
