"""Tests for language identification from text, markup and URL. All pages are synthetic."""

from __future__ import annotations

import pandas as pd
import pytest

from gridtally.llm import queries
from gridtally.llm.language import identify_languages
from gridtally.llm.language_model import LanguageModel
from tests.llm.corpus import with_conflicting_columns

TEXTS = {
    "de": "der schnelle fuchs springt über den müden hund und läuft schön durch die nacht",
    "en": "the quick fox jumps over the lazy dog and then walks through the night with them",
    "fr": "le renard très rapide saute sur le chien fatigué et été après dans la forêt",
}


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id string, url string, html string")


def make_page_html(lang: str, declared: str | None = None) -> str:
    return f"<html lang='{declared or lang}'><p>{TEXTS[lang]}</p></html>"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *TEXTS.items(),
        ("EN-gb", TEXTS["en"]),
        (None, TEXTS["de"]),
        ("", "x"),
        ("fr", None),
    ]
    return LanguageModel.fit(
        with_conflicting_columns(
            spark.createDataFrame(rows, "lang string, text string")
        )
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    unbroadcast, model
):
    background = [
        (f"https://big.example.com/{n}", make_page_html("en")) for n in range(300)
    ]
    background += [
        (f"http://site{n % 20}.example{n % 20}.de/", make_page_html("de"))
        for n in range(40)
    ]
    background += [("https://paris.example.com/", make_page_html("fr"))] * 20
    background += [
        (f"https://shop{n}.boulangerie.co.uk/", make_page_html("fr")) for n in range(20)
    ]
    background += [(f"https://firm{n}.co.uk/", make_page_html("en")) for n in range(60)]
    boilerplate = (
        f"<script>'</p>{TEXTS['en']}'</script><nav><a>{TEXTS['en']}</a></nav>" * 3
    )
    cases = [
        (
            "de: text over markup and host",
            "https://big.example.com/",
            make_page_html("de", declared="en"),
        ),
        (
            "fr: no scripts or menus",
            None,
            f"{boilerplate}<p>&eacute;t&#233; apr&egrave;s for&ecirc;t",
        ),
        ("de: markup", None, '<HTML xml:lang="DE-at"><p>12 34</p>'),
        ("fr: meta tag", "", '<meta content="fr" http-equiv="Content-Language">'),
        ("fr: host over domain", "HTTPS://me@Paris.Example.com:8080/a?b", ""),
        ("fr: domain over suffix", "https://new.boulangerie.co.uk/", None),
        ("en: suffix of two labels", "https://unseen.co.uk/", None),
        ("de: suffix", "unseen.de/path", "<html lang='xx'>"),
        (
            "en: all pages",
            "::: not an address",
            "<" * 50_000 + "<nav>" * 20_000 + "<!--",
        ),
        ("de: end of a long page", None, "<p>1</p>" * 100_000 + TEXTS["de"]),
    ]
    pages = with_conflicting_columns(
        make_pages_df(unbroadcast, [*((None, *row) for row in background), *cases])
    )
    rows = identify_languages(pages, model).collect()
    assert len(rows) == len(background) + len(cases)
    assert {r.page_id: r.lang for r in rows if r.page_id} == {
        name: name[:2] for name, *_ in cases
    }
    for row in rows:
        assert sum(row.probabilities.values()) == pytest.approx(1)
        assert row.confidence == row.probabilities[row.lang]


def test_page_is_excluded_from_its_own_prior(spark, model):
    page_df = make_pages_df(spark, [("1", "https://example.com/", "<p>de</p>")])
    (row,) = identify_languages(page_df, model).collect()
    (log_likelihoods,) = page_df.select(
        model.log_likelihoods(page_df.html.substr(4, 2))
    ).first()
    likelihoods = pd.Series(log_likelihoods, model.languages).rpow(2.718281828459045)
    assert row.probabilities == pytest.approx(
        (likelihoods / likelihoods.sum()).to_dict()
    )


def test_handles_ties_empty_input_and_untrained_model(spark, model):
    null_page_df = make_pages_df(spark, [(None, None, None)])
    (row,) = identify_languages(null_page_df, model).collect()
    assert (row.lang, row.text_lang, row.declared_lang, row.host) == (
        "de",
        None,
        None,
        None,
    )
    assert identify_languages(make_pages_df(spark, []), model).isEmpty()
    untrained = LanguageModel.fit(spark.createDataFrame([], "lang string, text string"))
    assert identify_languages(null_page_df, untrained).first().probabilities == {
        "und": 1
    }


def test_accuracy_on_sample_pages_and_held_out_documents(spark, sample_dir):
    predictions = queries.languages(spark, sample_dir).drop("probabilities")
    predictions = predictions.where(
        f"doc_id IS NULL OR {queries.IS_HELD_OUT}"
    ).toPandas()
    pages = pd.read_parquet(f"{sample_dir}/pages.parquet").merge(
        predictions, how="left"
    )
    # The URL path is not a model input, so its language segment can serve as ground truth.
    labels = pages.url.str.extract("/([a-z]{2})/")[0]
    assert (pages.lang == labels).mean() >= (pages.text_lang == labels).mean() >= 0.98
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet").merge(
        predictions, on="doc_id"
    )
    assert (docs.lang_x == docs.lang_y).mean() >= 0.95
