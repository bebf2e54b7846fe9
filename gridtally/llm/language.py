"""Language identification for web pages by Bayesian fusion of text, markup and URL evidence.

    P(language | page)  ~  P(text | language) P(declared | language) P(language | URL)

The last two factors are estimated from the input pages by summing their text posteriors. The URL
prior is smoothed hierarchically: all pages, domain suffix, domain, host. Each level excludes the
level below it, and the host excludes the page itself, so no page is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.expressions import is_in, literal, aliased_exprs, over
from gridtally.llm.frames import skew_safe_lookup_join
from gridtally.llm.language_model import LanguageModel, primary_tag
from gridtally.sources.scratch import materialize

# Markup and boilerplate to strip: scripts, styles, comments, navigation, footers and tags.
_MARKUP = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)"
    r"|(nav|footer|aside)\b(?:[^<]++|<(?!/?\2\b))*+</\2\s*>|[a-z/!?][^<>]*+>)"
)
_ROOT_LANGUAGE = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)"""
_META_LANGUAGE = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)"""
)
_HOST = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?/*(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
# The suffix is the last DNS label, or the last two for country-code suffixes such as co.uk.
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)"

# Prior probability that a page's declared language is correct.
_DECLARED_LANGUAGE_ACCURACY = 0.85


def identify_languages(
    pages: DataFrame, model: LanguageModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict the most likely ``lang`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``confidence`` is that language's posterior, and ``probabilities`` maps each language to its
    posterior. ``text_lang``, ``declared_lang`` and ``host`` report the evidence, or null if it is
    missing. ``smoothing`` is the pseudo-count, in pages, of each prior against the level below.

    Null, empty and unparseable values provide no evidence, and a page with no evidence falls back
    to the most common language of the other pages. Ties go to the language that sorts first.
    Duplicate rows are each counted, ids may be null, and other columns are ignored.
    """
    return fuse_evidence(
        extract_page_evidence(pages, model), model.languages, smoothing
    )


def fuse_evidence(
    evidence: DataFrame, languages: list[str], smoothing: float = 5.0
) -> DataFrame:
    """Compute the output of :func:`identify_languages` from page and/or document evidence."""
    id_cols = [name for name in evidence.columns if name.endswith("_id")]
    num_langs = len(languages)
    votes_df = materialize(evidence).withColumn("votes", F.expr(_votes(num_langs)))
    markup_df = materialize(_markup_likelihoods(votes_df, languages, smoothing))
    hosts_df = materialize(_host_priors(votes_df, num_langs, smoothing))
    joined_df = skew_safe_lookup_join(
        skew_safe_lookup_join(votes_df, markup_df, "declared", how="left"),
        hosts_df,
        "host",
    )

    url_prior = _smoothed_vote_shares(
        "host_votes", "votes", "above", num_langs, smoothing
    )
    logits = _per_language_array(
        num_langs, "text[{i}] + ln(coalesce(markup[{i}], 1)) + ln(address[{i}])"
    )
    fused_df = joined_df.withColumn("address", F.expr(url_prior)).withColumn(
        "logits", F.expr(logits)
    )
    fused_df = fused_df.withColumn("posterior", F.expr(_softmax("logits", num_langs)))
    lang_array = literal(languages)
    return fused_df.select(
        *id_cols,
        *aliased_exprs(
            lang=f"{lang_array}[{_argmax('posterior')}]",
            confidence="array_max(posterior)",
            probabilities=f"map_from_arrays({lang_array}, posterior)",
            text_lang=f"IF(array_min(text) < 0, {lang_array}[{_argmax('text')}], NULL)",
            declared_lang="nullif(declared_tag, '')",
            host="nullif(host, '')",
        ),
    )


def extract_page_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract each page's text log-likelihoods (markup stripped), declared language and host.

    ``declared`` is a known language, ``other`` or empty.
    """
    root_lang = f"regexp_extract(html, {literal(_ROOT_LANGUAGE)}, 1)"
    meta_lang = f"regexp_extract(html, {literal(_META_LANGUAGE)}, 1)"
    evidence_df = pages.select(
        "page_id",
        model.log_likelihoods(F.regexp_replace("html", _MARKUP, " ")).alias("text"),
        *aliased_exprs(
            declared_tag=primary_tag(f"coalesce(nullif({root_lang}, ''), {meta_lang})"),
            host=f"btrim(lower(regexp_extract(coalesce(url, ''), {literal(_HOST)}, 1)), '.')",
        ),
    )
    declared = (
        f"IF({is_in('declared_tag', ['', *model.languages])}, declared_tag, 'other')"
    )
    return evidence_df.withColumn("declared", F.expr(declared))


def extract_document_evidence(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract evidence from documents (``doc_id``, ``text``) as pages with no markup or URL."""
    empty_cols = aliased_exprs(
        **dict.fromkeys(("declared_tag", "host", "declared"), "''")
    )
    return docs.select(
        "doc_id", model.log_likelihoods(F.col("text")).alias("text"), *empty_cols
    )


def _markup_likelihoods(
    page_votes: DataFrame, languages: list[str], smoothing: float
) -> DataFrame:
    """Estimate P(declared | language) for each known declared language and for ``other``."""
    num_langs = len(languages)
    mismatch_prob = (1 - _DECLARED_LANGUAGE_ACCURACY) / len(languages)
    likelihoods = [
        f"(votes[{i}] + {smoothing}D * IF(declared = '{language}', {_DECLARED_LANGUAGE_ACCURACY}D, {mismatch_prob}D))"
        f" / (sum(votes[{i}]) {over()} + {smoothing}D)"
        for i, language in enumerate(languages)
    ]
    by_declared = page_votes.filter("declared != ''").groupBy("declared")
    declared_votes_df = by_declared.agg(_sum_votes("votes", num_langs, "votes"))
    return declared_votes_df.selectExpr(
        "declared", f"array({', '.join(likelihoods)}) AS markup"
    )


def _host_priors(page_votes: DataFrame, num_langs: int, smoothing: float) -> DataFrame:
    """Compute each host's vote totals and its leave-one-out prior (``above``) from other hosts."""
    hosts_df = page_votes.groupBy("host").agg(
        _sum_votes("votes", num_langs, "host_votes")
    )
    hosts_df = materialize(
        hosts_df.withColumn("domain", _domain_suffix("host", rf"(?:[^.]+\.)?{_SUFFIX}"))
    )
    domains_df = hosts_df.groupBy("domain").agg(
        _sum_votes("host_votes", num_langs, "domain_votes")
    )
    domains_df = domains_df.withColumn("suffix", _domain_suffix("domain", _SUFFIX))
    suffixes_df = domains_df.groupBy("suffix").agg(
        _sum_votes("domain_votes", num_langs, "suffix_votes")
    )
    suffixes_df = materialize(suffixes_df)
    all_votes = suffixes_df.agg(_sum_votes("suffix_votes", num_langs, "votes")).first()[
        0
    ]

    def update_prior(df: DataFrame, parent_votes: str, child_votes: str) -> DataFrame:
        return df.withColumn(
            "above",
            F.expr(
                _smoothed_vote_shares(
                    parent_votes, child_votes, "above", num_langs, smoothing
                )
            ),
        )

    global_cols = {
        "above": F.lit([1 / num_langs] * num_langs),
        "all_votes": F.lit(all_votes),
    }
    suffixes_df = update_prior(
        suffixes_df.withColumns(global_cols), "all_votes", "suffix_votes"
    )
    domains_df = update_prior(
        skew_safe_lookup_join(domains_df, suffixes_df, "suffix"),
        "suffix_votes",
        "domain_votes",
    )
    domains_df = materialize(domains_df.select("domain", "domain_votes", "above"))
    hosts_df = update_prior(
        skew_safe_lookup_join(hosts_df, domains_df, "domain"),
        "domain_votes",
        "host_votes",
    )
    return hosts_df.select("host", "host_votes", "above")


def _domain_suffix(column: str, pattern: str) -> Column:
    """Extract the longest suffix of a domain name that matches ``pattern``."""
    return F.regexp_extract(column, rf"(?:^|\.)({pattern})$", 1)


def _votes(num_langs: int) -> str:
    """Return a page's soft votes: its text posterior, or zeros if the text gives no evidence."""
    return f"IF(array_min(text) < 0, {_softmax('text', num_langs)}, array_repeat(0D, {num_langs}))"


def _smoothed_vote_shares(
    parent_votes: str, child_votes: str, prior: str, num_langs: int, smoothing: float
) -> str:
    """Return the parent's vote distribution excluding the child, smoothed towards the prior."""
    weights = f"greatest({parent_votes}[{{i}}] - {child_votes}[{{i}}], 0) + {smoothing}D * {prior}[{{i}}]"
    return _normalise(_per_language_array(num_langs, weights))


def _softmax(logits: str, num_langs: int) -> str:
    return _normalise(
        _per_language_array(num_langs, f"exp({logits}[{{i}}] - array_max({logits}))")
    )


def _normalise(weights: str) -> str:
    normalised = "aggregate(w, 0D, (total, x) -> total + x, total -> transform(w, x -> x / total))"
    return f"transform(array({weights}), w -> {normalised})[0]"


def _sum_votes(votes: str, num_langs: int, alias: str) -> Column:
    return F.expr(
        _per_language_array(num_langs, f"coalesce(sum({votes}[{{i}}]), 0)")
    ).alias(alias)


def _argmax(values: str) -> str:
    return f"int(array_position({values}, array_max({values}))) - 1"


def _per_language_array(num_langs: int, template: str) -> str:
    """Build a SQL array by substituting each language index for ``{i}`` in ``template``."""
    return f"array({', '.join(template.format(i=i) for i in range(num_langs))})"
