"""Queries that run the corpus operators on an input directory, with production settings.

The directory holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``, ``toxic``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings``
(``vec_id``, ``embedding``), each as ``<name>.parquet``. Results contain digests instead of texts
and tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.expressions import aliased_exprs
from gridtally.llm.embedding_dedup import cluster_embeddings
from gridtally.llm.frames import word_count
from gridtally.llm.language import (
    extract_document_evidence,
    fuse_evidence,
    extract_page_evidence,
)
from gridtally.llm.language_model import LanguageModel
from gridtally.llm.lines import dedup_lines
from gridtally.llm.mixing import cyclic_weights, plan_mix
from gridtally.llm.neighbours import nearest_neighbours
from gridtally.llm.packing import pack_documents
from gridtally.llm.pii import find_pii, format_spans
from gridtally.llm.pii_formats import PII_KINDS
from gridtally.llm.quality import fit_quality
from gridtally.llm.simhash import cluster_by_simhash
from gridtally.llm.tokens import read_vocabulary
from gridtally.llm.toxicity import ToxicityModel, fit_toxicity
from gridtally.sources.scratch import materialize

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = {"budget_share": 1.5, "max_copies": 2}
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
# A quarter of the documents is held out from training for evaluation.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 4 = 2"

# By default an Arrow batch of texts can reach 64 MB, and each task holds several off-heap copies.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table, setting a small Arrow batch size unless the session already has one."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "2m")
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan how many words to take from each document for a mix of 150% of the corpus size.

    Each document is used at most twice. Source weights cycle through 3, 1 and 2.
    """
    docs = read_table(spark, input_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    plan = plan_mix(
        sizes, cyclic_weights(SOURCE_WEIGHTS), size=F.col("size"), **MIX_SETTINGS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def simhash_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and cluster (Hamming distance up to 3)."""
    clusters = cluster_by_simhash(read_table(spark, input_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def line_dedup_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's count of dropped duplicate lines and its remaining text's SHA-256."""
    deduped_df = dedup_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    digest = "sha2(coalesce(text, ''), 256) AS kept_sha256"
    return deduped_df.selectExpr("doc_id", "n_lines", "n_dropped", digest)


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search for the top 20 inner-product neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, input_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def pii_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's PII spans, with per-kind counts and the SHA-256 of its base spans."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    count_template = "bigint(size(filter(spans, s -> s.is_base AND s.kind = '{}')))"
    return find_pii(docs).select(
        "doc_id",
        *aliased_exprs(
            **{f"n_{kind}": count_template.format(kind) for kind in PII_KINDS}
        ),
        F.sha2(format_spans("filter(spans, s -> s.is_base)"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    return fit_toxicity(
        read_table(spark, input_dir, "documents"),
        _read_training_labels(spark, input_dir),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and whether it is at least 0.3."""
    score = toxicity_model(spark, input_dir).score(F.col("text"))
    return _predict_labels(
        read_table(spark, input_dir, "documents"), score, TOXICITY_THRESHOLD
    )


def languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the language of every web page (``page_id``) and document (``doc_id``).

    Text likelihoods are learned from the documents that are not held out. A document has no markup
    or URL, so its prediction uses only its text and the languages of the other documents.
    """
    docs, pages = (
        read_table(spark, input_dir, name) for name in ("documents", "pages")
    )
    model = LanguageModel.fit(docs.filter(f"NOT ({IS_HELD_OUT})"))
    evidence_df = extract_page_evidence(pages, model).unionByName(
        extract_document_evidence(docs, model), True
    )
    return fuse_evidence(evidence_df, model.languages)


def embedding_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's neighbour count and cluster at a cosine similarity of at least 0.9."""
    return cluster_embeddings(
        read_table(spark, input_dir, "embeddings"), min_cosine=0.9
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it is at least 0.7.

    Only positive labels are used. The other documents are treated as unlabelled.
    """
    docs = read_table(spark, input_dir, "documents")
    positive_labels = _read_training_labels(spark, input_dir).filter("quality = 1")
    model = fit_quality(docs.filter(f"NOT ({IS_HELD_OUT})"), positive_labels)
    return _predict_labels(docs, model.score(F.col("text")), QUALITY_THRESHOLD)


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document piece's position in 2048-token sequences and its token ids' CRC-32."""
    pieces = pack_documents(
        read_table(spark, input_dir, "documents"), read_vocabulary()
    )
    digest = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", digest, "sequence_id", "offset"
    )


def _read_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", F.expr(IS_HELD_OUT).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
