"""Corpus pipeline: filter, deduplicate, redact, mix and tokenise raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages but the last preserve their input columns, including extra columns of any name. Texts are
never truncated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesluice.llm.byte_bpe import decode_tokens, encode_texts
from lakesluice.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from lakesluice.llm.jobs import (
    load_byte_vocabulary,
    train_corpus_quality_model,
    read_table,
    rotating_weights,
)
from lakesluice.llm.mixing import mix_sources
from lakesluice.llm.quality import keep_good_documents
from lakesluice.llm.secret_scan import redact_secrets
from lakesluice.llm.support.tables import materialise
from lakesluice.llm.support.texts import sanitise_text
from lakesluice.storage import temporary_work_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts, using a model trained on the labels in ``sf_dir``.

    Each row is classified on its full text alone, so duplicate rows get the same result.
    """
    return keep_good_documents(docs, train_corpus_quality_model(spark, sf_dir))


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, from each cluster of near-duplicates.

    Documents are linked when their 5-word shingles have a Jaccard similarity of at least 80%.
    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, JaccardJoin(shingle_words=5, min_percent=80))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``. Rows with no secrets or null text are unchanged."""
    return redact_secrets(docs, length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source's share of the words matches its weight.

    Null is treated as a source. Rows with no words are dropped. Duplicate rows and rows with a
    null id are each counted separately.
    """
    return mix_sources(docs, rotating_weights).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and check whether its token ids decode back to its text.

    Null or empty text produces no tokens. Duplicate rows are kept and extra columns are dropped.
    """
    vocabulary = load_byte_vocabulary()
    return decode_tokens(encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitise_text("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", drop_duplicates),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, materialising each to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_work_dir(spark, "pipeline") as work_dir:
        for _, stage in upstream_stages:
            docs = materialise(stage(spark, docs, sf_dir), work_dir)
        return materialise(final_stage(spark, docs, sf_dir))
