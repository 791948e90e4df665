"""Prebuilt corpus jobs for a data directory with ``documents``, ``labels`` and ``embeddings``.

Each job applies one operator to a full table and reports digests in place of long outputs, so that
runs are easy to compare.
"""

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesluice.llm import secret_scan
from lakesluice.llm.byte_bpe import Vocabulary, decode_tokens, encode_texts
from lakesluice.llm.jaccard_join import JaccardJoin, find_jaccard_components
from lakesluice.llm.licences import scan_licences, train_licence_model
from lakesluice.llm.mixing import mix_sources
from lakesluice.llm.quality.chain import LinearChainCRF
from lakesluice.llm.quality.classifier import (
    QUALITY_THRESHOLD,
    score_quality,
    train_quality_model,
)
from lakesluice.llm.repeated_passages import remove_repeated_passages
from lakesluice.llm.support.texts import sanitise_text
from lakesluice.llm.token_counts import count_tokens
from lakesluice.llm.top_k import quantise, top_inner_products

CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.read(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def rotating_weights(sources: list[str | None]) -> list[int]:
    return list(islice(cycle((3, 1, 2)), len(sources)))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> LinearChainCRF:
    """Train a quality model on the documents in ``data_dir``, which its labels refer to."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind, known-pattern span digest, and all spans."""

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda f: f.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    known_pattern_secrets = F.filter("secrets", lambda f: f.kind != secret_scan.NOVEL)
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)),
        F.sha2(secret_scan.format_spans(known_pattern_secrets), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans(F.col("secrets")).alias("spans"),
        count_secrets(secret_scan.NOVEL),
        F.array_max("secrets.novelty").alias("greatest_novelty"),
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts.

    Also reports whether it exceeds the context window, and how many characters fit.
    """
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return count_tokens(
        read_table(spark, data_dir, "documents"), model_path, CONTEXT_TOKENS
    ).select(
        "doc_id",
        F.octet_length(sanitise_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "chars_in_budget",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and removed word counts, and a digest of the remaining text.

    Words are removed if they are part of a 50-word passage that occurs in an earlier document.
    """
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's confirmed licence families and paragraph-level findings."""
    scanned = scan_licences(
        read_table(spark, data_dir, "documents"), train_licence_model(spark)
    )
    return scanned.select("doc_id", "licences", "findings")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a mix sized at 150% of the corpus.

    Source weights cycle through 3, 1, 2.
    """
    return mix_sources(
        read_table(spark, data_dir, "documents"), rotating_weights
    ).taken()


def byte_bpe_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, and digests of its token ids and decoded bytes."""
    vocabulary = load_byte_vocabulary(tokenizer_dir)
    token_ids = F.col("token_ids")
    # to_json serialises numbers about twice as fast as a cast followed by array_join.
    ids_csv = F.replace(F.replace(F.to_json(token_ids), F.lit("[")), F.lit("]"))
    encoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 3-word shingle count and component at a Jaccard threshold of 0.9."""
    join = JaccardJoin(shingle_words=3, min_percent=90)
    return find_jaccard_components(read_table(spark, data_dir, "documents"), join)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_corpus_quality_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )
