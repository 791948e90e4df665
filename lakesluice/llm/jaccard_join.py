"""An exact, size-aware Jaccard self-join on word shingles.

1. *Prefix filtering.* Under any global shingle order, two matching sets share two of their first
   ``size - ceil(threshold * size) + 2`` shingles. The order used here selects a fraction of all
   shingles by hash and sorts those by ascending document frequency. Shingles unique to one set
   cannot match, so most documents end up with an empty prefix and are pruned.
2. *Candidate generation.* Light (small) sets enumerate the two-element subsets of their prefix and
   join on those. Heavy (large) sets have too many subsets, so they join through an inverted index
   of prefix shingles instead. The size boundary between the two minimises the estimated cost.
3. *Verification* scans the inverted lists of the candidates' full shingle sets.

Identical sets are deduplicated to their smallest id before the join. Shingles are compared by
64-bit hashes. The light/heavy split follows Deng, Tao and Li, "Overlap Set Similarity Joins with
Theoretical Guarantees".
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesluice.functions.columns import quoted_col
from lakesluice.llm.support import parcels
from lakesluice.llm.support.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)
from lakesluice.llm.support.neighbours import (
    BLOCK_BYTES,
    Candidates,
    build_neighbourhoods,
)
from lakesluice.llm.support.overlaps import compute_overlaps
from lakesluice.llm.support.repeats import deduplicate_texts
from lakesluice.llm.support.tables import materialise
from lakesluice.llm.support.texts import (
    with_text_annotations,
    select_id_and_text,
    utf8_bytes,
)
from lakesluice.llm.support.words import split_words, window_hashes
from lakesluice.storage import temporary_work_dir

_SHINGLE_COUNT_DTYPE = np.dtype(
    [("shingle", "<u8"), ("holders", "<i8"), ("home", "<i4")]
)
_SHINGLE_SET_SCHEMA = "row_id long, doc_id long, n_shingles long, digest binary, prefix array<long>, n_common long"
# Shuffling one signature costs about as much as shuffling this many shingles of a set.
_SIGNATURE_COST = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Documents match if their Jaccard similarity is at least ``min_percent``.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased. A text with
    fewer words is treated as a single shingle. The other settings only affect performance:
    ``boundary`` overrides the maximum light set size, and the byte sizes limit the data per task.
    """

    shingle_words: int = 5
    min_percent: int = 80
    boundary: int | None = None
    bucket_bytes: int = parcels.BUCKET_BYTES
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent from 51 to 100"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(pc.ascii_lower(texts))
        n = self.shingle_words
        hashes, sets = words.hashes(), []
        shingles = window_hashes(hashes, n)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < n:
                sets.append(window_hashes(hashes[start:end], end - start))
            else:
                doc_shingles = np.sort(shingles[start : end - n + 1])
                sets.append(
                    doc_shingles[
                        np.concatenate(([True], doc_shingles[1:] != doc_shingles[:-1]))
                    ]
                )
        return sets

    def prefix_length(self, size):
        return size * (100 - self.min_percent) // 100 + 2

    def heads(self, texts: pa.Array) -> list:
        """Return each set's size, digest and head (the shingles its prefix is selected from)."""
        hash_cutoff = np.uint64(2**64 * (115 - self.min_percent) // 100)
        sets = self.sets(texts)
        heads = [
            s[: max(s.searchsorted(hash_cutoff), self.prefix_length(len(s)))].tobytes()
            for s in sets
        ]
        return [
            [len(s) for s in sets],
            [xxhash.xxh3_128_digest(s) for s in sets],
            heads,
        ]

    def similarities(
        self, probe_sets: list[bytes], build_sets: list[bytes]
    ) -> np.ndarray:
        left, right = (
            [np.frombuffer(s, np.uint64) for s in side]
            for side in (probe_sets, build_sets)
        )
        intersection = compute_overlaps(left, right)
        union = (
            np.add.outer([len(s) for s in left], [len(s) for s in right]) - intersection
        )
        return np.where(
            100 * intersection >= self.min_percent * union, intersection / union, -1
        )


def find_jaccard_components(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component. A null, empty or blank
    text has no shingles and no matches. Rows that share an id are treated as one document with
    their matches combined. Rows with a null id are excluded from the join and get a null component.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    with temporary_work_dir(docs.sparkSession, "jaccard") as work_dir:
        texts = deduplicate_texts(
            select_id_and_text(docs, id_column, text_column), work_dir
        )
        sets, candidates = _generate_candidates(texts.rows, join, work_dir)
        sizes = texts.for_every_row(sets.select("row_id", "doc_id", "n_shingles"))
        joined = sizes.join(
            candidates.components().toDF("doc_id", "least"), "doc_id", "left"
        )
        component = F.coalesce("least", "doc_id").alias("component_id")
        return materialise(joined.select("doc_id", "n_shingles", component))


def find_jaccard_pairs(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs, collapsing identical shingle sets to one representative.

    Returns ``(doc_id, representative_id)``, which maps each document with shingles to the smallest
    id with the same set, and ``(left_id, right_id, similarity)`` between those representatives.
    Edge cases are handled as in ``find_jaccard_components``.
    """
    with temporary_work_dir(docs.sparkSession, "jaccard") as work_dir:
        texts = deduplicate_texts(
            select_id_and_text(docs, id_column, text_column), work_dir
        )
        _, candidates = _generate_candidates(texts.rows, join, work_dir)
        pairs = candidates.links().withColumnRenamed("score", "similarity")
        return materialise(candidates.copies), materialise(pairs)


def drop_near_duplicates(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id per connected component, plus all rows with a null id.

    A null, empty or blank text forms its own component. If several rows share the smallest id, the
    same text is kept on every run. All columns are returned unchanged. Empty input returns an empty
    DataFrame.
    """
    with temporary_work_dir(docs.sparkSession, "jaccard") as work_dir:
        texts = deduplicate_texts(
            select_id_and_text(docs, id_column, text_column), work_dir
        )
        _, candidates = _generate_candidates(texts.rows, join, work_dir)
        duplicates = materialise(candidates.components().select("node"))
    rows = docs.select(
        quoted_col(id_column).cast("long").alias("node"), F.struct("*").alias("row")
    )
    id_window = Window.partitionBy("node").orderBy(
        F.xxhash64(F.col("row")[text_column])
    )
    ranked = rows.filter("node IS NOT NULL").withColumn(
        "number", F.row_number().over(id_window)
    )
    deduplicated = ranked.filter("number = 1").join(duplicates, "node", "left_anti")
    return deduplicated.select("row.*").union(
        docs.filter(quoted_col(id_column).isNull())
    )


def _generate_candidates(
    texts: DataFrame, join: JaccardJoin, work_dir: str
) -> tuple[DataFrame, Candidates]:
    sets = materialise(_compute_prefixes(texts, join), work_dir)
    valid_sets = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "prefix", "n_common")
    ]
    distinct_sets = valid_sets.groupBy("digest").agg(
        F.min("doc_id").alias("representative_id"),
        F.min_by("row_id", "doc_id").alias("node"),
        *first_aggs,
    )
    distinct_sets = materialise(distinct_sets, work_dir)
    representatives = valid_sets.join(distinct_sets, "digest").select(
        "doc_id", "representative_id"
    )

    candidate_sets = distinct_sets.filter(F.size("prefix") >= 2)
    boundary = (
        choose_size_boundary(candidate_sets) if join.boundary is None else join.boundary
    )
    members = build_neighbourhoods(
        _build_signatures(candidate_sets, boundary, join), work_dir, join.block_bytes
    )
    candidate_texts = texts.withColumnRenamed("row_id", "node").join(
        members, "node", "left_semi"
    )
    full_sets = with_text_annotations(
        candidate_texts,
        "text",
        lambda t: [[s.tobytes() for s in join.sets(t)]],
        "value binary",
    )
    values = materialise(full_sets.select("node", "doc_id", "value"), work_dir)
    return sets, Candidates(
        representatives, members, values, join.similarities, work_dir, join.block_bytes
    )


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the maximum light set size that minimises the total estimated cost.

    A light set costs one signature per subset. A heavy set costs one signature per inverted list,
    plus an extra shuffle of the full set for each of its ``n_common`` prefix shingles that also
    occur in unrelated sets.
    """
    prefix_length = F.size("prefix").cast("double")
    light_cost = prefix_length * (prefix_length - 1) / 2 * _SIGNATURE_COST
    heavy_cost = prefix_length * _SIGNATURE_COST + F.col("n_common") * F.col(
        "n_shingles"
    )
    # Four size bins per power of two, so at most 256 rows are collected to the driver.
    size_bin = F.floor(F.pow(2, F.ceil(4 * F.log2("n_shingles")) / 4))
    bins = sorted(sets.groupBy(size_bin).agg(F.sum(light_cost - heavy_cost)).collect())
    extra_costs = accumulate((cost_delta for _, cost_delta in bins), initial=0)
    return min(zip(extra_costs, [0, *(size for size, _ in bins)]))[1]


def _build_signatures(sets: DataFrame, boundary: int, join: JaccardJoin) -> DataFrame:
    size = F.col("n_shingles")
    empty_array = F.array().cast("array<long>")
    prefix_tail = F.slice("prefix", F.col("at") + 2, F.size("prefix"))
    # The largest light sets can match heavy sets, so add them to the inverted index too.
    is_indexed = 100 * size > join.min_percent * boundary
    second_shingles = F.concat(
        F.when(size <= boundary, prefix_tail).otherwise(empty_array),
        F.when(is_indexed, F.array("first")).otherwise(empty_array),
    )
    subset = F.least("first", "second"), F.greatest("first", "second")
    return (
        sets.select("*", F.posexplode("prefix").alias("at", "first"))
        .withColumn("second", F.explode(second_shingles))
        .select(
            F.xxhash64(*subset).alias("signature"),
            "node",
            (8 * size).alias("bytes"),
            (-F.size("prefix")).alias("oddness"),
        )
    )


def _compute_prefixes(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Compute each set's prefix, with one frequency lookup per distinct shingle per bucket."""
    num_buckets = parcels.count_buckets(texts, join.bucket_bytes)
    heads = with_text_annotations(
        texts, "text", join.heads, "n_shingles long, digest binary, head binary"
    )
    bucketed = parcels.assign_buckets(heads.drop("text"), num_buckets)
    partial_counts = bucketed.groupBy("bucket").applyInArrow(
        lambda rows: _emit_shingle_counts(rows, num_buckets),
        parcels.PACKED_RECORDS_SCHEMA,
    )
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_shingle_counts, parcels.PACKED_RECORDS_SCHEMA
    )
    return parcels.with_replies(bucketed, global_counts).applyInArrow(
        lambda rows, received: _build_rarest_first_prefixes(rows, received, join),
        _SHINGLE_SET_SCHEMA,
    )


def _get_head_shingles(bucket_rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(bucket_rows["head"].combine_chunks())
    return data.view(np.uint64), offsets // 8


def _emit_shingle_counts(bucket_rows: pa.Table, num_buckets: int) -> pa.Table:
    shingles, doc_freqs = np.unique(
        _get_head_shingles(bucket_rows)[0], return_counts=True
    )
    counts = parcels.build_records(
        _SHINGLE_COUNT_DTYPE, shingles, doc_freqs, bucket_rows["bucket"][0].as_py()
    )
    return parcels.pack(counts, (shingles % num_buckets).astype(np.int32))


def _aggregate_shingle_counts(received: pa.Table) -> pa.Table:
    counts = parcels.unpack(received, _SHINGLE_COUNT_DTYPE)
    order = np.argsort(counts["shingle"])
    starts, lengths = find_runs(counts["shingle"][order])
    counts["holders"][order] = np.repeat(
        np.add.reduceat(counts["holders"][order], starts), lengths
    )
    shared = counts[counts["holders"] > 1]
    return parcels.pack(shared, shared["home"])


def _build_rarest_first_prefixes(
    bucket_rows: pa.Table, received: pa.Table, join: JaccardJoin
) -> pa.Table:
    """Build each set's prefix in ascending document frequency order.

    Shingles unique to the set sort first and count towards the prefix length, but are omitted.
    """
    shingles, offsets = _get_head_shingles(bucket_rows)
    counts = parcels.unpack(received, _SHINGLE_COUNT_DTYPE)
    counts = counts[np.lexsort((counts["shingle"], counts["holders"]))]
    rank = (
        pc.index_in(shingles, pa.array(counts["shingle"].copy()))
        .fill_null(-1)
        .to_numpy()
    )
    row, rank = np.divmod(
        np.sort((parent_indices(offsets) << 32 | rank)[rank >= 0]), 1 << 32
    )

    starts = row.searchsorted(np.arange(len(bucket_rows) + 1))
    free_slots = join.prefix_length(bucket_rows["n_shingles"].to_numpy()) - (
        np.diff(offsets) - np.diff(starts)
    )
    in_prefix = np.arange(len(row)) - starts[row] < free_slots[row]
    # The frequency of a set's rarest shared shingle bounds its true matches; any occurrences
    # beyond that come from unrelated sets.
    doc_freqs = counts["holders"][rank]
    n_common = np.bincount(
        row[in_prefix & (doc_freqs > 2 * doc_freqs[starts[row]])],
        minlength=len(bucket_rows),
    )
    prefixes = to_list_array(
        lengths_to_offsets(in_prefix)[starts],
        counts["shingle"][rank[in_prefix]].view(np.int64),
    )
    sets = bucket_rows.select(["row_id", "doc_id", "n_shingles", "digest"])
    return sets.append_column("prefix", prefixes).append_column(
        "n_common", pa.array(n_common)
    )
