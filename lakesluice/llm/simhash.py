"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

For each of the 128 bits, every distinct word adds its weight if that bit is set in its hash and
subtracts it otherwise. The more similar two texts are, the fewer fingerprint bits differ.

When split into ``blocks`` blocks, two fingerprints within ``radius`` bits match on at least
``blocks - radius`` whole blocks. Each combination of that many blocks is the key of one lookup
table, so the two fingerprints share a bucket in at least one table.

A large radius needs many tables, so they are never materialised. Tables with the same leading block
share one shuffled copy of each fingerprint, and tasks sort by the remaining blocks locally.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesluice.functions.columns import quoted_col
from lakesluice.llm.support.arrays import parent_indices
from lakesluice.llm.support.components import label_components
from lakesluice.llm.support.neighbours import (
    BLOCK_BYTES,
    Candidates,
    build_neighbourhoods,
)
from lakesluice.llm.support.tables import materialise
from lakesluice.llm.support.texts import with_text_annotations
from lakesluice.llm.support.words import split_words
from lakesluice.storage import temporary_work_dir

BITS = 128
_DIGITS = BITS // 4
# Lookup table from byte value to bit signs: +1 for a set bit, -1 for an unset bit.
_BIT_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
_ROW_BYTES = 64
# Up to this many rows, pairwise comparison is faster than sorting by another block.
_FEW_ROWS = 4_096
_PAIRS_PER_BATCH = 1 << 16


def add_fingerprint(
    docs: DataFrame, text_column: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a column with the SimHash of each full text as 32 hexadecimal digits.

    Case, whitespace and word order are ignored. A weighted sum of zero gives a 0 bit, so null,
    empty and blank texts hash to all zeros. Rows are processed independently without a shuffle,
    including duplicates and rows with null ids. An existing column ``name`` is replaced, and all
    others are preserved. Empty input returns an empty DataFrame.
    """
    return with_text_annotations(
        docs,
        text_column,
        lambda texts: [_compute_fingerprints(texts)],
        f"{name} string",
    )


def _compute_fingerprints(texts: pa.Array) -> list[str]:
    words = split_words(pc.utf8_lower(texts))
    terms, counts = np.unique(
        parent_indices(words.offsets) << 32 | words.codes, return_counts=True
    )
    text_idx, word_idx = np.divmod(terms, 1 << 32)
    # Frequent words tend to be short in any language, so length approximates rarity without
    # needing corpus statistics. Integer weights keep the sums exact.
    rarity = np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), 8) ** 2
    weights = rarity[word_idx] * np.floor(1 + np.log2(counts))

    word_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, word_bytes)), np.uint8)
    bit_sums = [
        np.bincount(text_idx << 8 | byte[word_idx], weights, len(texts) << 8).reshape(
            -1, 256
        )
        @ _BIT_SIGNS
        for byte in hashes.reshape(-1, BITS // 8).T
    ]
    return [row.tobytes().hex() for row in np.packbits(np.hstack(bit_sums) > 0, axis=1)]


def hamming_distance(left: Column, right: Column) -> Column:
    def parse_chunk(fingerprint: Column, offset: int) -> Column:
        return F.conv(F.substring(fingerprint, offset + 1, 8), 16, 10).cast("long")

    return sum(
        F.bit_count(parse_chunk(left, offset).bitwiseXOR(parse_chunk(right, offset)))
        for offset in range(0, _DIGITS, 8)
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


@dataclass(frozen=True)
class HammingSearch:
    """Match fingerprints that differ in at most ``radius`` bits.

    Texts whose weighted word vectors have cosine similarity ``c`` differ in ``128 * acos(c) / pi``
    bits on average. The default radius targets near-duplicates with a similarity of at least 0.97,
    such as when one word in fifty is replaced. It covers their mean distance of up to 10 bits plus
    two standard deviations of 3 bits.

    The other settings affect only performance. Increasing ``blocks`` gives more tables, but longer
    keys with fewer false positives. The default uses 153 tables with keys of about 14 bits.
    """

    radius: int = 16
    blocks: int = 18
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 <= self.radius < self.blocks <= _DIGITS:
            raise ValueError(f"needs 0 <= radius < blocks <= {_DIGITS}")

    def leading_keys(self, bits: Column) -> Column:
        """Hash each block of a bit string that could be a pair's first matching block."""
        leading_spans = self._spans()[: self.radius + 1]
        blocks = (
            F.substring(bits, start + 1, end - start) for start, end in leading_spans
        )
        return F.array(*map(F.xxhash64, blocks))

    def distances(self, queries: list[bytes], candidates: list[bytes]) -> np.ndarray:
        distance_matrix = _pairwise_hamming_distances(
            _to_uint64_halves(queries), _to_uint64_halves(candidates)
        )
        return np.where(
            distance_matrix <= self.radius, distance_matrix.astype(np.int16), -1
        )

    def linked_groups(self, values: list[bytes], leading_block: int) -> np.ndarray:
        """Label each value with the smallest index in its connected component.

        Only tables whose keys start with ``leading_block`` are searched.
        """
        halves = _to_uint64_halves(values)
        labels = np.arange(len(values))
        for indices in self._buckets(halves, np.arange(len(values)), leading_block, 1):
            for left, right in self._spanning_links(halves, indices):
                left, right = labels[left], labels[right]
                if (needs_merge := left != right).any():
                    labels = label_components(
                        len(labels), left[needs_merge], right[needs_merge]
                    )[labels]
        return labels

    def _spans(self) -> list[tuple[int, int]]:
        return list(pairwise(BITS * i // self.blocks for i in range(self.blocks + 1)))

    def _buckets(
        self, halves: np.ndarray, indices: np.ndarray, last: int, num_matched: int
    ) -> Iterator[np.ndarray]:
        """Recursively bucket rows by the remaining blocks of each key.

        The rows already share ``num_matched`` blocks, ending at block ``last``.
        """
        if len(indices) <= _FEW_ROWS or num_matched == self.blocks - self.radius:
            yield indices
            return
        for block in range(last + 1, self.radius + num_matched + 1):
            start, end = self._spans()[block]
            mask = ((1 << BITS - start) - (1 << BITS - end)).to_bytes(BITS // 8)
            keys = np.bitwise_xor(
                *(halves.take(indices, axis=1) & _to_uint64_halves([mask]))
            )
            order = np.argsort(keys, kind="stable")
            for bucket in np.split(
                indices[order], np.flatnonzero(np.diff(keys[order])) + 1
            ):
                if len(bucket) > 1:
                    yield from self._buckets(halves, bucket, block, num_matched + 1)

    def _spanning_links(
        self, halves: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield edges between matching rows, skipping pairs that both match the first row."""
        candidates = halves.take(indices, axis=1)
        matches_first = (
            _pairwise_hamming_distances(candidates[:, :1], candidates)[0] <= self.radius
        )
        matched = indices[matches_first]
        unmatched = indices[~matches_first]
        yield matched, np.full_like(matched, indices[0])
        indices = np.concatenate([unmatched, matched])
        candidates = halves.take(indices, axis=1)
        batch_size = max(1, _PAIRS_PER_BATCH // len(indices))
        for offset in range(0, len(unmatched), batch_size):
            is_match = (
                _pairwise_hamming_distances(
                    candidates[:, offset : offset + batch_size], candidates[:, offset:]
                )
                <= self.radius
            )
            left, right = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
            yield indices[offset + left], indices[offset + right]


def _to_uint64_halves(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint64).reshape(len(values), -1).T.copy()


def _pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.add(*(np.bitwise_count(a[:, None] ^ b) for a, b in zip(left, right)))


def find_simhash_components(
    fingerprints: DataFrame,
    search: HammingSearch = HammingSearch(),
    id_column: str = "doc_id",
    fingerprint_column: str = "fingerprint",
) -> DataFrame:
    """Return each ``doc_id`` with ``class_id``, the smallest id in its connected component.

    Rows with the same id are treated as one document with all of their edges. Rows with a null id
    or fingerprint are dropped. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    with temporary_work_dir(fingerprints.sparkSession, "simhash") as work:
        valid_df = _materialise_valid_rows(
            fingerprints, id_column, fingerprint_column, work
        )
        components = (
            _generate_candidates(valid_df, search, work)
            .components()
            .toDF("doc_id", "least")
        )
        labelled_df = (
            valid_df.select("doc_id").distinct().join(components, "doc_id", "left")
        )
        return materialise(
            labelled_df.select(
                "doc_id", F.coalesce("least", "doc_id").alias("class_id")
            )
        )


def find_simhash_pairs(
    fingerprints: DataFrame,
    search: HammingSearch = HammingSearch(),
    id_column: str = "doc_id",
    fingerprint_column: str = "fingerprint",
) -> tuple[DataFrame, DataFrame]:
    """Find all near-duplicate pairs after deduplicating identical fingerprints.

    Returns ``(doc_id, representative_id)``, mapping each document to the smallest id with the same
    fingerprint, and ``(left_id, right_id, distance)`` for matches between those representatives.
    """
    with temporary_work_dir(fingerprints.sparkSession, "simhash") as work:
        valid_df = _materialise_valid_rows(
            fingerprints, id_column, fingerprint_column, work
        )
        candidates = _generate_candidates(valid_df, search, work)
        distance = F.col("score").cast("int").alias("distance")
        pairs_df = candidates.links().select("left_id", "right_id", distance)
        return materialise(candidates.copies), materialise(pairs_df)


def _materialise_valid_rows(
    df: DataFrame, id_column: str, fingerprint_column: str, work: str
) -> DataFrame:
    df = df.select(quoted_col(id_column).cast("long"), quoted_col(fingerprint_column))
    return materialise(df.toDF("doc_id", "fingerprint").dropna(), work)


def _generate_candidates(df: DataFrame, search: HammingSearch, work: str) -> Candidates:
    # The most frequent fingerprint is likely the original that its near-duplicates derive from.
    distinct_df = df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("representative_id"), (-F.count("*")).alias("oddness")
    )
    distinct_df = materialise(
        distinct_df.withColumn("node", F.monotonically_increasing_id()), work
    )
    signatures = _build_signatures(distinct_df, search, work).withColumn(
        "bytes", F.lit(BITS // 8)
    )
    values = distinct_df.select("node", "representative_id", F.unhex("fingerprint"))
    return Candidates(
        copies=df.join(distinct_df, "fingerprint").select(
            "doc_id", "representative_id"
        ),
        members=build_neighbourhoods(signatures, work, search.block_bytes),
        values=values.toDF("node", "doc_id", "value"),
        compare=search.distances,
        work=work,
        block_bytes=search.block_bytes,
    )


def _build_signatures(
    distinct_df: DataFrame, search: HammingSearch, work: str
) -> DataFrame:
    """Build (signature, node, oddness) rows such that any two matching nodes share a signature.

    Short keys often collide, so a signature identifies a connected component within a key's bucket
    rather than the key itself.
    """

    def assign_signatures(key: tuple, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("oddness", "ascending"), ("node", "ascending")])
        labels = search.linked_groups(tile["value"].to_pylist(), key[0].as_py())
        members = tile.select(["node", "oddness"])
        has_match = np.bincount(labels)[labels] > 1
        return members.add_column(0, "signature", tile["node"].take(labels)).filter(
            has_match
        )

    tiles = _build_table_tiles(distinct_df, search, work)
    signatures = tiles.applyInArrow(
        assign_signatures, "signature long, node long, oddness long"
    )
    return materialise(signatures.distinct(), work)


def _build_table_tiles(distinct_df: DataFrame, search: HammingSearch, work: str):
    """Group fingerprints by leading key, salting skewed keys into one tile per pair of salts."""
    hex_chunks = (
        F.substring("fingerprint", offset + 1, 8) for offset in range(0, _DIGITS, 8)
    )
    bits = F.concat(*(F.lpad(F.conv(chunk, 16, 2), 32, "0") for chunk in hex_chunks))
    decoded_df = distinct_df.withColumns(
        {"value": F.unhex("fingerprint"), "bits": bits}
    )
    keys = F.posexplode(search.leading_keys(F.col("bits"))).alias("lead", "key")
    keyed_df = decoded_df.select(keys, "node", "oddness", "value")
    shared_keys_df = materialise(
        keyed_df.groupBy("lead", "key").count().filter("count > 1"), work
    )

    num_salts = F.ceil(F.col("count") * _ROW_BYTES / search.block_bytes)
    salt = F.pmod(F.xxhash64("node"), num_salts)
    tiled_df = keyed_df.join(shared_keys_df, ["lead", "key"])
    tiled_df = tiled_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    tile_id = F.least(salt, "other") * num_salts + F.greatest(salt, "other")
    tiled_df = tiled_df.select(*keyed_df.columns, tile_id.alias("tile"))
    # Tiles are compute-heavy for their size, so set the partition count to prevent AQE coalescing.
    num_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return tiled_df.repartition(num_partitions, "lead", "key", "tile").groupBy(
        "lead", "key", "tile"
    )
