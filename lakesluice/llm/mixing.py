"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks.

Each source's documents are sorted by a seeded hash and repeated once per epoch, forming a word
stream that is split into fixed-size blocks. The mix has a fixed number of block slots. Each slot
is allocated to the source with the highest quotient ``target / (2 * allocated slots + 1)``.
Consecutive slots form a shard, so every shard has whole-block quotas close to the target
proportions. A source fills its slots with a seeded permutation of the first blocks of its stream.

Planning uses a narrow table of ids and sizes, which avoids shuffling the text. Only one row per
source, up to ``MAX_SOURCES``, is ever collected or broadcast.
"""

import heapq
import math
import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesluice.functions.columns import quoted_col
from lakesluice.llm.support.tables import materialise
from lakesluice.llm.support.texts import (
    with_text_annotations,
    sanitise_text,
    utf8_bytes,
)
from lakesluice.operators.running import (
    RunningAggregate,
    running_count,
    running_sum,
    with_running_aggregates,
)
from lakesluice.storage import new_work_dir, temporary_work_dir

# A mapping of source to weight (missing sources get 0), or a function of the sorted source names.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

MAX_SOURCES = 100_000
_WHITESPACE = " \t\n\v\f\r"
_MIN_BLOCKS_PER_SOURCE = 1_000


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    The word budget is ``share`` times the corpus word count, and each source is used at most
    ``max_epochs`` times. Blocks contain ``block_words`` words, or fewer if the average source would
    otherwise get under 1,000 blocks. A source whose target is smaller than one block gets a single
    short block sized to that target. Each shard contains ``shard_blocks`` blocks.
    """

    share: float = 1.5
    max_epochs: int = 2
    block_words: int = 2_048
    shard_blocks: int = 4_096
    seed: int = 0

    def __post_init__(self):
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "share must not be negative, and epochs and sizes must be positive"
            )


def compute_capped_targets(
    weights: Sequence[float], caps: Sequence[int], budget: float
) -> list[float]:
    """Split ``budget`` by weight, redistributing any excess over a source's cap to the others."""
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    targets = [0.0] * len(caps)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        target = min(caps[i], remaining_budget * positive_weights[i] / remaining_weight)
        targets[i], remaining_budget, remaining_weight = (
            float(target),
            remaining_budget - target,
            remaining_weight - positive_weights[i],
        )
    return targets


def allocate_sainte_lague(
    weights: Sequence[float], n_slots: int, limits: Sequence[int]
) -> list[int]:
    """Allocate slots by highest quotient, capped at ``limits``, breaking ties by lowest index."""
    # Start from a guaranteed lower bound, so only the last few slots are allocated one at a time.
    rate = max(0, n_slots - len(weights)) / (sum(weights) or 1)
    allocated = [
        min(limit, math.floor(weight * rate)) for weight, limit in zip(weights, limits)
    ]
    quotients = [
        (-weight / (2 * allocated[i] + 1), i)
        for i, weight in enumerate(weights)
        if weight > 0
    ]
    heapq.heapify(quotients)
    remaining = n_slots - sum(allocated)
    while remaining and quotients:
        _, i = heapq.heappop(quotients)
        if allocated[i] < limits[i]:
            allocated[i], remaining = allocated[i] + 1, remaining - 1
            heapq.heappush(quotients, (-weights[i] / (2 * allocated[i] + 1), i))
    return allocated


@dataclass(frozen=True)
class MixPlan:
    """The plan returned by ``mix_sources``. ``sources`` holds each source's size, target and quota."""

    recipe: MixConfig
    block_words: int
    sources: DataFrame
    _targets: list[float]
    _quotas: list[int]
    _drawn: DataFrame
    _placed: DataFrame

    def shard_quotas(self) -> DataFrame:
        """Return each source's ``blocks`` per ``shard``, and its total in earlier shards (``before``)."""
        targets = self._targets
        quotas = self._quotas
        shard_size = self.recipe.shard_blocks

        def allocate_shard_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                before, after = (
                    allocate_sainte_lague(targets, n * shard_size, quotas)
                    for n in (shard, shard + 1)
                )
                block_counts = np.subtract(after, before)
                columns = [
                    np.full(len(block_counts), shard),
                    np.arange(len(block_counts)),
                    before,
                    block_counts,
                ]
                yield pa.record_batch(columns, ["shard", "number", "before", "blocks"])

        shards_df = self.sources.sparkSession.range(math.ceil(sum(quotas) / shard_size))
        quotas_df = shards_df.mapInArrow(
            allocate_shard_blocks, "shard long, number long, before long, blocks long"
        )
        return quotas_df.filter("blocks > 0").join(F.broadcast(self.sources), "number")

    def pieces(self) -> DataFrame:
        """Return the document spans in each block: ``n_words`` words starting at ``first_word``."""
        spans_df = self._pieces().filter("shard IS NOT NULL")
        return spans_df.select(
            "shard", "source", "block", "doc_id", "first_word", "n_words"
        )

    def taken(self) -> DataFrame:
        """Return each input row's ``size``, source size and target, and sampled words (``taken``)."""
        sampled_words = F.sum(
            F.when(F.col("shard").isNotNull(), F.col("n_words")).otherwise(0)
        )
        metadata_columns = ["doc_id", "size", "source_size", "target"]
        per_row = self._pieces().groupBy("place", "source", *metadata_columns)
        per_row = per_row.agg(
            sampled_words.alias("taken"), F.min("shard").alias("first_shard")
        )
        return per_row.select(*metadata_columns, "taken", "source", "first_shard")

    def documents(self) -> DataFrame:
        """Return the input rows, repeated once for each epoch in which they are sampled.

        A source's last block can end mid-document; the whole document is included if its midpoint
        is sampled. Rows are selected by their own sampling hash, so text is only shuffled when a
        source's cutoff falls among rows with the same id and text. Those duplicates are ranked to
        select the required number.
        """
        cutoffs_df = materialise(self._cuts())
        has_words = F.ltrim("text", F.lit(_WHITESPACE)) != ""
        docs_df = _join_on_source(
            self._drawn.filter(has_words).drop("text"), cutoffs_df
        )
        n_copies = F.col("whole_epochs") + (F.col("draw") < F.col("last_draw")).cast(
            "int"
        )
        is_at_cutoff = F.col("draw") == F.col("last_draw")
        n_copies += (is_at_cutoff & ~F.col("splits_repeats")).cast("int")
        sampled_df = docs_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), n_copies))
        ).select("row.*")
        if cutoffs_df.filter("splits_repeats").isEmpty():
            return sampled_df
        duplicates_df = docs_df.filter(is_at_cutoff & F.col("splits_repeats")).select(
            "row", "source", "draw"
        )
        limits_df = _join_on_source(
            self._last_epoch().filter("is_taken"), cutoffs_df
        ).filter(is_at_cutoff)
        limits_df = limits_df.groupBy("source").agg(F.count("*").alias("wanted"))
        duplicates_df = duplicates_df.withColumn(
            "content", F.xxhash64(F.col("row").cast("string"))
        )
        ranked_df = _with_position_and_running_total(
            duplicates_df, ["content"], running_count()
        )
        return sampled_df.union(
            _join_on_source(ranked_df, limits_df)
            .filter("total <= wanted")
            .select("row.*")
        )

    def _last_epoch(self) -> DataFrame:
        """Flag whether each non-empty row is sampled in its source's partial epoch (``is_taken``)."""
        word_quota = F.col("quota") * F.col("block_words")
        max_epochs = F.lit(self.recipe.max_epochs)
        whole_epochs = F.least(
            max_epochs, F.call_function("div", word_quota, F.nullifzero("source_size"))
        )
        midpoint = (
            whole_epochs * F.col("source_size")
            + F.col("offset")
            + F.shiftright("size", 1)
        )
        return self._placed.filter("size > 0").select(
            "source",
            "draw",
            whole_epochs.cast("int").alias("epochs"),
            ((whole_epochs < max_epochs) & (midpoint < word_quota)).alias("is_taken"),
        )

    def _cuts(self) -> DataFrame:
        """Return each source's ``whole_epochs`` and partial-epoch cutoff ``last_draw`` (-1 if none)."""
        max_sampled_hash = F.max(F.when(F.col("is_taken"), F.col("draw")).otherwise(-1))
        min_unsampled_hash = F.min(F.when(~F.col("is_taken"), F.col("draw")))
        by_source = self._last_epoch().groupBy("source")
        return by_source.agg(
            F.max("epochs").alias("whole_epochs"),
            max_sampled_hash.alias("last_draw"),
            max_sampled_hash.eqNullSafe(min_unsampled_hash).alias("splits_repeats"),
        )

    def _epochs(self) -> DataFrame:
        """Repeat each row per epoch, adding its ``start`` offset in the source's word stream."""
        starts = [
            F.col("offset") + n * F.col("source_size")
            for n in range(self.recipe.max_epochs)
        ]
        return self._placed.withColumn("start", F.explode(F.array(*starts)))

    def _pieces(self) -> DataFrame:
        """Split each row into spans at block boundaries. ``shard`` is null for unselected blocks."""
        start = F.col("start")
        end = F.col("start") + F.col("size")
        block_words = F.col("block_words")

        def get_block_index(position: Column) -> Column:
            return F.call_function("div", position, block_words)

        block_indices = F.sequence(
            get_block_index(start), get_block_index(F.greatest(start, end - 1))
        )
        span_start = F.greatest(start, F.col("block") * block_words)
        span_end = F.least(end, (F.col("block") + 1) * block_words)
        spans_df = self._epochs().withColumn("block", F.explode(block_indices))
        spans_df = spans_df.withColumns(
            {"first_word": span_start - start, "n_words": span_end - span_start}
        )

        slots = F.sequence("before", F.col("before") + F.col("blocks") - 1)
        permuted_block = (F.col("seat") * F.col("stride") + F.col("shift")) % F.col(
            "quota"
        )
        selected_df = self.shard_quotas().withColumn("seat", F.explode(slots))
        selected_df = selected_df.select(
            "number", permuted_block.alias("block"), "shard"
        )
        return spans_df.join(selected_df.hint("merge"), ["number", "block"], "left")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    config: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix of ``docs``. The result is deterministic for a seed, regardless of partitioning.

    A document's size is its word count; null, empty and blank texts have size 0 and are never
    sampled. Sources are sorted by code point, with null treated as a separate source that sorts
    last. Duplicate rows and rows with null ids are included. Extra columns cannot cause name
    collisions and are preserved by ``MixPlan.documents``. Empty input produces an empty mix.
    """
    sampling_hash = F.xxhash64(
        F.lit(config.seed), quoted_col(id_column), quoted_col(text_column)
    )
    hashed_df = docs.select(
        F.struct("*").alias("row"),
        quoted_col(id_column).alias("doc_id"),
        quoted_col(source_column).cast("string").alias("source"),
        sanitise_text(text_column).alias("text"),
        F.shiftrightunsigned(sampling_hash, 1).alias("draw"),
    )
    word_counts_df = with_text_annotations(
        hashed_df.drop("row"), "text", lambda texts: [_count_words(texts)], "size long"
    )
    offsets_df = _with_position_and_running_total(
        word_counts_df.drop("text"), ["doc_id", "size"], running_sum(F.col("size"))
    )
    offsets_df = offsets_df.withColumn("offset", F.col("total") - F.col("size"))

    source_sizes = dict(
        offsets_df.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them before mixing")
    block_words, plan = _plan_quotas(source_sizes, weights, config)
    sources_df = docs.sparkSession.createDataFrame(plan)
    targets = plan["target"].to_pylist()
    quotas = plan["quota"].to_pylist()
    return MixPlan(
        config,
        block_words,
        sources_df,
        targets,
        quotas,
        hashed_df,
        _join_on_source(offsets_df, sources_df),
    )


def _with_position_and_running_total(
    df: DataFrame, tie_breakers: Sequence[str], aggregate: RunningAggregate
) -> DataFrame:
    """Add a unique row id (``place``) and a running ``total`` per source, ordered by sampling hash.

    Avoids skew: neither a large source nor a heavily duplicated row ends up in a single task.
    Row ids are materialised before use so that they are stable across task retries.
    """
    spark = df.sparkSession
    order_by = ["draw", *tie_breakers, "place"]
    with temporary_work_dir(spark, "mix") as work_dir:
        indexed_df = materialise(
            df.withColumn("place", F.monotonically_increasing_id()), work_dir
        )
        return with_running_aggregates(
            indexed_df,
            ["source"],
            order_by,
            new_work_dir(spark, "mix"),
            total=aggregate,
        )


def _join_on_source(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Broadcast join a table with at most one row per source, using null-safe equality."""
    lookup_df = F.broadcast(sources_df.withColumnRenamed("source", "name"))
    return df.join(lookup_df, F.col("source").eqNullSafe(F.col("name"))).drop("name")


def _plan_quotas(
    source_sizes: dict[str | None, int], weights: Weights, config: MixConfig
) -> tuple[int, pa.Table]:
    """Return the default block size and each source's block size, target, quota and permutation."""
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    source_weights = (
        list(weights(names))
        if callable(weights)
        else [weights.get(n, 0) for n in names]
    )
    if len(source_weights) != len(names) or any(
        weight < 0 for weight in source_weights
    ):
        raise ValueError("every source needs one weight of 0 or more")
    caps = [config.max_epochs * source_sizes[name] for name in names]
    targets = compute_capped_targets(
        source_weights, caps, Fraction(config.share) * sum(source_sizes.values())
    )

    max_block_words = int(sum(targets)) // (_MIN_BLOCKS_PER_SOURCE * max(1, len(names)))
    block_words = max(1, min(config.block_words, max_block_words))
    limits = [math.ceil(cap / block_words) for cap in caps]
    # A target smaller than one block might get no slot, while a full block could far exceed it.
    # Shrinking all blocks instead would let one tiny source split the corpus into single words.
    short_block_sizes = {
        i: math.ceil(target)
        for i, target in enumerate(targets)
        if 0 < target < block_words
    }
    allocation_weights = [
        0 if i in short_block_sizes else target for i, target in enumerate(targets)
    ]
    allocated = allocate_sainte_lague(
        allocation_weights, round(sum(allocation_weights) / block_words), limits
    )
    quotas = [
        1 if i in short_block_sizes else n_blocks
        for i, n_blocks in enumerate(allocated)
    ]

    rng = random.Random(config.seed)
    int_columns = {
        "number": range(len(names)),
        "source_size": [source_sizes[name] for name in names],
        "block_words": [
            short_block_sizes.get(i, block_words) for i in range(len(names))
        ],
        "quota": quotas,
        "stride": [_pick_coprime_stride(quota, rng) for quota in quotas],
        "shift": [rng.randrange(max(1, quota)) for quota in quotas],
    }
    columns = {
        "source": pa.array(names, pa.string()),
        "target": pa.array(targets, pa.float64()),
    }
    return block_words, pa.table(
        columns | {k: pa.array(v, pa.int64()) for k, v in int_columns.items()}
    )


def _pick_coprime_stride(quota: int, rng: random.Random) -> int:
    """Return a random stride coprime with ``quota``, so that each block is visited exactly once."""
    while math.gcd(stride := rng.randrange(1, 1 << 20), max(1, quota)) > 1:
        pass
    return stride


def _count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    is_whitespace = (data == 0x20) | ((0x09 <= data) & (data <= 0x0D))
    follows_boundary = np.append(True, is_whitespace)
    follows_boundary[offsets] = True
    return np.diff(
        np.flatnonzero(follows_boundary[:-1] & ~is_whitespace).searchsorted(offsets)
    )
