"""Scalability tests for large, skewed data: physical plans and hot key distribution."""

import json
import re
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakesluice import Conversion
from lakesluice.operators.folders import rebalance_by_partition
from lakesluice.operators.inference import describe_stream
from lakesluice.operators.running import (
    running_count,
    running_max,
    with_running_aggregates,
)
from lakesluice.operators.shards import (
    add_key_position,
    find_shard_ancestors,
    compute_shard_generations,
)
from lakesluice.plans import reports
from lakesluice.storage import (
    CHECKPOINT_DIR_KEY,
    Location,
    new_work_dir,
    temporary_work_dir,
)
from lakesluice.streaming.staleness import find_stale_requests
from tests.support import (
    assert_rows_equal,
    list_data_files,
    make_numbered_records,
    get_physical_plan,
    make_record,
    make_records_df,
    collect_rows,
    collect_sorted_values,
)


@pytest.fixture
def small_partitions(spark):
    """Lower the AQE target partition size so that a few thousand rows behave like a large table."""
    overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def get_max_task_share(spark, path: str) -> float:
    """Return the largest fraction of rows handled by a single task, based on ``_slice``."""
    row_counts = collect_sorted_values(
        spark.read.parquet(path).groupBy("_slice").count(), "count"
    )
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("job", [reports.approx_delivery_lag])
def test_valid_payload_is_parsed_once(spark, handmade_dir, job):
    assert (
        get_physical_plan(job(spark, handmade_dir)).count("Contains(cast(payload") == 1
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (reports.forecast_ingest_volume, "arrival_ts:timestamp"),
        (
            reports.approx_hot_partition_keys,
            "partition_key:string,arrival_ts:timestamp",
        ),
    ],
)
def test_plan_has_single_scan_with_column_pruning(spark, handmade_dir, job, columns):
    assert re.findall(
        "ReadSchema: struct<(.*)>", get_physical_plan(job(spark, handmade_dir))
    ) == [columns]


def test_running_aggregates_match_window_functions_and_split_hot_key(
    spark, out, small_partitions
):
    df = spark.range(6000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN CAST(id % 50 AS STRING) END AS key",
        "IF(id < 10, id * 1000000000000, -id) AS place",
        "IF(id % 701 = 0, hash(id), NULL) AS value",
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_df = df.withColumns(
        {
            "position": F.row_number().over(window),
            "so_far": F.max("value").over(window),
            "from_here": F.max("value").over(
                Window.partitionBy("key").orderBy(F.desc("place"))
            ),
        }
    )

    result_df = with_running_aggregates(
        df,
        ["key"],
        ["place"],
        out,
        position=running_count(),
        so_far=running_max("value"),
        from_here=running_max("value", onward=True),
    )

    assert_rows_equal(result_df, collect_rows(expected_df))
    assert get_max_task_share(spark, out) < 0.12


def test_high_cardinality_field_names_are_numbered_in_parallel(
    spark, out, small_partitions
):
    field_names = sorted(f"user{n}" for n in range(3_000))
    records_df = make_records_df(
        spark, make_numbered_records([json.dumps({name: 0}) for name in field_names])
    )
    fields_df = describe_stream(records_df, out)
    assert collect_sorted_values(fields_df, "position", "field_name") == list(
        enumerate(field_names, 1)
    )
    assert get_max_task_share(spark, out) < 0.25


def make_product_versions(spark, num_versions: int):
    return spark.range(num_versions).selectExpr(
        "'s' AS shard_id",
        "id AS sequence_number",
        "0 AS element_index",
        "1L AS skuid",
        "id AS documentversion",
        "TIMESTAMP '2024-03-01 12:00:00Z' AS arrival_ts",
    )


def test_staleness_check_reads_documents_once(spark, out):
    versions_df = make_product_versions(spark, 10)
    rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents_df = versions_df.mapInArrow(track_rows_read, versions_df.schema)
    assert find_stale_requests(versions_df, documents_df, out).count() == 9
    assert rows_read.value == 10


def test_staleness_check_avoids_join_explosion_for_same_product_and_timestamp(
    spark, out, small_partitions
):
    versions_df = make_product_versions(spark, 50_000)
    stale_df = find_stale_requests(versions_df, versions_df, out)
    assert collect_sorted_values(
        stale_df.groupBy("newest_version").count(), "newest_version", "count"
    ) == [(49_999, 49_999)]
    assert get_max_task_share(spark, out) < 0.12


def test_skewed_partition_is_written_by_multiple_tasks(spark, out, small_partitions):
    df = spark.range(30_000, numPartitions=10).selectExpr(
        "id", "IF(id % 100 = 0, 1, 0) AS day"
    )
    rebalance_by_partition(df, ["day"]).withColumn(
        "task", F.spark_partition_id()
    ).write.parquet(out)
    task_counts_df = (
        spark.read.parquet(out)
        .groupBy("day")
        .agg(F.count_distinct("task").alias("tasks"))
    )
    assert dict(collect_sorted_values(task_counts_df, "day", "tasks"))[0] == 10


def test_stream_writes_skewed_partition_with_multiple_tasks(
    inbox, out, small_partitions
):
    for file_index in range(4):
        arrivals = ["2024-03-02"] + ["2024-03-01"] * 2_000
        inbox.deliver(
            *(
                make_record(f'{{"n": {n * 4 + file_index}}}', arrival=day)
                for n, day in enumerate(arrivals)
            )
        )
    conversion = Conversion.from_sample(
        '{"n": 0}', date_column="arrival_ts", gather_days=True
    )
    conversion.stream(inbox.stream(), out).drain()
    assert sorted(name.split("/")[2] for name in list_data_files(out)) == [
        "day=01"
    ] * 4 + ["day=02"]


def test_key_position_uses_one_generation_per_shard_and_work_dir_is_removed(spark):
    shards_df = spark.range(20_000).selectExpr(
        "'logs' AS stream_name",
        "string(id) AS shard_id",
        "string(id - 1) AS parent_shard_id",
        "string(id - 2 - id % 5) AS adjacent_parent_shard_id",
    )
    assert collect_sorted_values(
        compute_shard_generations(shards_df), "generation"
    ) == list(range(20_000))
    records_df = make_records_df(
        spark, [make_record(None, 1, "19999"), make_record(None, 2, "3")]
    )
    with temporary_work_dir(spark, "test") as work_dir:
        ordered_df = add_key_position(records_df, shards_df, work_dir)
        assert collect_sorted_values(ordered_df, "key_position", "generation") == [
            (1, 3),
            (2, 19_999),
        ]
    assert not Location(spark, work_dir).exists()


@pytest.mark.parametrize("generations", [0, 1, 4, 37])
def test_finds_ancestors_in_deep_lineage_with_exponentially_many_paths(
    spark, generations
):
    """Each generation has two shards, each a child of both shards in the previous generation."""
    shards = [
        {
            "stream_name": "logs",
            "shard_id": f"{branch}{generation}",
            "parent_shard_id": f"a{generation - 1}",
            "adjacent_parent_shard_id": f"b{generation - 1}",
        }
        for generation in range(generations + 1)
        for branch in "ab"
    ]
    ancestors_df = find_shard_ancestors(
        spark.createDataFrame(pa.Table.from_pylist(shards))
    )
    assert collect_sorted_values(
        ancestors_df, "shard_id", "ancestor_id", "links"
    ) == sorted(
        (
            f"{branch}{generation}",
            f"{ancestor_branch}{ancestor_generation}",
            generation - ancestor_generation,
        )
        for generation in range(generations + 1)
        for ancestor_generation in range(generation)
        for branch in "ab"
        for ancestor_branch in "ab"
    )


def test_ancestor_distance_uses_longest_path(spark):
    shards_df = spark.range(60).selectExpr(
        "'logs' AS stream_name",
        "string(id) AS shard_id",
        "string(id - 1) AS parent_shard_id",
        "string(id - 2 - id % 5) AS adjacent_parent_shard_id",
    )
    assert collect_sorted_values(
        find_shard_ancestors(shards_df), "shard_id", "ancestor_id", "links"
    ) == sorted(
        (str(shard), str(ancestor), shard - ancestor)
        for shard in range(60)
        for ancestor in range(shard)
    )


def test_work_dir_on_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert new_work_dir(configured_session, "job").startswith(
        "hdfs:///shared/lakesluice/job-"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_work_dir(make_cluster_session({}), "job")
