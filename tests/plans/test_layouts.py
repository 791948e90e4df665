"""Tests for the ingestion layouts against row-by-row reference implementations in plain Python."""

from collections import Counter
from pathlib import Path

from lakesluice.plans import layouts
from lakesluice.schemas import (
    FLAT_REQUEST_SCHEMA,
    PRODUCT_SCHEMA,
    RECORD_ID_COLUMNS,
    REQUEST_SCHEMA,
    ROW_ID_COLUMNS,
)
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    read_table_rows,
)


def test_stream_scan(spark, data_dir):
    archive_df = layouts.stream_scan(spark, data_dir)
    assert_matches_sql(archive_df, layouts.ARCHIVED_RECORDS_SQL, data_dir)


def test_land_by_event_hour(spark, data_dir, out):
    expected = []
    for log in plain.parse_json(
        read_table_rows(data_dir, "request_stream"), REQUEST_SCHEMA
    ):
        event_ts = plain.parse_event_time(log["timeStamp"])
        partition_ts = event_ts or log["arrival_ts"]
        time_fields = {
            "time_source": "event" if event_ts else "arrival",
            "hour": f"{partition_ts.hour:02}",
        }
        expected.append(
            plain.select_fields(log, *REQUEST_SCHEMA.names)
            | plain.date_folders(partition_ts)
            | time_fields
        )

    assert_rows_equal(layouts.land_by_event_hour(spark, data_dir, out), expected)
    assert set(
        Counter(Path(name).parent for name in list_data_files(out)).values()
    ) == {1}


def test_route_by_environment(spark, data_dir, tmp_path, out):
    counts = Counter(
        (
            log["environmentName"] or "unknown",
            *plain.date_folders(log["arrival_ts"]).values(),
        )
        for log in plain.parse_json(
            read_table_rows(data_dir, "request_stream"), REQUEST_SCHEMA
        )
    )
    columns = ["environment", "year", "month", "day", "row_count"]

    routed_df = layouts.route_by_environment(spark, data_dir, out)

    assert_rows_equal(
        routed_df, (dict(zip(columns, [*key, count])) for key, count in counts.items())
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]
    partitions = {Path(name).parent.parts for name in list_data_files(out)}
    assert len(partitions) == len(counts)
    assert {
        tuple(level.split("=")[0] for level in partition) for partition in partitions
    } == {tuple(columns[:4])}


def test_merge_json_and_csv_streams(spark, data_dir):
    logs_by_format = {
        "JSON": plain.parse_json(
            read_table_rows(data_dir, "request_stream"), REQUEST_SCHEMA
        ),
        "CSV": [
            log | {"host": log["host"] and [log["host"]]}
            for log in plain.parse_csv(
                read_table_rows(data_dir, "request_csv_stream"), FLAT_REQUEST_SCHEMA
            )
        ],
    }
    expected = (
        {"source_format": source_format}
        | plain.select_fields(log, *REQUEST_SCHEMA.names)
        | plain.date_folders(log["arrival_ts"])
        for source_format in logs_by_format
        for log in logs_by_format[source_format]
    )
    assert_rows_equal(layouts.merge_json_and_csv_streams(spark, data_dir), expected)


def test_fan_out_formats(spark, data_dir):
    logs = plain.parse_json(
        read_table_rows(data_dir, "request_stream"), FLAT_REQUEST_SCHEMA
    )
    texts = [
        log[name] or "" for log in logs for name in ("breadcrumb", "requestUriQuery")
    ]
    totals = {
        "row_count": len(logs),
        "rows_with_sku": sum(log["skuid"] is not None for log in logs),
        "distinct_traces": len({log["traceContext"] for log in logs} - {None, ""}),
        "text_chars": sum(map(len, texts)),
    }
    expected = (
        {"output_format": name, **totals} for name in ("PARQUET", "JSON", "CSV")
    )
    assert_rows_equal(layouts.fan_out_formats(spark, data_dir), expected)


def test_flatten_nested_to_csv(spark, data_dir):
    expected = []
    for document in plain.parse_json(
        read_table_rows(data_dir, "product_stream"), PRODUCT_SCHEMA
    ):
        if document["fault"] == "malformed":
            continue
        stock = document["stock"] or [None]
        entries = (
            [(None, {"site": None, "units": None})]
            if None in stock
            else enumerate(stock)
        )
        for index, entry in entries:
            row = (
                plain.select_fields(document, "skuid", "documentversion", "title")
                | (document["price"] or {"amount": None, "currency": None})
                | {"stock_index": index, **entry}
                | plain.date_folders(document["arrival_ts"])
            )
            expected.append(
                {name: None if value == "" else value for name, value in row.items()}
            )
    assert_rows_equal(layouts.flatten_nested_to_csv(spark, data_dir), expected)


def test_quarantine_json_records(spark, data_dir):
    expected = []
    for record in read_table_rows(data_dir, "request_stream"):
        logs = plain.parse_json([record], REQUEST_SCHEMA)
        parse_errors = [log["fault"] for log in logs if log["fault"]]
        if (
            logs
            and parse_errors != ["malformed"]
            and not plain.is_utf8(record["payload"])
        ):
            parse_errors = ["invalid_utf8"]
        expected += (
            [_expected_quarantined_row(record, parse_errors[0])]
            if parse_errors
            else map(_expected_landed_row, logs)
        )
    assert_rows_equal(layouts.quarantine_json_records(spark, data_dir), expected)


def test_quarantine_csv_records(spark, data_dir):
    expected = []
    for log in plain.parse_csv(
        read_table_rows(data_dir, "request_csv_stream"), FLAT_REQUEST_SCHEMA
    ):
        parse_error = log["fault"] if plain.is_utf8(log["payload"]) else "invalid_utf8"
        expected.append(
            _expected_quarantined_row(log, parse_error)
            if parse_error
            else _expected_landed_row(log)
        )
    assert_rows_equal(layouts.quarantine_csv_records(spark, data_dir), expected)


def test_stream_drop_redeliveries(spark, data_dir):
    records = read_table_rows(data_dir, "request_stream")
    deduplicated = {
        (record["shard_id"], record["sequence_number"]): record for record in records
    }
    expected = (
        plain.select_fields(log, *ROW_ID_COLUMNS, "traceContext", "userId")
        | plain.date_folders(log["arrival_ts"])
        for log in plain.parse_json(deduplicated.values(), REQUEST_SCHEMA)
    )
    assert len(deduplicated) < len(records)
    assert_rows_equal(layouts.stream_drop_redeliveries(spark, data_dir), expected)


def test_stream_drop_producer_retries(spark, data_dir):
    records = read_table_rows(data_dir, "request_csv_stream")
    deduplicated = {
        (record["partition_key"], record["payload"]): record for record in records
    }
    logs = plain.parse_csv(deduplicated.values(), FLAT_REQUEST_SCHEMA)
    expected = (
        plain.select_fields(log, "partition_key", *FLAT_REQUEST_SCHEMA.names)
        for log in logs
    )
    assert len(deduplicated) < len(records)
    assert_rows_equal(layouts.stream_drop_producer_retries(spark, data_dir), expected)


def _expected_landed_row(log: dict) -> dict:
    return plain.select_fields(log, *RECORD_ID_COLUMNS, "traceContext") | {
        "outcome": "landed",
        "payload": None,
    }


def _expected_quarantined_row(record: dict, reason: str) -> dict:
    return plain.select_fields(record, *RECORD_ID_COLUMNS, "payload") | {
        "outcome": reason,
        "traceContext": None,
    }
