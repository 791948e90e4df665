"""Generate small edge-case test tables. All tokens, users and corrupt records are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from lakesluice.schemas import (
    FLAT_REQUEST_SCHEMA,
    INGEST_PARTITION_COLUMNS,
    LANDED_COLUMN_MAPPING,
    REQUEST_SCHEMA,
)
from tests import plain
from tests.support import RECORD_ARROW_SCHEMA, parse_utc, make_record

EDGE_CASE_JSON = [
    None,
    "",
    " \t\r\n",
    "\x0b",
    "[]",
    " [ ] later text",
    "{}",
    "[{}, {}]",
    "null",
    "17",
    '"text"',
    '"{\\"skuid\\": 1}"',
    "plain text",
    "{",
    '{"skuid": 1',
    '{"skuid": 1,}',
    '{"skuid": 01}',
    '{"skuid": NaN}',
    "{skuid: 1}",
    '{"userId": "cut',
    '{"userId": "a", "host": ["b",, "c"]}',
    '{"userId": "bad \\q escape", "skuid": 1}',
    '{"unknown": "raw\nline feed", "skuid": 1}',
    "[7, 8]",
    '[{"skuid": 1}, null]',
    '[{"skuid": 1}, "{}"]',
    '[{"skuid": 1}, [{}]]',
    '[{"skuid": 1}, {"skuid": 2}',
    '\n [{"skuid": 1}, {"skuid": "2", "traceContext": "t"}, {"skuid": 3.0}] and more',
    '\ufeff{"skuid": 1, "traceContext": "marked"}',
    '\ufeff[{"skuid": 1}, {}]',
    "\ufeff{}",
    '\ufeff\ufeff{"skuid": 1}',
    '{"skuid": 1}\n{"skuid": "2"}\n\n  {"host": "lone"} later text\r\n',
    '{"skuid": 1}\nnot an object',
    '{"skuid": 1}{"skuid": 2}',
    ' {\n  "skuid": "3",\n  "host": [ "a" , "b" ]\n}',
    "{'userId': 'it\\'s \"so\"', 'skuid': '5', 'host': ['x'], 'a\\'b': 1}",
    '{"skuid": 1, "skuid": 2, "userId": "a", "userId": null}',
    '{"skuid": 1, "skuid": "x"}',
    '{"skuid": "x", "skuid": 1}',
    '{"host": ["a"], "host": "b", "device": {"kind": "a", "kind": "b"}}',
    '{"skuid": 9223372036854775807, "styleid": -9223372036854775808}',
    '{"skuid": 9223372036854775808, "styleid": 1e3, "documentversion": true}',
    '{"skuid": "", "styleid": "1234567890123456789", "host": ""}',
    '{"skuid": "007", "styleid": "-7", "host": 5}',
    '{"skuid": {"skuid": 4, "a": {"b": 1, "b": 2}}, "styleid": [1], "userId": "kept"}',
    '{"host": [1, null, "", {"a": [true]}, ["b"]], "userId": 12, "breadcrumb": {"a": "é\\n"}}',
    '{"host": {"userId": "inner"}, "device": "phone", "statusCode": 2.5, "latencyMs": 7}',
    '{"device": {}, "referrer": false, "latencyMs": "NaN", "statusCode": 200}',
    '{"device": [{"kind": "a"}], "latencyMs": 123456789012345678901234567890}',
    '{"SKUID": 1, "userid": "a", "\\u017fkuid": 2, "day": "x", "": 0}',
    '{"_corrupt_record": "x", "_lakesluice_rejected_text": "y"}',
    '{"a1": "x\\":", "b,c": "\\\\", "d\\"2": "\'", "\\u00e9": -0.5e-3, "z": 12345678901234567890}',
    '{"breadcrumb": " a,\\"b\\"\\\\\\n\\r\\n\\r c ", "requestUriQuery": "#\\ud83d\\ude00\\t"}',
    '{"environmentName": "../../up"}',
    '{"environmentName": "__HIVE_DEFAULT_PARTITION__"}',
    '{"environmentName": "a=b%2Fc:*?[x]{y} "}',
    '{"environmentName": "x._COPYING_"}',
    '{"environmentName": "unknown"}',
    '{"environmentName": " "}',
    '{"environmentName": "007"}',
    '{"environmentName": "prüfung\\u0000\\n"}',
    json.dumps({"environmentName": "e" * 400, "requestUriQuery": "q\\" * 60_000}),
    '{"breadcrumb": "spelt \ufffd"}',
    '{"breadcrumb": "gr\xf6\xdfe", "skuid": "8"}'.encode("latin-1"),
    '{"requestUriQuery": "gr\xf6\xdfe"}'.encode("latin-1"),
    b'{"breadcrumb": "\xed\xa0\x80 \xf0\x9f\x98"}',
    b"\x1f\x8b\x08\x00\xff",
]

EDGE_CASE_CSV = [
    None,
    "",
    " \t\r\n",
    ",,,,,,,,,,,",
    ",,,,,,,,,,,,",
    "plain text",
    ",".join(FLAT_REQUEST_SCHEMA.names),
    ",".join(FLAT_REQUEST_SCHEMA.names) + "\n",
    ",".join(FLAT_REQUEST_SCHEMA.names).upper(),
    "\na,b,1,e,h,q,/s,2,3,t,c,u",
    "a,b,1,e,h,q,/s,2,3,t,c,u\nsecond,line",
    "a,b,1,e,h,q,/s,2,3,t,c,u\r\n",
    "a,b,1,e,h,q,/s,2,3,t,c,u,surplus",
    "#a, b ,+1,NULL,\\N,\\,/s,-2,007,t,\uffff,u",
    '"",b,"1","e,f","say ""hi""","end\\","line\nfeed",2,3,"""",",","u"\n"next"',
    "a,b, 1,e,h,q,/s,2 ,٣,t,c,u",
    "a,b,1.0,e,h,q,/s,1e3,n/a,t,c,u",
    "a,b,9223372036854775807,e,h,q,/s,9223372036854775808,-9223372036854775808,t,c,u",
    "a,gr\xf6\xdfe,1,e,h,q,/s,2,3,t,c,u".encode("latin-1"),
    "a,gr\xf6\xdfe".encode("latin-1"),
    "," * 30_000,
    'a,"' + 'long ""text"", ' * 10_000 + '",1,e,h,q,/s,2,3,t,c,u',
]

EDGE_CASE_PRODUCTS = [
    None,
    "",
    "[]",
    "{}",
    "204",
    '{"skuid": 1, "onlyInBroken": 1',
    '{"skuid": 1, "title": "no version"}',
    '{"documentversion": 99, "title": "no id"}',
    '{"skuid": 50, "documentversion": 1, "deleted": "true", "year": "old", "extras": {}}',
    '{"skuid": 51, "documentversion": 1, "price": 5, "tags": "one", "stock": {}, "attributes": []}',
    '{"skuid": 52, "price": {"amount": true, "currency": 978}, "stock": [5, {"site": "a"}]}',
    '{"skuid": 53, "price": {}, "stock": [{"site": "a"}, null], "attributes": {}, "tags": [null]}',
    '{"stock": [{"site": "a", "units": "many"}, {"units": 0.5}, {}, {"site": "", "units": 2}]}',
    '{"price": {"amount": 1.005}, "barcode": 9999999999999999999999, "title": " a,\\"b\\"\\n"}',
    '{"price": {"amount": -0.125}, "barcode": 10000000000000000000000, "Title": ""}',
    '{"price": {"amount": 9999999999.995, "currency": "EUR"}, "barcode": 7, "year": 2021}',
    '[{"price": {"amount": 0.004999999999999999999}}, {"price": {"amount": 1e2}, "skuid": "x"}]',
    '{"attributes": {"b": 1, "a": null, "B": {"c": [1]}, "b": "last", "é": ""}, "empty": [{}]}',
    '{"updatedAt": "2024-03-01T08:15:00.1234567-08:00", "always": null, "rating": 4}',
    '{"updatedAt": "2024-03-01T16:15:00Z", "rating": 4.5, "mixed": ""}',
    '{"updatedAt": "2024-02-30T00:00:00.000000Z", "mixed": 1}',
    '{"updatedAt": 1709309700000}',
    '{"updatedAt": "12:30"}',
]

EDGE_CASE_TIMESTAMPS = [
    "2024-03-01t16:15:00z",
    "2024-02-29T23:59:59-00:01",
    "2024-03-10T02:30:00-03:30",
    "2024-11-03T03:45:00Z",
    "2025-01-01T00:00:00+14:00",
    "1969-12-31T23:59:59Z",
    "2036-02-07T06:28:16Z",
    "2023-02-29T00:00:00Z",
    "2024-03-01T25:00:00Z",
    "2024-03-01T16:15:00",
    "2024-03-01T16:15:00.5Z",
    "2024-03-01T16:15:00+0100",
    "2024-3-1T16:15:00Z",
    " 2024-03-01T16:15:00Z",
    "2024-03-01T16:15:00Z\n",
    "+12024-03-01T16:15:00Z",
    "2024-03-10 02:30:00",
    "2024-02-30 00:00:00",
    "01/Mar/2024:00:15:00 +0530",
    "31/dEC/2023:23:15:00 -0800",
    "01/March/2024:16:15:00 +0000",
    "01/Mrz/2024:16:15:00 +0000",
    "1709309700000",
    "",
]

# Timestamps at the start or end of a window, day or batch.
_BOUNDARY_TIMESTAMPS = [
    "2024-02-28T18:00:00",
    "2024-02-28T18:59:59.999999",
    "2024-02-28T19:00:00",
    "2024-02-29T00:00:00",
    "2024-03-01T15:00:00",
    "2024-03-01T23:59:59.999999",
    "2024-03-02T00:00:00",
    "2024-03-03T00:00:00",
]

_SHARDS = [
    ("request_stream", "s1", "expired", None),
    ("request_stream", "s2", "s1", None),
    ("request_stream", "s3", "s1", "s1"),
    ("request_stream", "s4", "s2", "s3"),
    ("request_stream", "s0", "s1", "s4"),
    ("request_stream", "idle", None, "s0"),
    ("product_stream", "s2", "s1", None),
    ("product_stream", "s3", "s2", None),
    ("retired_stream", "s1", None, None),
]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    timestamp_payloads = [
        json.dumps({"timeStamp": text, "userId": "clock"})
        for text in EDGE_CASE_TIMESTAMPS
    ]
    requests = _make_stream_records(
        rng, [*EDGE_CASE_JSON, *timestamp_payloads, *[_make_request_payload] * 200]
    )
    csv_lines = [f"a,b,{n},prod,h,q,/s,{n % 5},1,t,c{n % 20},u" for n in range(30)]
    streams = {
        "request_stream": requests,
        "request_csv_stream": _make_stream_records(rng, [*EDGE_CASE_CSV, *csv_lines]),
        "product_stream": _make_stream_records(
            rng, [*EDGE_CASE_PRODUCTS, *[_make_product_payload] * 60]
        ),
    }
    tables = {
        name: pa.Table.from_pylist(rows, RECORD_ARROW_SCHEMA)
        for name, rows in streams.items()
    }
    shard_columns = [
        "stream_name",
        "shard_id",
        "parent_shard_id",
        "adjacent_parent_shard_id",
    ]
    tables |= {
        "landed_requests": _make_landed_table(rng, requests),
        "stream_shards": pa.table(list(zip(*_SHARDS)), shard_columns),
        "documents": _make_documents_table(),
        "events": _make_events_table(),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)
    return str(output_dir)


def _make_stream_records(chance: random.Random, payloads: list) -> list[dict]:
    """Generate a week of records in random order, with a hot key, redeliveries and retries."""
    records = []
    for index, payload in enumerate(payloads):
        arrival = parse_utc("2024-02-27T00:00:00") + timedelta(
            minutes=15 * chance.randrange(7 * 96)
        )
        if chance.random() < 0.4:
            arrival = parse_utc(chance.choice(_BOUNDARY_TIMESTAMPS))
        payload = payload(chance, arrival) if callable(payload) else payload
        shard = ["s0", "s1", "s2", "s3", "s4", "unlisted"][index % 6]
        key = chance.choice(["robot", "robot", "Robot", "", f"k{index}"])
        record = make_record(payload, index // 6 * 1000 - 2000, shard, key, arrival)
        records += [record] * chance.choice([1, 1, 1, 1, 2, 3])
        if chance.random() < 0.15:
            retry_key = chance.choice([key, key, "other"])
            records.append(
                make_record(
                    payload,
                    10**15 + index,
                    "s4",
                    retry_key,
                    parse_utc(_BOUNDARY_TIMESTAMPS[-1]),
                )
            )
    chance.shuffle(records)
    return records


def _make_request_payload(chance: random.Random, arrival: datetime) -> str:
    delay = chance.choice([0, 1, 300, 301, 1800, 1801, 3601, 200_000, -90_000])
    log = {
        "environmentName": chance.choice(
            [*["prod"] * 3, "PROD", "prod ", "a/b", "", None]
        ),
        "host": chance.choice([["a", "b"], [], [None], None]),
        "skuid": chance.choice([1, 1, 1, 2, 3, None]),
        "documentversion": chance.choice([None, *range(12)]),
        "requestUriStem": chance.choice(["/sku", "/search", None]),
        "timeStamp": (arrival - timedelta(seconds=delay)).isoformat(timespec="seconds"),
        "traceContext": chance.choice(["", None, "zeros", f"t{chance.random()}"]),
        "userId": chance.choice(["robot", "robot", "Robot", "u1", " ", "", None]),
    }
    return json.dumps([log, log] if chance.random() < 0.1 else log)


def _make_product_payload(chance: random.Random, _arrival: datetime) -> str:
    sku = chance.choice([1, 1, 1, *range(2, 10)])
    version = chance.randrange(8)
    documents = [
        {
            "skuid": sku,
            "documentversion": version,
            "styleid": chance.choice([7, None]),
            "deleted": chance.choice([True, False, False, None]),
            "title": f"title {chance.random()}",
            "price": chance.choice(
                [{"amount": 9.99, "currency": "USD"}, {"amount": 5}, None]
            ),
            "stock": [
                {"site": "a", "units": units} for units in range(chance.randrange(3))
            ],
        }
        for _ in range(2)
    ]
    return json.dumps(documents if chance.random() < 0.3 else documents[0])


def _make_landed_table(chance: random.Random, requests: list[dict]) -> pa.Table:
    ingest_dates = [
        "2023-12-31",
        "2024-01-01",
        "2024-02-08",
        "2024-02-09",
        "2024-02-15",
        "2024-03-01",
    ]
    rows = []
    for log in plain.parse_json(requests, REQUEST_SCHEMA):
        row = {column: log[field] for field, column in LANDED_COLUMN_MAPPING.items()}
        row |= dict(
            zip(INGEST_PARTITION_COLUMNS, chance.choice(ingest_dates).split("-"))
        )
        rows += [row] * chance.choice([1, 1, 1, 2])
    rows.append(dict(zip(INGEST_PARTITION_COLUMNS, ["2024", "02", "16"])))
    types = {
        column: to_arrow_type(REQUEST_SCHEMA[f].dataType)
        for f, column in LANDED_COLUMN_MAPPING.items()
    }
    return pa.Table.from_pylist(
        rows, pa.schema(types | dict.fromkeys(INGEST_PARTITION_COLUMNS, pa.string()))
    )


def _make_documents_table() -> pa.Table:
    texts = [None, "", " ", '"', "a,b\\", '\\"', "one\ntwo\r\nthree\r", "#é\U0001f600"]
    texts.append("x" * 10**6)
    return pa.table(
        {
            "doc_id": range(len(texts)),
            "text": texts,
            "lang": ["en", None, ""] * 3,
            "source": ["NULL", " web ", "\\N"] * 3,
            "n_chars": [None if text is None else len(text) for text in texts],
        }
    )


def _make_events_table() -> pa.Table:
    timestamps = [
        "2024-03-10T02:30:00.000001",
        "2024-01-01T23:59:59.999999",
        "1969-12-31T23:59:59.5",
    ]
    dst_gap, end_of_day, pre_epoch = map(datetime.fromisoformat, timestamps)
    return pa.table(
        {
            "event_id": [1, 1, 2, 3, 4, 5, 6],
            "ts": [dst_gap, dst_gap, end_of_day, end_of_day, pre_epoch, None, None],
            "user_id": [2**63 - 1, 2**63 - 1, None, 0, -1, 5, 5],
            "event_type": ["view", "view", "View", None, "", "view", "far"],
            "value": [
                0.1 + 0.2,
                0.1 + 0.2,
                5e-324,
                None,
                float("nan"),
                1e308,
                float("inf"),
            ],
            "props": ['{"k": 1}', '{"k": 1}', "", None, "{broken", "é\n", "null"],
        }
    )
