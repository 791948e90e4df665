"""Predefined schemas for captured records, request logs and product documents."""

from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakesluice.operators.inference import schema_from_sample

# A captured stream record: a single delivery of a payload from a shard.
RECORD_SCHEMA = StructType(
    [
        StructField("sequence_number", LongType()),
        StructField("shard_id", StringType()),
        StructField("partition_key", StringType()),
        StructField("arrival_ts", TimestampType()),
        StructField("payload", BinaryType()),
    ]
)
RECORD_ID_COLUMNS = ("shard_id", "sequence_number")
ROW_ID_COLUMNS = (*RECORD_ID_COLUMNS, "element_index")

# The query log table: the twelve request log fields, in their standard order.
QUERY_LOG_SCHEMA = StructType(
    [
        StructField("authorization", StringType()),
        StructField("breadcrumb", StringType()),
        StructField("environmentName", StringType()),
        StructField("host", StringType()),
        StructField("documentversion", LongType()),
        StructField("skuid", LongType()),
        StructField("styleid", LongType()),
        StructField("requestUriQuery", StringType()),
        StructField("requestUriStem", StringType()),
        StructField("timeStamp", StringType()),
        StructField("traceContext", StringType()),
        StructField("userId", StringType()),
    ]
)

REQUEST_SAMPLE = """{
    "authorization": "", "breadcrumb": "", "environmentName": "", "host": [""],
    "documentversion": 0, "skuid": 0, "styleid": 0, "requestUriQuery": "",
    "requestUriStem": "", "timeStamp": "", "traceContext": "", "userId": ""
}"""

# The same request with host as a string instead of an array, for CSV input or output.
FLAT_REQUEST_SAMPLE = REQUEST_SAMPLE.replace('"host": [""]', '"host": ""')

PRODUCT_SAMPLE = """{
    "skuid": 0, "documentversion": 0, "deleted": false, "title": "",
    "price": {"amount": 0.0, "currency": ""}, "tags": [""], "stock": [{"site": "", "units": 0}]
}"""

REQUEST_SCHEMA = schema_from_sample(REQUEST_SAMPLE)
FLAT_REQUEST_SCHEMA = schema_from_sample(FLAT_REQUEST_SAMPLE)
PRODUCT_SCHEMA = schema_from_sample(PRODUCT_SAMPLE)

# Maps each request field to its column in the landed requests table.
LANDED_COLUMN_MAPPING = {
    "authorization": "auth_header",
    "breadcrumb": "breadcrumb",
    "environmentName": "environment_name",
    "host": "hosts",
    "documentversion": "document_version",
    "skuid": "sku_id",
    "styleid": "style_id",
    "requestUriQuery": "request_uri_query",
    "requestUriStem": "request_uri_stem",
    "timeStamp": "time_stamp",
    "traceContext": "trace_context",
    "userId": "user_id",
}

INGEST_PARTITION_COLUMNS = ("ingest_year", "ingest_month", "ingest_day")


def prune_schema(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, so the JSON parser skips converting the rest."""
    return StructType([schema[name] for name in names])
