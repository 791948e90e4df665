"""A live Kinesis stream, read through the open-source ``aws-kinesis`` Spark connector.

The connector JAR must be on the classpath. The connector handles shard discovery, resharding and
IAM role assumption.
"""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from lakesluice.errors import JobRefused
from lakesluice.sources.streams import read_stream

CONNECTOR = "aws-kinesis"

_RECORD_COLUMNS = {
    "sequenceNumber": "sequence_number",
    "partitionKey": "partition_key",
    "approximateArrivalTimestamp": "arrival_ts",
}


def build_kinesis_options(
    stream_name: str, region: str, role: str = ""
) -> dict[str, str]:
    """Build connector options to read from the oldest retained record. An empty role is omitted."""
    options = {
        "kinesis.streamName": stream_name,
        "kinesis.region": region,
        "kinesis.endpointUrl": f"https://kinesis.{region}.amazonaws.com",
        "kinesis.consumerType": "GetRecords",
        "kinesis.startingPosition": "TRIM_HORIZON",
    }
    if role:
        options |= {"kinesis.stsRoleArn": role, "kinesis.stsSessionName": "lakesluice"}
    return options


def read_kinesis(
    spark: SparkSession, stream_name: str, region: str, role: str = "", **overrides: str
) -> DataFrame:
    """Read a Kinesis stream, optionally assuming a cross-account IAM role."""
    options = {**build_kinesis_options(stream_name, region, role), **overrides}
    try:
        records_df = read_stream(spark, CONNECTOR, options, payload_column="data")
    except Py4JJavaError as error:
        if "DATA_SOURCE_NOT_FOUND" not in str(error):
            raise
        raise JobRefused(
            "no_connector", f"add the {CONNECTOR} connector with --jars"
        ) from error
    return records_df.withColumnsRenamed(_RECORD_COLUMNS)
