"""Data quality and traffic reports for the landed requests table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField

from lakesluice.functions.columns import all_of
from lakesluice.functions.times import parse_event_time, utc_date
from lakesluice.operators.requests import ingest_date
from lakesluice.schemas import INGEST_PARTITION_COLUMNS


def completeness_by_day(landed_df: DataFrame) -> DataFrame:
    """Return null counts, empty counts and the fill rate per ingest date and column.

    Each row includes the previous day's fill rate. All columns are aggregated in a single pass,
    and only the daily totals are unpivoted.
    """
    fields = [
        field
        for field in landed_df.schema
        if field.name not in INGEST_PARTITION_COLUMNS
    ]
    column_counts = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count_if(F.col(field.name).isNull()).alias("null_count"),
            F.count_if(_is_empty(field)).alias("empty_count"),
        )
        for field in fields
    )
    daily_df = landed_df.groupBy(*INGEST_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_if(all_of(F.col(field.name).isNull() for field in fields)).alias(
            "all_null_rows"
        ),
        F.array(*column_counts).alias("counts"),
    )
    filled_count = F.col("row_count") - F.col("null_count") - F.col("empty_count")
    window = Window.partitionBy("column_name").orderBy(F.unix_date("ingest_date"))
    return (
        daily_df.select("*", F.inline("counts"))
        .select(
            ingest_date(),
            "column_name",
            "row_count",
            "all_null_rows",
            "null_count",
            "empty_count",
        )
        .withColumn("filled_share", filled_count / F.col("row_count"))
        .withColumn(
            "previous_share", F.first("filled_share").over(window.rangeBetween(-1, -1))
        )
    )


def lateness_by_event_date(landed_df: DataFrame) -> DataFrame:
    """Return the distribution of ingestion lag, in days, for each event date.

    The lag can be negative. Rows without an event time are counted in a single row whose other
    columns are null.
    """
    counts_df = (
        landed_df.withColumn(
            "event_date", utc_date(parse_event_time(F.col("time_stamp")))
        )
        .groupBy(
            "event_date", F.datediff(ingest_date(), "event_date").alias("days_late")
        )
        .agg(F.count("*").alias("row_count"))
    )
    date_window = Window.partitionBy("event_date")
    row_total = F.sum("row_count")
    share = row_total.over(date_window.orderBy("days_late")) / row_total.over(
        date_window
    )
    return counts_df.withColumn(
        "cumulative_share", F.when(F.col("event_date").isNotNull(), share)
    )


def traffic_by_day(landed_df: DataFrame) -> DataFrame:
    """Return request and user counts and the top product per ingest date, environment and path.

    Exact duplicates and all-null rows are dropped. Rows are pre-aggregated by user and by product
    so that a high-traffic path does not skew the final aggregation.
    """
    data_cols = [
        name for name in landed_df.columns if name not in INGEST_PARTITION_COLUMNS
    ]
    keys = [*INGEST_PARTITION_COLUMNS, "environment_name", "request_uri_stem"]
    subtotals_df = (
        landed_df.dropna(how="all", subset=data_cols)
        .distinct()
        .groupingSets(
            [[*keys, "user_id"], [*keys, "sku_id"]], *keys, "user_id", "sku_id"
        )
        .agg(
            F.count("*").alias("rows"), (F.grouping("sku_id") == 0).alias("per_product")
        )
    )
    sort_key = F.struct((-F.col("rows")).alias("minus_rows"), "sku_id")
    totals_df = subtotals_df.groupBy(*keys).agg(
        F.sum(F.when(F.col("per_product"), F.col("rows"))).alias("requests"),
        F.count_if(F.col("user_id") != "").alias("users"),
        F.min(F.when(F.col("sku_id").isNotNull(), sort_key)).alias("top"),
    )
    return totals_df.select(
        ingest_date(),
        "environment_name",
        "request_uri_stem",
        "requests",
        "users",
        F.col("top.sku_id").alias("top_sku_id"),
        F.coalesce(-F.col("top.minus_rows"), F.lit(0)).alias("top_sku_requests"),
    )


def distinct_users_by_day(landed_df: DataFrame, lg_nom_entries: int = 15) -> DataFrame:
    """Estimate distinct users per ingest date and over the trailing seven days.

    Builds one theta sketch per day and unions up to seven for each week. A sketch retains the
    ``2 ** lg_nom_entries`` smallest hashes, so duplicates and row order do not affect it. Counts
    below that size are exact; above it, the standard error is about 0.55% by default.
    """
    user_id = F.when(F.col("user_id") != "", F.col("user_id"))
    daily_df = landed_df.groupBy(*INGEST_PARTITION_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg(user_id, lg_nom_entries).alias("users"),
    )
    exploded_df = daily_df.withColumn(
        "days_ago", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    is_last_day = F.col("days_ago") == 0
    return (
        exploded_df.groupBy(F.date_add(ingest_date(), "days_ago").alias("ingest_date"))
        .agg(
            F.max(F.when(is_last_day, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_last_day, F.theta_sketch_estimate("users"))).alias(
                "users_day"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("users", lg_nom_entries)).alias(
                "users_week"
            ),
        )
        .filter(F.col("row_count").isNotNull())
    )


def _is_empty(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return F.col(field.name) == ""
    if isinstance(field.dataType, (ArrayType, MapType)):
        return F.size(field.name) == 0
    return F.lit(False)
