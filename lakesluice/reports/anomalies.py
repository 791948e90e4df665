"""Compute a baseline for each stream and report the periods that deviate from it.

A single pass aggregates records into 15-minute slots. All later steps use those aggregates, whose
size depends on the time range rather than the traffic volume. Baselines use medians so that
incidents do not skew the values they are compared against.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesluice.functions.text import byte_count
from lakesluice.functions.times import DAY, HOUR, to_micros, micros_between
from lakesluice.reports.outages import score_arrival_gaps
from lakesluice.sources.streams import union_streams
from lakesluice.storage import materialize, new_work_dir

_SLOT_DURATION = timedelta(minutes=15)
_SLOTS_PER_HOUR = HOUR // _SLOT_DURATION
_SLOTS_PER_DAY = DAY // _SLOT_DURATION

# 90% of normally distributed values lie within this many standard deviations of the mean.
_P90_ABS_Z_SCORE = 1.645
# Lower bound on the interquartile range of payload sizes, which are compared on a log scale.
_MIN_SIZE_SPREAD = 0.05


def find_anomalies(
    streams: Mapping[str, DataFrame],
    min_score: float = 4.0,
    until: datetime | None = None,
) -> DataFrame:
    """Return one row per incident in the given streams, which must have an ``is_bad`` column.

    ============  ========================================  =========================
    anomaly       condition throughout the incident         observed and expected
    ============  ========================================  =========================
    outage        no records for at least 15 minutes        records per slot
    slump         volume below 25% of the baseline          records per slot
    spike         volume above 2 times the baseline         records per slot
    bad_records   error rate above 3 times the baseline     bad records per slot
    payload_size  payloads 1.5 times larger or smaller      median bytes per payload
    ============  ========================================  =========================

    An outage spans the gap between consecutive arrivals, however long. An ongoing outage ends at
    ``until``, or by default at the latest arrival in any stream. Records after ``until`` (by
    default, the current time) are ignored. Other incidents span whole 15-minute slots.

    ``score`` is the incident's significance in standard deviations. Incidents below ``min_score``
    are treated as noise, so a low-volume or bursty stream needs a longer gap to trigger an alert
    than a high-volume, steady one.
    """
    totals = _aggregate_by_slot(
        streams, F.lit(until) if until else F.current_timestamp()
    )
    totals = materialize(totals, new_work_dir(totals.sparkSession, "slot-totals"))
    last_arrival_micros = totals.agg(F.unix_micros(F.max("last_arrival"))).first()[0]
    end_ts = (
        F.lit(until)
        if until
        else F.timestamp_micros(F.lit(last_arrival_micros).cast("bigint"))
    )
    slots = _with_baselines(_fill_empty_slots(totals))

    duration_slots = micros_between(F.col("started_at"), F.col("ended_at")) / to_micros(
        _SLOT_DURATION
    )
    outages = score_arrival_gaps(slots.filter("records > 0"), end_ts).withColumns(
        {
            "anomaly": F.lit("outage"),
            "observed": F.lit(0.0),
            "expected": F.try_divide("missed", duration_slots),
        }
    )
    is_outage = (duration_slots >= 1) & (F.col("score") >= min_score)
    outages = outages.filter(is_outage).drop("missed").alias("outage")
    incidents = (
        _merge_suspect_slots(slots).filter(F.col("score") >= min_score).alias("spell")
    )
    # Drop a slump if an outage covers at least half of it, to avoid reporting it twice.
    overlap = micros_between(
        F.greatest("spell.started_at", "outage.started_at"),
        F.least("spell.ended_at", "outage.ended_at"),
    )
    same_incident = F.expr(
        "spell.anomaly = 'slump' AND spell.stream_name = outage.stream_name"
    ) & (
        2 * overlap
        >= micros_between(F.col("spell.started_at"), F.col("spell.ended_at"))
    )
    return incidents.join(outages, same_incident, "left_anti").unionByName(outages)


def _merge_suspect_slots(slots: DataFrame) -> DataFrame:
    """Merge consecutive suspect slots into incidents, each with a combined z-score."""
    anomaly_window = Window.partitionBy("stream_name", "anomaly").orderBy("slot")
    return (
        slots.select("stream_name", "slot", F.inline(_build_anomaly_checks()))
        .filter("is_suspect")
        .withColumn("spell", F.col("slot") - F.row_number().over(anomaly_window))
        .groupBy("stream_name", "anomaly", "spell")
        .agg(
            F.timestamp_seconds(F.min("slot") * _SLOT_DURATION.seconds).alias(
                "started_at"
            ),
            F.timestamp_seconds((F.max("slot") + 1) * _SLOT_DURATION.seconds).alias(
                "ended_at"
            ),
            F.avg("observed").alias("observed"),
            F.avg("expected").alias("expected"),
            (F.sum("deviation") / F.sqrt(F.count("*"))).alias("score"),
        )
        .drop("spell")
    )


def _aggregate_by_slot(streams: Mapping[str, DataFrame], until: Column) -> DataFrame:
    size = byte_count(F.col("payload"))
    columns = [
        F.floor(F.unix_seconds("arrival_ts") / _SLOT_DURATION.seconds).alias("slot"),
        # Round to 1% steps so that exact quartiles need only a small histogram.
        F.when(~F.col("is_bad") & (size > 0), F.rint(100 * F.log(size)) / 100).alias(
            "log_size"
        ),
        "is_bad",
        "arrival_ts",
    ]
    return (
        union_streams(
            {name: records.select(*columns) for name, records in streams.items()}
        )
        .filter(F.col("arrival_ts") <= until)
        .groupBy("stream_name", "slot")
        .agg(
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
            F.count("*").alias("records"),
            F.count_if("is_bad").alias("bad"),
            F.count("log_size").alias("sized"),
            F.percentile("log_size", [0.25, 0.5, 0.75]).alias("size_quartiles"),
        )
    )


def _fill_empty_slots(totals: DataFrame) -> DataFrame:
    """Fill in empty slots between a stream's first and last slot, on days that have records.

    The first and last slots are only partially observed, so ``is_whole`` is false for them.
    """
    stream_window = Window.partitionBy("stream_name").orderBy("slot")
    slot = F.col("slot")
    prev_slot = F.lag(slot).over(stream_window)
    next_slot = F.lead(slot).over(stream_window)
    day_start = slot - F.pmod(slot, F.lit(_SLOTS_PER_DAY))
    slot_range = F.sequence(
        F.when(prev_slot < day_start, day_start).otherwise(slot),
        F.least(F.coalesce(next_slot - 1, slot), day_start + _SLOTS_PER_DAY - 1),
    )
    with_ranges = totals.withColumns(
        {"gap": slot_range, "is_inner": prev_slot.isNotNull() & next_slot.isNotNull()}
    )
    filled = with_ranges.withColumn("each", F.explode("gap"))
    is_original = F.col("each") == F.col("slot")
    counts = (
        F.when(is_original, F.col(c)).otherwise(0).alias(c)
        for c in ("records", "bad", "sized")
    )
    quartiles = F.when(is_original, F.col("size_quartiles"))
    return filled.select(
        "stream_name",
        F.col("each").alias("slot"),
        (~is_original | F.col("is_inner")).alias("is_whole"),
        *counts,
        "first_arrival",
        "last_arrival",
        quartiles[1].alias("log_size"),
        (quartiles[2] - quartiles[0]).alias("size_spread"),
    )


def _with_baselines(slots: DataFrame) -> DataFrame:
    """Add per-stream baselines from days with records; volume has one for each hour of the day.

    Requests cluster in sessions, so their counts are overdispersed relative to Poisson arrivals.
    ``burstiness`` is the factor by which their spread exceeds the Poisson spread.
    """
    hour, day = (
        F.floor(F.col("slot") / size) for size in (_SLOTS_PER_HOUR, _SLOTS_PER_DAY)
    )
    stream_window = Window.partitionBy("stream_name")
    day_window = Window.partitionBy("stream_name", day)
    hour_window = Window.partitionBy("stream_name", hour)
    hour_of_day = F.pmod(hour, F.lit(DAY // HOUR))
    hour_of_day_window = Window.partitionBy("stream_name", hour_of_day)

    day_records = F.sum("records").over(day_window)
    observed_columns = {
        "hour_records": F.avg("records").over(hour_window) * _SLOTS_PER_HOUR,
        "day_bad_share": F.try_divide(F.sum("bad").over(day_window), day_records),
    }
    hour_deviation = _poisson_z_score(
        F.col("hour_records"), F.col("normal_hour_records")
    )
    burstiness = (
        F.percentile(hour_deviation, 0.9).over(stream_window) / _P90_ABS_Z_SCORE
    )
    hourly_baseline = F.struct(
        hour_of_day.alias("of_day"), F.col("normal_hour_records").alias("records")
    )
    baseline_columns = {
        "daily_rhythm": F.sort_array(
            F.collect_set(hourly_baseline).over(stream_window)
        ),
        "burstiness": F.greatest(burstiness, F.lit(1.0)),
        "normal_bad_share": F.median("day_bad_share").over(stream_window),
        "normal_log_size": F.median("log_size").over(stream_window),
        "normal_size_spread": F.median("size_spread").over(stream_window),
    }
    return (
        slots.withColumns(observed_columns)
        .withColumn(
            "normal_hour_records", F.median("hour_records").over(hour_of_day_window)
        )
        .withColumns(baseline_columns)
    )


def _build_anomaly_checks() -> Column:
    record_count = F.col("records")
    expected_count = F.col("normal_hour_records") / _SLOTS_PER_HOUR
    volume_deviation = _poisson_z_score(record_count, expected_count) / F.col(
        "burstiness"
    )
    is_low_volume = F.col("is_whole") & (record_count < expected_count / 4)

    bad_count = F.col("bad")
    expected_bad = record_count * F.col("normal_bad_share")
    bad_deviation = _poisson_z_score(bad_count, expected_bad)

    size = F.exp("log_size")
    expected_size = F.exp("normal_log_size")
    size_shift = F.abs(F.col("log_size") - F.col("normal_log_size"))
    size_spread = F.greatest("normal_size_spread", F.lit(_MIN_SIZE_SPREAD))
    # Cap the shift: confidence in a median is limited by sample size, however extreme the values.
    size_deviation = F.least(size_shift / size_spread, F.lit(1.0)) * F.sqrt("sized")

    return F.array(
        _build_check_struct(
            "slump", record_count, expected_count, volume_deviation, is_low_volume
        ),
        _build_check_struct(
            "spike",
            record_count,
            expected_count,
            volume_deviation,
            record_count > expected_count * 2,
        ),
        _build_check_struct(
            "bad_records",
            bad_count,
            expected_bad,
            bad_deviation,
            bad_count > expected_bad * 3,
        ),
        _build_check_struct(
            "payload_size", size, expected_size, size_deviation, F.exp(size_shift) > 1.5
        ),
    )


def _build_check_struct(
    anomaly: str,
    observed: Column,
    expected: Column,
    deviation: Column,
    is_suspect: Column,
) -> Column:
    return F.struct(
        F.lit(anomaly).alias("anomaly"),
        observed.cast("double").alias("observed"),
        expected.alias("expected"),
        deviation.alias("deviation"),
        is_suspect.alias("is_suspect"),
    )


def _poisson_z_score(observed: Column, expected: Column) -> Column:
    """Return the absolute z-score of a Poisson count, using the Anscombe transform."""
    return 2 * F.abs(F.sqrt(observed + 0.375) - F.sqrt(expected + 0.375))
