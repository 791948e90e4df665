"""Stream outage detection, scoring arrival gaps by the number of records expected in them."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesluice.functions.times import DAY, HOUR

# Gaps sampled at fixed times are length-biased: long gaps are more likely to be sampled. For a
# Poisson process, the 90th percentile of the sampled gaps is this multiple of the mean gap.
_P90_SCALE_FACTOR = 3.89


def score_arrival_gaps(slots_df: DataFrame, end_ts: Column) -> DataFrame:
    """Score the gap after the last record of each time slot, regardless of its length.

    ``slots_df`` has each stream's ``first_arrival`` and ``last_arrival`` per non-empty slot, and
    its ``daily_rhythm``: the baseline record count for each hour of the day. A stream's final gap
    ends at ``end_ts``. The result has one row per gap, with ``started_at``, ``ended_at``, the
    expected record count (``missed``) and a z-score (``score``).

    Requests arrive in bursts within sessions, so gaps are longer than the record rate alone
    suggests. The typical gap is therefore estimated from each stream's observed gaps.
    """
    stream_window = Window.partitionBy("stream_name")
    next_arrival = F.lead("first_arrival").over(stream_window.orderBy("first_arrival"))
    gaps_df = slots_df.withColumns(
        {
            "started_at": F.col("last_arrival"),
            "ended_at": F.coalesce(next_arrival, end_ts),
        }
    )

    def add_expected(acc: Column, hour: Column) -> Column:
        overlap = _cumulative_time_in_hour(
            "ended_at", hour["of_day"]
        ) - _cumulative_time_in_hour("started_at", hour["of_day"])
        return acc + overlap * hour["records"]

    gaps_df = gaps_df.withColumn(
        "missed", F.aggregate("daily_rhythm", F.lit(0.0), add_expected)
    )
    baseline = F.greatest(
        F.percentile("missed", 0.9).over(stream_window) / _P90_SCALE_FACTOR, F.lit(1.0)
    )
    gaps_df = gaps_df.withColumn("times_usual", F.col("missed") / baseline)
    score = _surprisal_to_z_score(F.col("times_usual") - F.log1p("times_usual"))
    return gaps_df.select(
        "stream_name", "started_at", "ended_at", "missed", score.alias("score")
    )


def _cumulative_time_in_hour(timestamp_col: str, hour_of_day: Column) -> Column:
    """Return the total hours between the epoch and the timestamp that fall in a UTC hour of day."""
    hours = F.unix_micros(timestamp_col) / 1e6 / HOUR.seconds
    hours_per_day = DAY // HOUR
    fraction = F.least(
        F.greatest(F.pmod(hours, F.lit(hours_per_day)) - hour_of_day, F.lit(0.0)),
        F.lit(1.0),
    )
    return F.floor(hours / hours_per_day) + fraction


def _surprisal_to_z_score(surprisal: Column) -> Column:
    """Asymptotically approximate the z-score with a tail probability of ``exp(-surprisal)``."""
    twice_surprisal = F.greatest(2 * surprisal, F.lit(3.0))
    return F.sqrt(twice_surprisal - F.log(twice_surprisal * math.tau))
