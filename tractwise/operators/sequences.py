"""Split each key's events into sessions or validity periods.

A plain window would sort all events of a key in one task. Both operators first pre-aggregate by
time bucket, then run a window over one row per bucket.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.dates import time_bucket
from tractwise.operators.joins import lookup_join
from tractwise.workspace import materialize


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    id_column: str,
    max_gap: timedelta,
) -> DataFrame:
    """Return one row per key and session; inactivity longer than ``max_gap`` ends a session.

    Returns the keys, ``first_id`` (the lowest id at the start time), ``started_at``, ``ended_at``
    and ``events``. A time bucket of length ``max_gap`` cannot contain a session boundary, so each
    bucket is pre-aggregated to one row.
    """
    buckets = events.groupBy(
        *keys, time_bucket(F.col(time_column), max_gap).alias("stretch")
    ).agg(
        F.min(
            F.struct(F.col(time_column).alias("time"), F.col(id_column).alias("id"))
        ).alias("first"),
        F.max(time_column).alias("last"),
        F.count("*").alias("events"),
    )
    key_window = Window.partitionBy(*keys).orderBy("stretch")
    idle_time = F.col("first.time") - F.lag("last").over(key_window)
    return (
        buckets.withColumn("after_pause", idle_time > F.lit(max_gap))
        .withColumn("episode", F.count_if("after_pause").over(key_window))
        .groupBy(*keys, "episode")
        .agg(
            F.min_by("first.id", "stretch").alias("first_id"),
            F.min("first.time").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("events").alias("events"),
        )
        .drop("episode")
    )


def build_validity_periods(
    df: DataFrame,
    key: str,
    time_column: str,
    state_columns: Sequence[str],
    bucket_size: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Build an SCD Type 2 history with ``version``, ``valid_from`` and ``valid_to``.

    Consecutive rows of a key with equal ``state_columns`` form one period. Timestamp ties resolve
    to the greatest state, and the last period is open-ended. ``bucket_size`` only controls how
    finely a key's rows are partitioned across tasks.
    """
    bucket_window = Window.partitionBy(key, "stretch").orderBy("valid_from")
    changes = materialize(
        df.filter(F.col(time_column).isNotNull())
        .groupBy(key, F.col(time_column).alias("valid_from"))
        .agg(F.max(F.struct(*state_columns)).alias("state"))
        .withColumn("stretch", time_bucket(F.col("valid_from"), bucket_size))
        .withColumn(
            "repeats", F.lag("state").over(bucket_window).eqNullSafe(F.col("state"))
        )
        .filter("NOT repeats")
        .withColumn("step", F.row_number().over(bucket_window))
        .withColumn("next_change", F.lead("valid_from").over(bucket_window))
    )

    # A bucket's first row does not start a period if the previous bucket ended in the same state.
    is_first = F.col("step") == 1
    is_last = F.col("next_change").isNull()
    key_window = Window.partitionBy(key).orderBy("stretch")
    following_window = Window.partitionBy(key).orderBy(F.desc("stretch"))
    following_window = following_window.rowsBetween(Window.unboundedPreceding, -1)
    first_period_start = F.when(
        F.col("continues"), F.col("first.next_change")
    ).otherwise(F.col("first.valid_from"))
    new_period_count = F.col("steps") - F.col("continues").cast("int")
    buckets = (
        changes.groupBy(key, "stretch")
        .agg(
            F.max(
                F.when(is_first, F.struct("state", "valid_from", "next_change"))
            ).alias("first"),
            F.max(F.when(is_last, F.col("state"))).alias("last_state"),
            F.count("*").alias("steps"),
        )
        .withColumn(
            "continues",
            F.lag("last_state").over(key_window).eqNullSafe(F.col("first.state")),
        )
        .select(
            key,
            "stretch",
            "continues",
            (F.sum(new_period_count).over(key_window) - F.col("steps")).alias("offset"),
            F.min(first_period_start).over(following_window).alias("next_start"),
        )
    )
    return (
        lookup_join(changes, buckets.hint("merge"), [key, "stretch"], "inner")
        .filter(~(is_first & F.col("continues")))
        .select(
            key,
            (F.col("offset") + F.col("step")).cast("int").alias("version"),
            "state.*",
            "valid_from",
            F.coalesce("next_change", "next_start").alias("valid_to"),
        )
    )
