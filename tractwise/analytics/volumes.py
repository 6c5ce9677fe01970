"""How many requests there are, where and when.

``requests`` has the calendar and category columns. Where a function speaks of *current* requests
it expects one row per id; the others count distinct ids over all copies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.addresses import names_a_place
from tractwise.operators.series import fill_calendar
from tractwise.schema import (
    DATE,
    REQUEST_ID,
    MONTH,
    NEIGHBORHOOD,
    SERVICE_CATEGORY,
    TRACT,
    WEEK,
)
from tractwise.workspace import materialize


def compute_daily_counts(current: DataFrame, key: str) -> DataFrame:
    """``requests`` per value of ``key`` and day, zeros included, from the first day to the last."""
    counts = (
        current.dropna(subset=DATE)
        .groupBy(key, DATE)
        .agg(F.count("*").alias("requests"))
    )
    return fill_calendar(counts, [key], DATE, "requests")


def detect_surge_days(
    counts: DataFrame,
    key: str = NEIGHBORHOOD,
    baseline_days: int = 28,
    deviations: int = 3,
    at_least: int = 3,
) -> DataFrame:
    """The daily counts that lie more than ``deviations`` above the mean of the days before.

    The test is done in whole numbers, so a count exactly on the limit is never taken for a surge.
    """
    before = Window.partitionBy(key).orderBy(DATE).rowsBetween(-baseline_days, -1)
    count = F.col("requests").cast("decimal(14,0)")
    total = F.sum(count).over(before).cast("decimal(18,0)")
    excess, spread = F.col("excess"), F.col("spread")
    return (
        counts.withColumns(
            {
                "days": F.count("*").over(before),
                "baseline_mean": total.cast("double") / baseline_days,
                "excess": baseline_days * count - total,
                "spread": baseline_days * F.sum(count * count).over(before)
                - total * total,
            }
        )
        .filter((F.col("days") == baseline_days) & (F.col("requests") >= at_least))
        .filter((excess > 0) & (excess * excess > deviations**2 * spread))
        .withColumn("baseline_sd", F.sqrt(spread) / baseline_days)
        .select(key, DATE, "requests", "baseline_mean", "baseline_sd")
    )


def compute_weekly_change(requests: DataFrame) -> DataFrame:
    """Week-over-week change per neighborhood and service category, quiet weeks included."""
    series = [NEIGHBORHOOD, SERVICE_CATEGORY]
    counts = (
        requests.dropna(subset=[WEEK, NEIGHBORHOOD])
        .groupBy(*series, WEEK)
        .agg(F.count_distinct(REQUEST_ID).alias("requests"))
    )
    in_order = Window.partitionBy(*series).orderBy(WEEK)
    return (
        fill_calendar(counts, series, WEEK, "requests", step_days=7)
        .withColumn("previous_requests", F.lag("requests").over(in_order))
        .withColumn("change", F.col("requests") - F.col("previous_requests"))
        .withColumn("change_ratio", F.try_divide("change", "previous_requests"))
    )


def rollup_area_counts(requests: DataFrame) -> DataFrame:
    """True distinct counts for tracts, neighborhoods and the city, by month and for all time.

    Each id is shuffled once, with the few places and months of its copies. The task that gets it
    lists the distinct groups that it counts in, and from there on the counts simply add up.
    """
    levels = {
        "tract": [NEIGHBORHOOD, TRACT],
        "neighborhood": [NEIGHBORHOOD],
        "city": [],
    }
    periods = {"month": [MONTH], "all": []}
    keys = (NEIGHBORHOOD, TRACT, MONTH)

    def groups_of(copy: Column) -> Column:
        return F.array(
            *(
                F.struct(
                    F.lit(level).alias("area_level"),
                    F.lit(period).alias("period"),
                    *(
                        F.when(F.lit(key in areas + months), copy[key]).alias(key)
                        for key in keys
                    ),
                )
                for level, areas in levels.items()
                for period, months in periods.items()
            )
        )

    copies = requests.groupBy(REQUEST_ID).agg(
        F.collect_set(F.struct(*keys)).alias("copies")
    )
    groups = copies.select(
        F.inline(F.array_distinct(F.flatten(F.transform("copies", groups_of))))
    )
    return groups.groupBy(*groups.columns).agg(F.count("*").alias("requests"))


def get_top_services(current: DataFrame, top: int = 5) -> DataFrame:
    """The most requested services of each neighborhood and month, with their share of it."""
    group = [NEIGHBORHOOD, MONTH]
    counts = materialize(
        current.select(*group, "service_name")
        .dropna()
        .groupBy(*group, "service_name")
        .agg(F.count("*").alias("requests"))
    )
    totals = counts.groupBy(*group).agg(F.sum("requests").alias("total"))
    in_order = Window.partitionBy(*group).orderBy(F.desc("requests"), "service_name")
    # With no other window in the way, every task cuts its own rows to the top before the shuffle.
    ranked = counts.withColumn("position", F.row_number().over(in_order))
    leaders = ranked.filter(F.col("position") <= top)
    share = (F.col("requests") / F.col("total")).alias("share")
    return leaders.join(totals, group).select(
        *group, "position", "service_name", "requests", share
    )


def find_frequent_addresses(current: DataFrame, share: float = 0.002) -> DataFrame:
    """The addresses with more than ``share`` of all requests that name a place.

    Tasks count their own addresses before the shuffle, so the counts can simply be exact.
    """
    named = current.filter(names_a_place(F.col("address")))
    counts = materialize(
        named.groupBy("address").agg(F.count("*").alias("approx_requests"))
    )
    total = counts.agg(F.sum("approx_requests")).first()[0] or 0
    frequent = counts.filter(F.col("approx_requests") > share * total)
    return frequent.withColumn("total_requests", F.lit(total).cast("bigint"))
