"""How likely a firm's own funds are to be below the required minimum next month.

The estimate is the share of earlier cases that ended short: of all cases with the same outcome
a month before, then of those that were also as far from the minimum, then of those that also
had the same outcome two months before.  Each share leans on the one before it while its cases
are few.  Only months before the target month count, so an estimate never changes afterwards.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import end_of_month, month_index
from tidemark.plans import supervision as S
from tidemark.plans.inputs import prepared
from tidemark.session import materialize, new_workspace

#: Bounds between classes of the margin: own funds less the minimum, as a share of the minimum.
MARGINS = (-0.5, -0.2, -0.1, -0.05, 0.0, 0.05, 0.1, 0.2, 0.5, 1.0, 2.0, 5.0)
#: A share counts as much as the one before it once it has this many cases.
LEANING = 10
FIRST_TARGET, LAST_TARGET = datetime(2024, 1, 1), datetime(2025, 1, 1)


def measured_months(own: DataFrame, minimum: DataFrame) -> DataFrame:
    """Months in which a firm has own funds and a minimum for the same date: ``inn``, ``month``
    (a running number), ``short`` and the smallest ``margin``."""
    known = lambda df: df.where(F.col("inn").isNotNull() & F.col("value").isNotNull()).groupBy("inn", "dates")
    dates = known(own).agg(F.min("value").alias("_own")).join(known(minimum).agg(F.max("value").alias("_least")), ["inn", "dates"])
    margin = (F.col("_own") - F.col("_least")).cast("double") / F.greatest(F.abs("_least").cast("double"), F.lit(1.0))
    return dates.groupBy("inn", month_index(F.col("dates")).alias("month")).agg(F.max(F.col("_own") < F.col("_least")).alias("short"), F.min(margin).alias("margin"))


def _earlier_share(cases: DataFrame, alike: list[str], before: Column) -> DataFrame:
    """Adds ``_p``: the share of short outcomes in earlier months among cases ``alike``, leaning
    on ``before``.  Cases are counted by month first, so few rows are put in order."""
    key = [*alike, "target"]
    earlier = Window.partitionBy(*alike).orderBy("target").rowsBetween(Window.unboundedPreceding, -1)
    counts = cases.groupBy(*key).agg(F.count("is_short").alias("_n"), F.count_if("is_short").alias("_s"))
    counts = counts.select(*key, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_n", "_s")])
    share = (F.col("_s") + LEANING * before) / (F.col("_n") + LEANING)
    return cases.join(counts, key).withColumn("_p", share).drop("_n", "_s")


def forecast_shortfalls(months: DataFrame, first: datetime = FIRST_TARGET, last: datetime = LAST_TARGET) -> DataFrame:
    """For every firm measured in the month before a target month: ``was_short``, ``is_short``
    (NULL if not measured) and ``p_short``, the estimated chance of it."""
    order = Window.partitionBy("inn").orderBy("month")
    beside = lambda move, by: F.when(move("month").over(order) == F.col("month") + by, move("short").over(order))
    cases = months.select(
        "inn", (F.col("month") + 1).alias("target"), F.col("short").alias("was_short"),
        beside(F.lead, 1).alias("is_short"),
        F.coalesce(beside(F.lag, -1).cast("int"), F.lit(-1)).alias("_earlier"),
        F.size(F.filter(F.array(*map(F.lit, MARGINS)), lambda bound: bound <= F.col("margin"))).alias("_margin"),
    )
    alike: list[str] = []
    share = F.lit(0.5)
    for more in ("was_short", "_margin", "_earlier"):
        alike.append(more)
        cases = _earlier_share(cases, alike, share)
        share = F.col("_p")
    asked = F.col("target").between(*[x.year * 12 + x.month for x in (first, last)])
    return cases.where(asked).select("inn", end_of_month("target").alias("month_end"), "was_short", "is_short", F.col("_p").alias("p_short"))


def shortfall_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of each firm to fall or stay short of its minimum in the coming month."""
    t, h = prepared(spark, folder)
    everything = S.Schedule.everything()
    excluded = S.excluded_by_run(t, h, everything)
    series = [make(t, h, everything, excluded=excluded) for make in (S.own_funds_series, S.minimum_funds_series)]
    return forecast_shortfalls(materialize(measured_months(*series), f"{new_workspace(spark, 'forecast')}/months"))
