"""When each alert came up and went again, as filings arrived.

The report isn't computed anew for every day.  Each value is known from the day its first filing
arrives, so each pair of values that the report compares stands for a span of days.  An alert is
up while any of its pairs that fire stands; the days on which that changes follow from the
beginnings and ends of all spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import ts_lit
from tidemark.operators import rules as R
from tidemark.operators.temporal import join_prior_period, join_same_period
from tidemark.plans import supervision as S
from tidemark.plans.config import DEFAULT, OWN_FUNDS, SHORTFALL_NAME, SupervisionConfig
from tidemark.plans.inputs import prepared
from tidemark.schemas import MONEY

OTHER = {"value": "_other", "_from": "_other_from", "_until": "_other_until"}


class Arrivals(S.Schedule):
    """One run over everything, in which rows carry the day of their arrival as their run."""

    def stage(self, facts: DataFrame) -> DataFrame:
        return facts.where(F.col("received_at").isNotNull()).withColumn(S.RUN, F.to_date("received_at"))


def _known_values(series: DataFrame) -> DataFrame:
    """Each distinct value with the day from which it is known; it is never withdrawn."""
    known = series.groupBy("dates", "inn", "name", "value").agg(F.min(S.RUN).alias("_from"))
    return known.withColumn("_until", F.lit(None).cast("date"))


def _known_sums(counts: DataFrame) -> DataFrame:
    """Sums of distinct counts; each holds until a further count arrives."""
    key = ["trg_name", "dates", "inn", "name"]
    arrived = counts.groupBy(*key, "_v").agg(F.min(S.RUN).alias("_from")).groupBy(*key, "_from").agg(F.sum("_v").alias("_more"))
    order = Window.partitionBy(*key).orderBy("_from")
    return arrived.select(*key, F.sum("_more").over(order).alias("value"), "_from", F.lead("_from").over(order).alias("_until"))


def _spans(pairs: DataFrame) -> DataFrame:
    """Days ``begin`` (included) to ``end`` (excluded, NULL if open) in which each value stands
    beside each partner, or beside nothing until its first partner arrives."""
    first = F.min("_other_from").over(Window.partitionBy("trg_name", "dates", "inn", "name", "value", "_from"))
    money = lambda c: F.coalesce(c.cast(MONEY), F.lit(0).cast(MONEY))
    beside = F.struct(money(F.col("_other")).alias("other"), F.greatest("_from", "_other_from").alias("begin"), F.least("_until", "_other_until").alias("end"))
    alone = F.struct(F.lit(0).cast(MONEY).alias("other"), F.col("_from").alias("begin"), F.least("_until", "_first").alias("end"))
    spans = F.when(F.col("_other_from").isNull(), F.array(alone)).otherwise(F.array(beside, alone))
    rows = pairs.withColumn("_first", first).select("trg_name", "dates", "inn", money(F.col("value")).alias("value"), F.inline(spans))
    return rows.where(F.col("end").isNull() | (F.col("begin") < F.col("end")))


def _changes(spans: DataFrame) -> DataFrame:
    """The days on which a trigger key comes up (``fired`` 1) or goes (0)."""
    ends = F.array(F.struct(F.col("begin").alias("day"), F.lit(1).alias("_n")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("_n")))
    days = spans.select("trg_num", F.inline(ends)).where("day IS NOT NULL").groupBy("trg_num", "day").agg(F.sum("_n").alias("_n"))
    order = Window.partitionBy("trg_num").orderBy("day")
    days = days.withColumn("fired", (F.sum("_n").over(order) > 0).cast("int"))
    days = days.withColumn("_before", F.lag("fired", 1, 0).over(order))
    return days.where("fired != _before").select("trg_num", "day", "fired")


def alert_changes(t: S.Tables, h: S.Histories, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """``trg_num, day, fired``: every day on which the filings received by its end make an alert
    come up (1) or go (0).  Filings without a time of arrival are left out."""
    arrivals = Arrivals.everything()
    excluded = S.excluded_by_run(t, h, arrivals, cfg)
    own = _known_values(S.own_funds_series(t, h, arrivals, cfg, excluded=excluded))
    minimum = _known_values(S.minimum_funds_series(t, h, arrivals, cfg, excluded=excluded))
    clients = _known_sums(S.distinct_client_counts(t, h, arrivals, cfg))
    reported = lambda series: series.where(F.col("dates") > ts_lit(cfg.cutoff))
    prior = lambda series, keys: join_prior_period(series, keys, "dates", OTHER, cfg.prior_min_days, cfg.prior_max_days, current=reported(series))

    changes = _spans(prior(own, ["inn"]).withColumn("trg_name", F.lit(OWN_FUNDS))).unionByName(_spans(prior(clients, ["trg_name", "inn"])))
    changes = changes.withColumnsRenamed({"other": "was", "value": "now"})
    short = _spans(join_same_period(reported(minimum), own, ["inn", "dates"], OTHER).withColumn("trg_name", F.lit(SHORTFALL_NAME)))
    spans = changes.unionByName(short.withColumnsRenamed({"value": "was", "other": "now"}))

    metric = F.col("trg_name")
    judged = spans.select("trg_name", "dates", "inn", "begin", "end", *[c.alias(k) for k, c in R.change_measures(F.col("was"), F.col("now")).items()])
    tolerance = R.tolerance(cfg.rules, metric, F.col("maximum"), F.col("otn_ch"))
    fires = R.fires(cfg.rules, metric, *map(F.col, ("trg_wasvalue", "trg_nowvalue", "abs_ch", "otn_ch")), tolerance)
    return _changes(judged.where(fires == 1).select(S.trigger_key(F.col("inn"), F.col("dates"), metric, cfg).alias("trg_num"), "begin", "end"))


def alert_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """On which days the filings received so far made each alert come up or go."""
    return alert_changes(*prepared(spark, folder))
