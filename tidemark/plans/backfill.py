"""The trigger reports of many runs at once.

Most report rows are the same in many successive runs.  So no row is repeated for each run that
sees it: every row carries the first and last number (``_first``, ``_last``, from 0) of a span of
successive runs.  Which version of a dimension a run sees only moves forward with its load, so a
version, too, holds for one span of runs; joins keep the runs that both sides have in common.
The result equals that of :func:`tidemark.plans.supervision.trigger_report` for each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ts_lit
from tidemark.operators import rules as R
from tidemark.operators.temporal import join_as_of, join_prior_period, join_same_period, valid_at
from tidemark.plans import supervision as S
from tidemark.plans.config import DEFAULT, SupervisionConfig
from tidemark.schemas import MONEY, REPORT_COLUMNS
from tidemark.session import materialize, new_workspace

SPAN = ["_first", "_last"]
OTHER_SPAN = {"_first": "_other_first", "_last": "_other_last"}


def _count(times, test) -> Column:
    return F.size(F.filter(F.array(*map(ts_lit, times)), test))


def _seen(facts: DataFrame, schedule: S.Schedule) -> DataFrame:
    """Facts with the runs that see them: all from the first after their arrival."""
    first = _count(schedule.run_times, lambda r: r <= F.col("received_at"))
    return facts.withColumns({"_first": first, "_last": F.lit(schedule.size - 1)}).where("_first <= _last").drop("received_at")


def merge_spans(rows: DataFrame) -> DataFrame:
    """Distinct rows, each with spans that don't meet."""
    row = [c for c in rows.columns if c not in SPAN]
    whole = Window.partitionBy(*row)
    order = whole.orderBy(*SPAN)
    # Only windows over the same order: grouping would hold every distinct row in memory.
    reach = F.max("_last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.withColumns({"_reach": reach, "_end": F.max("_last").over(whole)}).where("_reach IS NULL OR _first > _reach + 1")
    # A merged span reaches as far as the spans before the next one do.
    return starts.select(*row, "_first", F.coalesce(F.lead("_reach").over(order), "_end").alias("_last"))


def _valid_times(history: DataFrame, key: str) -> DataFrame:
    """The times in which a key has any live version, without overlaps."""
    order = Window.partitionBy(key).orderBy("effective_from", "effective_to")
    reach = F.max("effective_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = valid_at(history).where("effective_from <= effective_to").withColumn("_new", (reach.isNull() | (F.col("effective_from") > reach)).cast("int"))
    rows = rows.withColumn("_part", F.sum("_new").over(order))
    return rows.groupBy(key, "_part").agg(F.min("effective_from").alias("effective_from"), F.max("effective_to").alias("effective_to"))


def _with_versions(rows: DataFrame, versions: DataFrame, schedule: S.Schedule, on: tuple[str, str], take: dict[str, str], how: str = "inner") -> DataFrame:
    """Each row with the versions that runs of its span see for its date, and the spans of
    those runs; with ``left``, rows also stay without a version for their other runs."""
    end = F.col("effective_to")
    v = versions.select(
        F.col(on[1]).alias("_key"), *[F.col(c).alias(a) for c, a in take.items()], F.col("effective_from").alias("_from"), end.alias("_to"),
        _count(schedule.load_times, lambda x: x < F.col("effective_from")).alias("_other_first"),
        (_count(schedule.load_times, lambda x: x <= end) - 1).alias("_until"),
    )
    last = F.when(F.col("dates") <= F.col("_to"), F.lit(schedule.size - 1)).otherwise(F.col("_until"))
    common = F.greatest("_first", "_other_first") <= F.least(F.col("_last"), last)
    joined = rows.join(v, (rows[on[0]] == F.col("_key")) & (F.col("_from") <= F.col("dates")) & common, how).withColumn("_other_last", last)
    columns = [c for c in rows.columns if c not in SPAN]
    if how == "left":
        return _beside(joined, columns, list(take.values()))
    return joined.select(*columns, *take.values(), F.greatest("_first", "_other_first").alias("_first"), F.least("_last", "_other_last").alias("_last"))


def _beside(joined: DataFrame, row: list[str], taken: list[str]) -> DataFrame:
    """A left join's rows beside each partner for the runs that both have in common, and alone
    for the runs without any partner.  Repeated rows may collapse."""
    order = Window.partitionBy(*row, *SPAN).orderBy("_other_first", "_other_last")
    reach = F.max("_other_last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = joined.withColumns({"_reach": F.greatest(reach, F.col("_first") - 1), "_more": F.lead(F.lit(True)).over(order)})

    def span(first, last, partner: bool) -> Column:
        return F.struct(first.alias("first"), last.alias("last"), F.lit(partner).alias("partner"))

    spans = F.array(
        span(F.greatest("_first", "_other_first"), F.when(F.col("_other_first").isNotNull(), F.least("_last", "_other_last")), True),
        span(F.col("_reach") + 1, F.when(F.col("_other_first").isNotNull(), F.least(F.col("_last"), F.col("_other_first") - 1)), False),
        span(F.greatest("_reach", "_other_last") + 1, F.when(F.col("_more").isNull(), F.col("_last")), False),
    )
    out = joined.withColumn("_span", F.explode(F.filter(spans, lambda s: s["first"] <= s["last"])))
    partner = F.col("_span.partner")
    return out.select(*row, *[F.when(partner, F.col(c)).alias(c) for c in taken], F.col("_span.first").alias("_first"), F.col("_span.last").alias("_last"))


def _without_excluded(rows: DataFrame, schedule: S.Schedule, excluded: DataFrame) -> DataFrame:
    """Null-aware ``inn NOT IN (excluded inns)`` for each run: a NULL inn passes only in runs
    whose exclusion list is empty."""
    busy = {k for first, last in excluded.select(*OTHER_SPAN.values()).distinct().collect() for k in range(first, last + 1)}
    free = [k for k in range(schedule.size) if k not in busy]
    span = lambda first, last: F.struct(first.alias("_first"), last.alias("_last"))
    columns = [c for c in rows.columns if c not in SPAN]
    joined = rows.join(excluded, "inn", "left")
    nobody = F.array(*[span(F.greatest(F.col("_first"), F.lit(k)), F.least(F.col("_last"), F.lit(k))) for k in free]).cast("array<struct<_first:int,_last:int>>")
    around = F.array(
        span(F.col("_first"), F.least(F.col("_last"), F.col("_other_first") - 1)),
        span(F.greatest(F.col("_first"), F.col("_other_last") + 1), F.when(F.col("_other_last").isNotNull(), F.col("_last"))),
    )
    spans = F.when(F.col("inn").isNull(), nobody).otherwise(around)
    return joined.select(*columns, F.inline(F.filter(spans, lambda s: s["_first"] <= s["_last"])))


def _excluded(t: S.Tables, h: S.Histories, schedule: S.Schedule, cfg: SupervisionConfig) -> DataFrame:
    """``inn`` and the span of the runs that exclude it."""
    first = _count(schedule.load_times, lambda x: x < F.col("_from"))
    last = F.when(F.col("_until").isNull(), F.lit(schedule.size)).otherwise(_count(schedule.load_times, lambda x: x < F.col("_until"))) - 1
    periods = S.exclusion_periods(t, h, cfg).select("inn", first.alias("_other_first"), last.alias("_other_last"))
    return periods.where("_other_first <= _other_last").checkpoint(eager=True)


def _capital_series(facts, t: S.Tables, h: S.Histories, schedule: S.Schedule, cfg: SupervisionConfig, own_line: bool, excluded: DataFrame) -> DataFrame:
    rows = facts.where(F.col("dates").isNotNull()).select("id", "form_id", "line_id", "value", "dates", "received_at")
    rows = _seen(rows, schedule)
    if own_line:  # first, since it keeps the fewest rows
        lines = _valid_times(h.form_lines.where(F.col("line_name") == cfg.own_funds_line), "line_id")
        rows = _with_versions(rows, lines, schedule, ("line_id", "line_id"), {})
    if cfg.use_corrections:
        rows = rows.join(t.report_forms.where("version IS NOT NULL").groupBy("form_id").agg(F.max("version").alias("_version")), "form_id")
    else:
        rows = rows.join(t.report_forms.where("version = 0").select("form_id"), "form_id", "left_semi")
    licences = _valid_times(h.licenses.where(F.col("lic_type").isin(*cfg.capital_licences)), "id")
    rows = _with_versions(rows, licences, schedule, ("id", "id"), {})
    rows = _with_versions(rows, valid_at(h.company), schedule, ("id", "id"), {"inn": "inn", "name": "name"})
    rows = _without_excluded(rows, schedule, excluded)
    if cfg.use_corrections:  # which correction is the latest differs from run to run
        rows = rows.withColumn("_first", F.explode(F.sequence("_first", "_last"))).withColumn("_last", F.col("_first"))
        latest = F.max("_version").over(Window.partitionBy("_first", "id", "dates"))
        rows = rows.withColumn("_latest", latest).where("_version = _latest")
    return merge_spans(rows.select("dates", "inn", "name", "value", *SPAN))


def _client_series(t: S.Tables, h: S.Histories, schedule: S.Schedule, cfg: SupervisionConfig) -> DataFrame:
    """Sums of the distinct counts, each for the runs in which it doesn't change."""
    names = F.create_map(*[F.lit(x) for pair in cfg.activities for x in pair])
    rows = t.client_counts.where(F.col("bo_du_dep").isin(*dict(cfg.activities)) & F.col("dates").isNotNull())
    rows = _seen(rows.select("inn", "bo_du_dep", "clients", "dates", "received_at"), schedule)
    rows = _with_versions(rows, valid_at(h.company), schedule, ("inn", "inn"), {"id": "_cid", "name": "name"})
    licences = _valid_times(h.licenses.where(F.col("lic_type").isin(*cfg.client_licences)), "id")
    rows = _with_versions(rows, licences, schedule, ("_cid", "id"), {})
    key = ["dates", "trg_name", "inn", "name"]
    count = F.coalesce(F.col("clients"), F.lit(0)).alias("_v")
    rows = merge_spans(rows.select("dates", names[F.col("bo_du_dep")].alias("trg_name"), "inn", "name", count, *SPAN))
    ends = F.array(
        F.struct(F.col("_first").alias("_first"), F.col("_v").alias("_more"), F.lit(1).alias("_n")),
        F.struct((F.col("_last") + 1).alias("_first"), (-F.col("_v")).alias("_more"), F.lit(-1).alias("_n")),
    )
    steps = rows.select(*key, F.inline(ends)).groupBy(*key, "_first").agg(F.sum("_more").alias("_more"), F.sum("_n").alias("_n"))
    order = Window.partitionBy(*key).orderBy("_first")
    sums = steps.select(*key, F.sum("_more").over(order).cast("bigint").alias("value"), F.sum("_n").over(order).alias("_n"), "_first", (F.lead("_first").over(order) - 1).alias("_last"))
    return sums.where("_n > 0").drop("_n")


def report_spans(t: S.Tables, h: S.Histories, schedule: S.Schedule, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """The report rows of all runs of ``schedule``, without ``update_date``: each row once for
    every span of successive runs (``_first`` to ``_last``) that report it."""
    if list(schedule.load_times) != sorted(schedule.load_times):
        raise ValueError("load times must ascend")
    excluded = _excluded(t, h, schedule, cfg)
    # Written first: the pairs below read each series two or three times, and would derive it from
    # the filings each time.
    work = new_workspace(t.own_funds.sparkSession, "series")
    own = materialize(_capital_series(t.own_funds, t, h, schedule, cfg, True, excluded), f"{work}/own_funds")
    minimum = materialize(_capital_series(t.min_funds, t, h, schedule, cfg, False, excluded), f"{work}/min_funds")
    clients = materialize(_client_series(t, h, schedule, cfg), f"{work}/client_counts")

    def reported(series: DataFrame) -> DataFrame:
        return series.where(F.col("dates") > ts_lit(cfg.cutoff))

    def prior(series: DataFrame, keys: list[str]) -> DataFrame:
        pairs = join_prior_period(series, keys, "dates", {"value": "_other", **OTHER_SPAN}, cfg.prior_min_days, cfg.prior_max_days, current=reported(series))
        return _beside(pairs, [c for c in series.columns if c not in SPAN], ["_other"])

    same = join_same_period(reported(minimum), own, ["inn", "dates"], {"value": "_other", **OTHER_SPAN})
    pairs = S.metric_pairs(
        _pair(prior(own, ["inn"]), "_other", "value", S.R_name(cfg, R.CAPITAL)),
        _pair(_beside(same, ["dates", "inn", "name", "value"], ["_other"]), "value", "_other", S.R_name(cfg, R.SHORTFALL)),
        _pair(prior(clients, ["trg_name", "inn"]), "_other", "value"),
    )
    pairs = pairs.select("*", f"{S.RUN}.*").drop(S.RUN)
    curators = {"curator": "_curator", "department": "_department", "other_dep": "_other_dep"}
    rows = _with_versions(pairs, valid_at(h.curators), schedule, ("inn", "inn"), curators, "left")
    rows = join_as_of(rows, h.categories, [("inn", "inn")], F.col("dates"), take={"category": "_category"}, how="left", live_only=False)
    labelled = S.labelled(rows.withColumn(S.RUN, F.struct(*SPAN)), t, cfg).select("*", f"{S.RUN}.*").drop(S.RUN)
    report = S.evaluate(merge_spans(labelled).withColumn(S.RUN, F.struct(*SPAN)).drop(*SPAN), cfg)
    return report.select(*[c for c in REPORT_COLUMNS if c != "update_date"], f"{S.RUN}.*")


def _pair(rows: DataFrame, was: str, now: str, metric: str | None = None) -> DataFrame:
    value = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY)
    name = F.lit(metric) if metric else F.col("trg_name")
    return rows.select(F.struct(*SPAN).alias(S.RUN), "dates", "inn", "name", name.alias("trg_name"), value(was).alias("trg_wasvalue"), value(now).alias("trg_nowvalue"))


def each_run(spans: DataFrame, schedule: S.Schedule) -> DataFrame:
    """The rows of every run's report, stamped with its run time."""
    times = F.array(*map(ts_lit, schedule.run_times))
    rows = spans.withColumn("_k", F.explode(F.sequence("_first", "_last")))
    return rows.select(*[c for c in REPORT_COLUMNS if c != "update_date"], F.get(times, F.col("_k")).cast("timestamp_ntz").alias("update_date"))
