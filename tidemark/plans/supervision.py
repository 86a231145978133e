"""The monthly supervisory trigger report, composed from the generic operators.

Per firm, month and metric the report says whether the value moved beyond a
size-dependent tolerance since the previous month, or whether own funds fell below their
required minimum.  Stages:

1. metric series: own funds and required minimum from original filings of licensed firms
   (dealer-only credit organisations excluded), client counts per activity;
2. pairs: each value after the cutoff with last month's value (or the minimum with own
   funds of the same date), missing values as zero;
3. enrichment as valid on the date: curator, department, size category, credit sign;
4. measures, tolerance, label and fire flag from the rule table.

**Runs.**  Every stage carries a run column ``_run``.  A :class:`Schedule` lists runs as
``(run_time, load_time)``: run *k* sees fact rows received before its run time and the
dimension histories as they stood after the load at its load time.  Histories are
append-only, so the version a run would have matched for date *d* is the version of the
full history valid at ``least(d, load_time)``; no history is copied per run.  A backfill of
many runs is then one plan whose join and grouping keys include ``_run``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import concat_text, end_ts, ts_lit
from tidemark.operators import history as hist
from tidemark.operators import rules as R
from tidemark.operators.temporal import join_as_of, join_prior_period, join_same_period, to_intervals
from tidemark.plans.config import DEFAULT, SupervisionConfig
from tidemark.schemas import (
    COMPANY_V,
    CURATORS_V,
    END,
    FORM_LINES_V,
    INPUT_SCHEMAS,
    LICENSES_V,
    MONEY,
    REPORT_COLUMNS,
)
from tidemark.session import materialize, new_workspace

RUN = "_run"



# ---------------------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------------------


@dataclass(frozen=True)
class Tables:
    """The ten inputs of the job."""

    company: DataFrame
    licenses: DataFrame
    curators: DataFrame
    form_lines: DataFrame
    categorization: DataFrame
    credit_org: DataFrame
    report_forms: DataFrame
    own_funds: DataFrame
    min_funds: DataFrame
    client_counts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Tables:
        """Read ``<folder>/<name>.parquet`` for each input, projecting the fixed schema."""
        frames = {}
        for name, schema in INPUT_SCHEMAS.items():
            df = spark.read.parquet(f"{folder}/{name}.parquet")
            frames[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return cls(**frames)

    def replace(self, **frames: DataFrame) -> Tables:
        return Tables(**{**self.__dict__, **frames})


@dataclass(frozen=True)
class Histories:
    """Type-2 histories of the four dimensions and the category intervals."""

    company: DataFrame
    licenses: DataFrame
    curators: DataFrame
    form_lines: DataFrame
    categories: DataFrame

    @classmethod
    def build(cls, t: Tables) -> Histories:
        """Histories over all loads, derived in one pass per dimension."""
        return cls(
            company=hist.build_history(t.company, COMPANY_V),
            licenses=hist.build_history(t.licenses, LICENSES_V),
            curators=hist.build_history(t.curators, CURATORS_V),
            form_lines=hist.build_history(t.form_lines, FORM_LINES_V),
            categories=category_intervals(t.categorization),
        )


def category_intervals(categorization: DataFrame) -> DataFrame:
    """Size-category events as validity intervals per firm (ties broken by category)."""
    return to_intervals(categorization, ["inn"], "dates", keep=["category"], tie_break=["category"])


@dataclass(frozen=True)
class Schedule:
    """Runs as ``(run_time, load_time)`` pairs in ascending run time.

    ``filter_received`` restricts each run to fact rows with ``received_at < run_time``.
    """

    run_times: tuple[datetime, ...]
    load_times: tuple[datetime, ...]
    filter_received: bool = True

    def __post_init__(self):
        if len(self.run_times) != len(self.load_times) or not self.run_times:
            raise ValueError("a schedule needs one load time per run")
        if list(self.run_times) != sorted(self.run_times):
            raise ValueError("run times must ascend")

    @classmethod
    def everything(cls) -> Schedule:
        """One run seeing every fact row and the full histories."""
        return cls((END,), (END,), filter_received=False)

    @classmethod
    def single(cls, run_time: datetime, load_time: datetime | None = None) -> Schedule:
        return cls((run_time,), (load_time or run_time,))

    @property
    def size(self) -> int:
        return len(self.run_times)

    def _runs(self) -> Column:
        return F.array(*[ts_lit(r) for r in self.run_times])

    def _loads(self) -> Column:
        return F.array(*[ts_lit(t) for t in self.load_times])

    def stage(self, facts: DataFrame) -> DataFrame:
        """Fact rows tagged with every run that sees them (column ``_run``)."""
        if self.size == 1:
            staged = facts.where(F.col("received_at") < ts_lit(self.run_times[0])) if self.filter_received else facts
            return staged.withColumn(RUN, ts_lit(self.run_times[0]))
        first = F.size(F.filter(self._runs(), lambda r: r <= F.col("received_at")))
        runs = F.sequence(first, F.lit(self.size - 1))
        staged = facts.where(first < self.size).withColumn("_k", F.explode(runs))
        return staged.withColumn(RUN, F.element_at(self._runs(), F.col("_k") + 1)).drop("_k")

    def lookup_date(self, dates: Column) -> Column:
        """Date at which to look up dimension versions for ``dates`` within a run."""
        if self.size == 1:
            return dates if self.load_times[0] == END else F.least(dates, ts_lit(self.load_times[0]))
        load_of_run = F.element_at(F.map_from_arrays(self._runs(), self._loads()), F.col(RUN))
        return F.least(dates, load_of_run)

    def runs_frame(self, spark: SparkSession) -> DataFrame:
        """The schedule as a small DataFrame ``(_k, _run, _load)``."""
        rows = [(k, r, t) for k, (r, t) in enumerate(zip(self.run_times, self.load_times))]
        return spark.createDataFrame(rows, "_k int, _run timestamp_ntz, _load timestamp_ntz")


# ---------------------------------------------------------------------------------------
# Dealer-only exclusion
# ---------------------------------------------------------------------------------------


def _licence_appearance(h: Histories, cfg: SupervisionConfig) -> DataFrame:
    """Per (inn, class) the earliest time a company version with that inn and a licence
    version of its id of that class both exist; class ``B`` is any full-service licence,
    ``D`` the dealer licence.  All versions count, whatever their dates and delete flags."""
    cls = (
        F.when(F.col("lic_type").isin(*cfg.full_service_licences), F.lit("B"))
        .when(F.col("lic_type") == cfg.dealer_licence, F.lit("D"))
    )
    lic = (
        h.licenses.select("id", cls.alias("_class"), F.col("effective_from").alias("_lf"))
        .where(F.col("_class").isNotNull())
        .groupBy("id", "_class")
        .agg(F.min("_lf").alias("_lf"))
    )
    comp = h.company.groupBy("id", "inn").agg(F.min("effective_from").alias("_cf"))
    return (
        comp.join(lic, "id")
        .groupBy("inn", "_class")
        .agg(F.min(F.greatest("_cf", "_lf")).alias("_appear"))
    )


def exclusion_periods(t: Tables, h: Histories, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Credit organisations excluded as dealer-only, with the period of load times during
    which they are: ``inn, _from, _until`` (``_until`` NULL when open-ended).

    An inn is excluded at load time T when it held a dealer licence version by T and no
    full-service licence version by T.  NOT IN is null-aware: once any full-service holder
    has a NULL inn, nobody is excluded.
    """
    appear = _licence_appearance(h, cfg)
    b_null = appear.where(F.col("inn").isNull() & (F.col("_class") == "B")).agg(F.min("_appear")).scalar()
    per_inn = appear.where(F.col("inn").isNotNull()).groupBy("inn").agg(
        F.min(F.when(F.col("_class") == "D", F.col("_appear"))).alias("_from"),
        F.min(F.when(F.col("_class") == "B", F.col("_appear"))).alias("_b"),
    )
    credit = t.credit_org.where(F.col("inn").isNotNull()).select("inn").distinct()
    return (
        per_inn.join(credit, "inn", "left_semi")
        .where(F.col("_from").isNotNull())
        .withColumn("_bnull", b_null)
        .select("inn", "_from", F.least("_b", "_bnull").alias("_until"))
        .where(F.col("_until").isNull() | (F.col("_from") < F.col("_until")))
    )


def excluded_by_run(t: Tables, h: Histories, schedule: Schedule, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """``inn, _run`` for every run that excludes the inn.  The list is small (at most the
    credit organisations times the runs) and is checkpointed, so the series read a short,
    already evaluated table."""
    periods = exclusion_periods(t, h, cfg)
    loads = F.array(*[ts_lit(x) for x in schedule.load_times])
    runs = F.array(*[ts_lit(x) for x in schedule.run_times])
    ks = F.filter(
        F.sequence(F.lit(0), F.lit(schedule.size - 1)),
        lambda k: (F.element_at(loads, k + 1) >= F.col("_from"))
        & (F.col("_until").isNull() | (F.element_at(loads, k + 1) < F.col("_until"))),
    )
    return (
        periods.select("inn", F.explode(ks).alias("_k"))
        .select("inn", F.element_at(runs, F.col("_k") + 1).alias(RUN))
        .checkpoint(eager=True)
    )


def dealer_only_exclusion(t: Tables, h: Histories, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Credit organisations holding a dealer licence and no full-service licence, over the
    full histories: one row per inn."""
    return excluded_by_run(t, h, Schedule.everything(), cfg).select("inn").distinct()


def _not_excluded(df: DataFrame, excluded: DataFrame, schedule: Schedule) -> DataFrame:
    """Null-aware ``inn NOT IN (excluded inns of the row's run)``: a NULL inn passes only in
    runs whose exclusion list is empty."""
    if schedule.size == 1:
        # One run: whether its list is empty is a single scalar, evaluated once.
        kept = df.join(excluded.select("inn"), "inn", "left_anti")
        return kept.where(F.col("inn").isNotNull() | ~excluded.exists())
    kept = df.join(excluded, ["inn", RUN], "left_anti")
    busy_runs = excluded.select(RUN).distinct().withColumn("_busy", F.lit(True))
    kept = kept.join(busy_runs, RUN, "left")
    return kept.where(F.col("inn").isNotNull() | F.col("_busy").isNull()).drop("_busy")


# ---------------------------------------------------------------------------------------
# Metric series
# ---------------------------------------------------------------------------------------


def _licensed(df: DataFrame, h: Histories, types, at: Column, id_col: str = "id") -> DataFrame:
    lic = h.licenses.where(F.col("lic_type").isin(*types))
    return join_as_of(df, lic, [(id_col, "id")], at, how="left_semi")


def _capital_series(
    facts: DataFrame,
    t: Tables,
    h: Histories,
    schedule: Schedule,
    cfg: SupervisionConfig,
    line_filter: bool,
    excluded: DataFrame | None = None,
) -> DataFrame:
    rows = facts.where(F.col("dates").isNotNull()).select("id", "form_id", "line_id", "value", "dates", "received_at")
    lines = h.form_lines.where(F.col("line_name") == cfg.own_funds_line)
    if cfg.use_corrections:
        forms = t.report_forms.where(F.col("version").isNotNull()).groupBy("form_id").agg(F.max("version").alias("_version"))
    else:
        forms = t.report_forms.where(F.col("version") == 0).select("form_id")
    if schedule.size > 1:
        # Before rows are repeated for every run that sees them, drop those that no run
        # can keep: not an original filing, never an own-funds line, never a licensed or
        # known firm.  Each test is an equi semi join against a small key set; the line
        # comes first, since it keeps the fewest rows.
        if line_filter:
            rows = rows.join(lines.where(F.col("is_deleted") == 0).select("line_id").distinct(), "line_id", "left_semi")
        rows = rows.join(forms, "form_id", "left_semi")
        licensed = h.licenses.where((F.col("is_deleted") == 0) & F.col("lic_type").isin(*cfg.capital_licences))
        rows = rows.join(licensed.select("id").distinct(), "id", "left_semi")
        rows = rows.join(h.company.where(F.col("is_deleted") == 0).select("id").distinct(), "id", "left_semi")
    s = schedule.stage(rows).drop("received_at")
    at = schedule.lookup_date(F.col("dates"))
    if line_filter:
        s = join_as_of(s, lines, [("line_id", "line_id")], at, how="left_semi")
    if cfg.use_corrections:
        s = s.join(forms, "form_id")
    elif schedule.size == 1:
        s = s.join(forms, "form_id", "left_semi")
    s = _licensed(s, h, cfg.capital_licences, at)
    s = join_as_of(s, h.company, [("id", "id")], at, take={"inn": "inn", "name": "name"})
    if excluded is None:
        excluded = excluded_by_run(t, h, schedule, cfg)
    s = _not_excluded(s, excluded, schedule)
    if cfg.use_corrections:
        # Judged after all filters: a correction without the line replaces nothing.
        latest = F.max("_version").over(Window.partitionBy(RUN, "id", "dates"))
        s = s.withColumn("_latest", latest).where(F.col("_version") == F.col("_latest"))
    return s.select(RUN, "dates", "inn", "name", "value").dropDuplicates()


def own_funds_series(t: Tables, h: Histories, schedule: Schedule, cfg: SupervisionConfig = DEFAULT, excluded=None) -> DataFrame:
    """Own funds per firm and date: the own-funds line of original filings by firms holding
    a capital licence on the date, dealer-only credit organisations excluded.  Distinct
    ``(_run, dates, inn, name, value)``."""
    return _capital_series(t.own_funds, t, h, schedule, cfg, line_filter=True, excluded=excluded)


def minimum_funds_series(t: Tables, h: Histories, schedule: Schedule, cfg: SupervisionConfig = DEFAULT, excluded=None) -> DataFrame:
    """Required minimum per firm and date, selected like own funds but on every line."""
    return _capital_series(t.min_funds, t, h, schedule, cfg, line_filter=False, excluded=excluded)


def distinct_client_counts(t: Tables, h: Histories, schedule: Schedule, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """The distinct client counts filed per firm, activity and date: ``_run, dates, inn, name,
    trg_name, _v``."""
    names = dict(cfg.activities)
    metric = None
    for activity, name in cfg.activities:
        metric = F.when(F.col("bo_du_dep") == activity, F.lit(name)) if metric is None else metric.when(
            F.col("bo_du_dep") == activity, F.lit(name)
        )
    r = schedule.stage(
        t.client_counts.where(F.col("bo_du_dep").isin(*names) & F.col("dates").isNotNull()).select(
            "inn", "bo_du_dep", "clients", "dates", "received_at"
        )
    ).drop("received_at")
    at = schedule.lookup_date(F.col("dates"))
    r = join_as_of(r, h.company, [("inn", "inn")], at, take={"id": "_cid", "name": "name"})
    r = _licensed(r, h, cfg.client_licences, at, id_col="_cid")
    return r.select(
        RUN, "dates", "inn", "name", metric.alias("trg_name"), F.coalesce(F.col("clients"), F.lit(0)).alias("_v")
    ).distinct()


def client_count_series(t: Tables, h: Histories, schedule: Schedule, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Client counts per firm, activity and date.  Distinct counts are summed, so equal
    counts collapse before the sum.  Columns ``_run, dates, trg_name, inn, name, value``."""
    return distinct_client_counts(t, h, schedule, cfg).groupBy(RUN, "dates", "trg_name", "inn", "name").agg(F.sum("_v").cast("bigint").alias("value"))


# ---------------------------------------------------------------------------------------
# Pairs
# ---------------------------------------------------------------------------------------


def _after_cutoff(df: DataFrame, cfg: SupervisionConfig) -> DataFrame:
    return df.where(F.col("dates") > ts_lit(cfg.cutoff))


def own_funds_vs_prior(own: DataFrame, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Each own-funds value after the cutoff with the same firm's values 28-31 days earlier."""
    paired = join_prior_period(
        own, [RUN, "inn"], "dates", {"value": "_was"}, cfg.prior_min_days, cfg.prior_max_days,
        current=_after_cutoff(own, cfg),
    )
    return paired.select(
        RUN, "dates", "inn", "name", F.lit(R_name(cfg, R.CAPITAL)).alias("trg_name"),
        F.coalesce("_was", F.lit(0)).cast(MONEY).alias("trg_wasvalue"),
        F.coalesce("value", F.lit(0)).cast(MONEY).alias("trg_nowvalue"),
    )


def own_funds_vs_minimum(minimum: DataFrame, own: DataFrame, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Each required minimum after the cutoff with own funds of the same firm and date."""
    paired = join_same_period(_after_cutoff(minimum, cfg), own, [RUN, "inn", "dates"], {"value": "_own"})
    rows = paired.select(
        RUN, "dates", "inn", "name", F.lit(R_name(cfg, R.SHORTFALL)).alias("trg_name"),
        F.coalesce("value", F.lit(0)).cast(MONEY).alias("trg_wasvalue"),
        F.coalesce("_own", F.lit(0)).cast(MONEY).alias("trg_nowvalue"),
    )
    return distinct_sorted(rows, ["inn", "dates"])


def clients_vs_prior(clients: DataFrame, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Each client count after the cutoff with the same firm and activity's count 28-31 days
    earlier; counts stay integers."""
    paired = join_prior_period(
        clients, [RUN, "inn", "trg_name"], "dates", {"value": "_was"}, cfg.prior_min_days, cfg.prior_max_days,
        current=_after_cutoff(clients, cfg),
    )
    return paired.select(
        RUN, "dates", "inn", "name", "trg_name",
        F.coalesce("_was", F.lit(0)).cast("bigint").alias("trg_wasvalue"),
        F.col("value").cast("bigint").alias("trg_nowvalue"),
    )


def R_name(cfg: SupervisionConfig, kind: str) -> str:
    return next(r.name for r in cfg.rules if r.kind == kind)


@dataclass(frozen=True)
class Stages:
    """Intermediate results of one report computation."""

    own: DataFrame
    minimum: DataFrame
    clients: DataFrame
    own_pairs: DataFrame
    shortfall_pairs: DataFrame
    client_pairs: DataFrame
    pairs: DataFrame
    enriched: DataFrame
    report: DataFrame


def distinct_sorted(rows: DataFrame, first: list[str]) -> DataFrame:
    """Distinct rows, found by sorting them (by the columns ``first`` before the others).  ``distinct``
    would hold a task's rows twice in memory, in a hash table before and after they are dealt out."""
    order = Window.partitionBy(*first, *[c for c in rows.columns if c not in first]).orderBy(F.lit(0))
    return rows.withColumn("_copy", F.row_number().over(order)).where("_copy = 1").drop("_copy")


def metric_pairs(own_pairs: DataFrame, shortfall_pairs: DataFrame, client_pairs: DataFrame) -> DataFrame:
    """The three pair sets stacked, duplicates kept."""
    cols = [RUN, "dates", "inn", "name", "trg_name"]
    as_money = [F.col("trg_wasvalue").cast(MONEY).alias("trg_wasvalue"), F.col("trg_nowvalue").cast(MONEY).alias("trg_nowvalue")]
    return (
        own_pairs.select(*cols, *as_money)
        .unionByName(shortfall_pairs.select(*cols, *as_money))
        .unionByName(client_pairs.select(*cols, *as_money))
    )


def credit_sign(df: DataFrame, credit_org: DataFrame, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Adds ``sign``: credit organisation when the inn is on the credit list.  The list is
    de-duplicated first, so the left join never multiplies rows."""
    credit = credit_org.where(F.col("inn").isNotNull()).select("inn").distinct().withColumn("_ko", F.lit(True))
    return df.join(credit, "inn", "left").withColumn(
        "sign", F.when(F.col("_ko"), F.lit(cfg.credit_sign)).otherwise(F.lit(cfg.non_credit_sign))
    ).drop("_ko")


def enrich_attributes(pairs: DataFrame, t: Tables, h: Histories, schedule: Schedule, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Curator, department, category and credit sign as valid on each pair's date, plus the
    constant labels; identical rows collapse."""
    at = schedule.lookup_date(F.col("dates"))
    a = join_as_of(
        pairs, h.curators, [("inn", "inn")], at,
        take={"curator": "_curator", "department": "_department", "other_dep": "_other_dep"}, how="left",
    )
    a = join_as_of(a, h.categories, [("inn", "inn")], F.col("dates"), take={"category": "_category"}, how="left", live_only=False)
    # Dealt out first: otherwise each task would sort its rows with all their texts before the shuffle too.
    return distinct_sorted(labelled(a, t, cfg).repartition("dates", "inn", "name", "trg_name"), ["inn", "dates", "trg_name"])


def labelled(pairs: DataFrame, t: Tables, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Pairs with their firm's curator, department and category, or the defaults, the credit sign
    and the constant labels."""
    return credit_sign(pairs, t.credit_org, cfg).select(
        RUN, "dates", "inn", "name", "trg_name", "trg_wasvalue", "trg_nowvalue",
        F.lit(cfg.period).alias("period"),
        F.lit(cfg.views).alias("views"),
        F.coalesce("_curator", F.lit(cfg.default_curator)).alias("curator"),
        F.coalesce("_department", "_other_dep", F.lit(cfg.default_department)).alias("department"),
        F.coalesce("_category", F.lit(cfg.default_category)).alias("category"),
        "sign",
    )


def route(category: Column, department: Column, metric: Column, cfg: SupervisionConfig = DEFAULT) -> Column:
    """Second-unit routing for capital metrics of firms that are neither large nor under the
    default department."""
    routed = (category != cfg.large_category) & (department != cfg.default_department) & metric.isin(*cfg.routed_metrics)
    return F.when(routed, F.lit(cfg.route_target)).otherwise(F.lit(cfg.route_none))


def trigger_key(inn: Column, dates: Column, metric: Column, cfg: SupervisionConfig = DEFAULT) -> Column:
    """``<prefix><inn>_<year>_<month>_<suffix>``; the month is not zero-padded and a NULL inn
    contributes empty text."""
    return concat_text(
        F.lit(cfg.key_prefix), inn.cast("string"), F.lit("_"), F.year(dates).cast("string"), F.lit("_"),
        F.month(dates).cast("string"), F.lit("_"), R.lookup(cfg.rules, metric, "suffix"),
    )


def evaluate(enriched: DataFrame, cfg: SupervisionConfig = DEFAULT, keep_internal: bool = False) -> DataFrame:
    """Measures, tolerance, label and flag for enriched pairs; report columns plus ``_run``
    (and ``maximum``, ``p`` with ``keep_internal``)."""
    m = R.change_measures(F.col("trg_wasvalue"), F.col("trg_nowvalue"))
    e = enriched.select(
        *[c for c in enriched.columns if c not in ("trg_wasvalue", "trg_nowvalue")],
        *[v.alias(k) for k, v in m.items()],
    )
    metric = F.col("trg_name")
    e = e.withColumn("p", R.tolerance(cfg.rules, metric, F.col("maximum"), F.col("otn_ch")))
    e = e.select(
        "*",
        route(F.col("category"), F.col("department"), metric, cfg).alias("trg_dep"),
        trigger_key(F.col("inn"), F.col("dates"), metric, cfg).alias("trg_num"),
        R.lookup(cfg.rules, metric, "unit").alias("ed_izm"),
        R.range_label(cfg.rules, metric, F.col("trg_wasvalue"), F.col("p")).alias("diapazon"),
        R.fires(cfg.rules, metric, F.col("trg_wasvalue"), F.col("trg_nowvalue"), F.col("abs_ch"), F.col("otn_ch"), F.col("p")).alias("trig"),
    )
    extra = ["maximum", "p"] if keep_internal else []
    return e.select(RUN, *[c for c in REPORT_COLUMNS if c != "update_date"], *extra)


def stages(t: Tables, h: Histories, schedule: Schedule, cfg: SupervisionConfig = DEFAULT, write_series: bool = False) -> Stages:
    """All stages of a report.  With ``write_series`` the three series are written first: their pairs
    read each of them two or three times, and would derive it from the filings each time."""
    excluded = excluded_by_run(t, h, schedule, cfg)
    own = own_funds_series(t, h, schedule, cfg, excluded=excluded)
    minimum = minimum_funds_series(t, h, schedule, cfg, excluded=excluded)
    clients = client_count_series(t, h, schedule, cfg)
    if write_series:
        work = new_workspace(t.own_funds.sparkSession, "series")
        series = {"own_funds": own, "min_funds": minimum, "client_counts": clients}
        own, minimum, clients = (materialize(rows, f"{work}/{name}") for name, rows in series.items())
    own_pairs = own_funds_vs_prior(own, cfg)
    shortfall_pairs = own_funds_vs_minimum(minimum, own, cfg)
    client_pairs = clients_vs_prior(clients, cfg)
    pairs = metric_pairs(own_pairs, shortfall_pairs, client_pairs)
    enriched = enrich_attributes(pairs, t, h, schedule, cfg)
    return Stages(own, minimum, clients, own_pairs, shortfall_pairs, client_pairs, pairs, enriched, evaluate(enriched, cfg))


def stamp(report: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Report columns in order, with ``update_date`` = ``as_of`` or, without it, the run time."""
    upd = ts_lit(as_of) if as_of is not None else F.col(RUN)
    return report.select(*[c for c in REPORT_COLUMNS if c != "update_date"], upd.cast("timestamp_ntz").alias("update_date"))


def trigger_report(
    t: Tables,
    h: Histories,
    as_of: datetime,
    schedule: Schedule | None = None,
    cfg: SupervisionConfig = DEFAULT,
) -> DataFrame:
    """The stamped 20-column report.  Without a schedule it uses every fact row and the full
    histories; with one it returns the union of the runs' reports, each stamped with its
    run time (``as_of`` is then ignored)."""
    sched = schedule or Schedule.everything()
    report = stages(t, h, sched, cfg, write_series=True).report
    return stamp(report, as_of if schedule is None else None)


def sort_report(report: DataFrame) -> DataFrame:
    """Presentation order: metric name by code point, then firm with NULL last."""
    return report.orderBy(F.col("trg_name").asc(), F.col("inn").asc_nulls_last())


__all__ = [
    "RUN",
    "Histories",
    "Schedule",
    "Stages",
    "Tables",
    "category_intervals",
    "client_count_series",
    "clients_vs_prior",
    "credit_sign",
    "dealer_only_exclusion",
    "end_ts",
    "enrich_attributes",
    "evaluate",
    "metric_pairs",
    "minimum_funds_series",
    "own_funds_series",
    "own_funds_vs_minimum",
    "own_funds_vs_prior",
    "route",
    "sort_report",
    "stages",
    "stamp",
    "trigger_key",
    "trigger_report",
]
