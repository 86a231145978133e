"""Jobs over the filings: as-of joins, metric series, pairs, the trigger report and its
analyses.  Each job takes ``(spark, folder)`` and returns a DataFrame; the dimension
histories come from :func:`tidemark.plans.inputs.prepared`."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import month_end, month_index
from tidemark.operators import history as H
from tidemark.operators import rules as R
from tidemark.operators.temporal import join_as_of, join_prior_period, join_same_period
from tidemark.plans import supervision as S
from tidemark.plans.config import DEFAULT, OWN_FUNDS, SupervisionConfig
from tidemark.plans.inputs import prepared
from tidemark.session import materialize, new_workspace

REPORT_AS_OF = datetime(2025, 1, 1)
ROSTER_AS_OF = datetime(2024, 6, 15)

EVERYTHING = S.Schedule.everything()


def _drop_run(df: DataFrame) -> DataFrame:
    return df.drop(S.RUN)


def _stages(spark: SparkSession, folder: str, cfg: SupervisionConfig = DEFAULT, write_series: bool = False) -> tuple[S.Tables, S.Histories, S.Stages]:
    t, h = prepared(spark, folder)
    return t, h, S.stages(t, h, EVERYTHING, cfg, write_series)


def _enriched(spark: SparkSession, folder: str, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    return _stages(spark, folder, cfg, write_series=True)[2].enriched


# --- as-of joins -----------------------------------------------------------------------


def join_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each own-funds row with the firm's register version valid on its date; rows without
    one drop."""
    t, h = prepared(spark, folder)
    return join_as_of(t.own_funds, h.company, [("id", "id")], F.col("dates"), take={"inn": "inn", "name": "name"})


def join_point_in_time_left(spark: SparkSession, folder: str) -> DataFrame:
    """Each client count with the curator assignment valid on its date, kept without one."""
    t, h = prepared(spark, folder)
    return join_as_of(
        t.client_counts, h.curators, [("inn", "inn")], F.col("dates"),
        take={"curator": "curator", "department": "department", "other_dep": "other_dep"}, how="left",
    )


def licensed_filings(spark: SparkSession, folder: str, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Own-funds rows of firms with a live register version and a capital licence valid on
    the date; each row once, however many licences match."""
    t, h = prepared(spark, folder)
    at = F.col("dates")
    kept = join_as_of(t.own_funds, h.company, [("id", "id")], at, how="left_semi")
    lic = h.licenses.where(F.col("lic_type").isin(*cfg.capital_licences))
    return join_as_of(kept, lic, [("id", "id")], at, how="left_semi")


def unmatched_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Own-funds rows that find no valid firm version, counted per firm, date and reason:
    ``null_date``, ``unknown_firm`` or ``no_valid_version``."""
    t, h = prepared(spark, folder)
    dropped = join_as_of(t.own_funds, h.company, [("id", "id")], F.col("dates"), how="left_anti")
    known = t.company.where(F.col("id").isNotNull()).select("id").distinct().withColumn("_known", F.lit(True))
    d = dropped.join(known, "id", "left")
    reason = (
        F.when(F.col("dates").isNull(), F.lit("null_date"))
        .when(F.col("_known").isNull(), F.lit("unknown_firm"))
        .otherwise(F.lit("no_valid_version"))
    )
    return d.groupBy("id", "dates", reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))


def credit_org_sign(spark: SparkSession, folder: str, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Each current firm labelled credit organisation or non-credit organisation."""
    t, h = prepared(spark, folder)
    return S.credit_sign(H.current(h.company).select("id", "inn"), t.credit_org, cfg).select("id", "inn", "sign")


# --- series ----------------------------------------------------------------------------


def dealer_only_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Credit organisations with a dealer licence and no broker, depositary or asset-manager
    licence."""
    t, h = prepared(spark, folder)
    return S.dealer_only_exclusion(t, h)


def own_funds_series(spark: SparkSession, folder: str) -> DataFrame:
    """Own funds per firm and date from original filings of licensed firms."""
    return _drop_run(_stages(spark, folder)[2].own)


def minimum_funds_series(spark: SparkSession, folder: str) -> DataFrame:
    """Required minimum own funds per firm and date."""
    return _drop_run(_stages(spark, folder)[2].minimum)


def client_count_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly client counts per licensed firm and activity."""
    return _drop_run(_stages(spark, folder)[2].clients)


def join_prior_period_pairs(spark: SparkSession, folder: str, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Every own-funds value with the same firm's values 28-31 days earlier (no cutoff)."""
    own = _stages(spark, folder, cfg)[2].own
    paired = join_prior_period(own, [S.RUN, "inn"], "dates", {"value": "prior_value"}, cfg.prior_min_days, cfg.prior_max_days)
    return paired.select("inn", "dates", "value", "prior_dates", "prior_value")


def join_same_period_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every required minimum with own funds of the same firm and date (no cutoff)."""
    st = _stages(spark, folder)[2]
    paired = join_same_period(st.minimum, st.own, [S.RUN, "inn", "dates"], {"value": "own_value"})
    return paired.select("inn", "dates", F.col("value").alias("min_value"), "own_value")


def missing_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Months without own funds between a firm's first and last filed month."""
    own = _stages(spark, folder)[2].own.where(F.col("inn").isNotNull())
    months = own.select("inn", month_index(F.col("dates")).alias("_m")).distinct()
    span = months.groupBy("inn").agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    candidates = span.where(F.col("_hi") - F.col("_lo") > 1).select(
        "inn", F.explode(F.sequence(F.col("_lo") + 1, F.col("_hi") - 1)).alias("_m")
    )
    gaps = candidates.join(months, ["inn", "_m"], "left_anti")
    first_day = F.make_timestamp_ntz(((F.col("_m") - 1) / 12).cast("int"), (F.col("_m") - 1) % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return gaps.select("inn", month_end(first_day).alias("month_end"))


def conflicting_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Firm-dates whose own-funds or minimum series carry several values (NULL counts as
    one value)."""
    st = _stages(spark, folder)[2]

    def per(series: DataFrame, name: str) -> DataFrame:
        n = F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))
        return (
            series.groupBy("inn", "dates")
            .agg(n.cast("bigint").alias("n_values"))
            .where(F.col("n_values") >= 2)
            .select(F.lit(name).alias("series"), "inn", "dates", "n_values")
        )

    return per(st.own, "own_funds").unionByName(per(st.minimum, "minimum_funds"))


def approx_distinct_filers(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct filing firms per month (HyperLogLog++, relative error ``rsd``)."""
    t = S.Tables.read(spark, folder)
    return (
        t.own_funds.where(F.col("dates").isNotNull())
        .groupBy(month_end(F.col("dates")).alias("month_end"))
        .agg(F.approx_count_distinct("id", rsd).cast("double").alias("approx_firms"))
    )


# --- pairs and report stages -------------------------------------------------------------


def own_funds_vs_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Own funds after the cutoff with last month's value; missing is zero."""
    return _drop_run(_stages(spark, folder)[2].own_pairs)


def own_funds_vs_minimum(spark: SparkSession, folder: str) -> DataFrame:
    """Required minimum after the cutoff with own funds of the same date; missing is zero."""
    return _drop_run(_stages(spark, folder)[2].shortfall_pairs)


def clients_vs_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Client counts after the cutoff with last month's count; missing is zero."""
    return _drop_run(_stages(spark, folder)[2].client_pairs)


def metric_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """All was/now pairs stacked, duplicates kept."""
    return _drop_run(_stages(spark, folder)[2].pairs)


def enrich_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with curator, department, category, credit sign and labels valid on the date."""
    return _drop_run(_enriched(spark, folder))


def route_department(spark: SparkSession, folder: str, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """The routing decision for each (category, department, metric) that occurs."""
    e = _enriched(spark, folder, cfg)
    return e.select("category", "department", "trg_name").distinct().withColumn(
        "trg_dep", S.route(F.col("category"), F.col("department"), F.col("trg_name"), cfg)
    )


def trigger_identity(spark: SparkSession, folder: str, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Trigger key and unit for each (inn, dates, metric) that occurs."""
    e = _enriched(spark, folder, cfg)
    return e.select("inn", "dates", "trg_name").distinct().select(
        "inn", "dates", "trg_name",
        S.trigger_key(F.col("inn"), F.col("dates"), F.col("trg_name"), cfg).alias("trg_num"),
        R.lookup(cfg.rules, F.col("trg_name"), "unit").alias("ed_izm"),
    )


def change_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded values, difference, relative change and size for each distinct pair."""
    p = _stages(spark, folder)[2].pairs
    pairs = p.select(F.col("trg_wasvalue").alias("was"), F.col("trg_nowvalue").alias("now")).distinct()
    m = R.change_measures(F.col("was"), F.col("now"))
    return pairs.select("was", "now", *[v.alias(k) for k, v in m.items()])


def _evaluated(spark: SparkSession, folder: str, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    e = _enriched(spark, folder, cfg)
    return S.evaluate(e, cfg, keep_internal=True)


def tiered_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The tolerance for each distinct (metric, size, relative change)."""
    return _evaluated(spark, folder).select("trg_name", "maximum", "otn_ch", "p").distinct()


def range_label(spark: SparkSession, folder: str) -> DataFrame:
    """The tolerated range as text for each distinct (metric, rounded was, tolerance)."""
    return _evaluated(spark, folder).select("trg_name", "trg_wasvalue", "p", "diapazon").distinct()


def trigger_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The fire decision for each distinct combination of rounded measures and tolerance."""
    return _evaluated(spark, folder).select(
        "trg_name", "trg_wasvalue", "trg_nowvalue", "abs_ch", "otn_ch", "p", "trig"
    ).distinct()


def report_over_everything(spark: SparkSession, folder: str, as_of: datetime = REPORT_AS_OF, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """The trigger report over full histories and every fact row, stamped ``as_of``."""
    t, h = prepared(spark, folder)
    return S.trigger_report(t, h, as_of, cfg=cfg)


def trigger_report(spark: SparkSession, folder: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The monthly trigger report, written as the run's report table and returned as read
    back."""
    report = report_over_everything(spark, folder, as_of)
    return materialize(report, f"{new_workspace(spark, 'trigger-report')}/report")


def sorted_report(spark: SparkSession, folder: str) -> DataFrame:
    """The trigger report ordered by metric name, then firm (NULL last)."""
    return S.sort_report(report_over_everything(spark, folder))


def trigger_counts_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows and fired alerts per department, routing, metric and month."""
    r = report_over_everything(spark, folder)
    return r.groupBy("department", "trg_dep", "trg_name", "dates").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("trig")).cast("bigint").alias("n_fired")
    )


def approx_change_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5/0.9/0.99 quantiles of |relative change| per metric, non-zero bases
    only (Greenwald-Khanna summaries, rank error about 1/accuracy)."""
    r = report_over_everything(spark, folder).where(F.col("trg_wasvalue") != 0)
    q = F.percentile_approx(F.abs(F.col("otn_ch")).cast("double"), [0.5, 0.9, 0.99], accuracy)
    return r.groupBy("trg_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "trg_name", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("q50", "q90", "q99"))]
    )


def threshold_what_if(spark: SparkSession, folder: str, bound: Decimal = Decimal(350), p: Decimal = Decimal("0.28")) -> DataFrame:
    """Own-funds alerts whose label or outcome would change if the band above ``bound``
    million had tolerance ``p`` (the correction of the unreachable band)."""
    t, h = prepared(spark, folder)
    corrected = DEFAULT.with_rules(r.with_band(bound, p) if r.name == OWN_FUNDS else r for r in DEFAULT.rules)
    e = S.stages(t, h, EVERYTHING, DEFAULT, write_series=True).enriched.where(F.col("trg_name") == OWN_FUNDS)
    m = R.change_measures(F.col("trg_wasvalue"), F.col("trg_nowvalue"))
    metric = F.col("trg_name")

    def judged(rules):
        tol = R.tolerance(rules, metric, m["maximum"], m["otn_ch"])
        label = R.range_label(rules, metric, m["trg_wasvalue"], tol)
        flag = R.fires(rules, metric, m["trg_wasvalue"], m["trg_nowvalue"], m["abs_ch"], m["otn_ch"], tol)
        return label, flag

    label_now, flag_now = judged(DEFAULT.rules)
    label_new, flag_new = judged(corrected.rules)
    out = e.select(
        S.trigger_key(F.col("inn"), F.col("dates"), metric).alias("trg_num"),
        "dates",
        "inn",
        m["otn_ch"].alias("otn_ch"),
        label_now.alias("diapazon"),
        flag_now.alias("trig"),
        label_new.alias("new_diapazon"),
        flag_new.alias("new_trig"),
    )
    return out.where((F.col("diapazon") != F.col("new_diapazon")) | (F.col("trig") != F.col("new_trig")))


def supervision_roster(spark: SparkSession, folder: str, at: datetime = ROSTER_AS_OF, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Each firm valid at ``at`` with its licence types, curator, department, size category
    and credit sign as valid at ``at``."""
    t, h = prepared(spark, folder)
    firms = H.as_of(h.company, at).select("id", "inn", "name")
    lic = (
        H.as_of(h.licenses, at)
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("lic_type")).alias("lic_types"))
    )
    cur = H.as_of(h.curators, at).select(
        "inn", F.col("curator").alias("_curator"), F.col("department").alias("_department"), F.col("other_dep").alias("_other_dep")
    )
    cat = H.as_of(h.categories.withColumn("is_deleted", F.lit(0)), at).select("inn", F.col("category").alias("_category"))
    r = firms.join(lic, "id", "left").join(cur, "inn", "left").join(cat, "inn", "left")
    r = S.credit_sign(r, t.credit_org, cfg)
    return r.select(
        "id", "inn", "name",
        F.coalesce(F.col("lic_types"), F.array().cast("array<string>")).alias("lic_types"),
        F.coalesce("_curator", F.lit(cfg.default_curator)).alias("curator"),
        F.coalesce("_department", "_other_dep", F.lit(cfg.default_department)).alias("department"),
        F.coalesce("_category", F.lit(cfg.default_category)).alias("category"),
        "sign",
    )


