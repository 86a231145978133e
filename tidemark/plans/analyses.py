"""Questions that supervisors ask of the report and of the filings behind it.

Each analysis is a function of DataFrames; the job of the same purpose takes
``(spark, folder)``.  Jobs that read the report more than once write it first."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import end_of_month, month_index, ts_lit
from tidemark.operators import history as H
from tidemark.operators.temporal import join_as_of, valid_at
from tidemark.plans import reporting
from tidemark.plans import supervision as S
from tidemark.plans.config import DEFAULT, OWN_FUNDS, SHORTFALL_NAME, SupervisionConfig
from tidemark.plans.inputs import prepared
from tidemark.schemas import DIMENSIONS
from tidemark.session import materialize, new_workspace

# --- shortfalls ----------------------------------------------------------------------------


def shortfall_episodes(report: DataFrame) -> DataFrame:
    """Unbroken runs of calendar months in which a firm's own funds were below the minimum, with
    the largest gap.  A month without a row, or without an alert, ends a run; a run is open if it
    lasts until the latest month of the whole report."""
    month = month_index(F.col("dates"))
    short = report.where((F.col("trg_name") == SHORTFALL_NAME) & F.col("inn").isNotNull() & (F.col("trig") == 1))
    months = short.groupBy("inn", month.alias("_m")).agg(F.max(-F.col("abs_ch")).alias("_gap"))
    # Within a run, the month and its number in the firm's list grow alike.
    run = F.col("_m") - F.row_number().over(Window.partitionBy("inn").orderBy("_m"))
    found = months.withColumn("_run", run).groupBy("inn", "_run").agg(
        F.min("_m").alias("_first"), F.max("_m").alias("_last"), F.count("*").alias("n_months"), F.max("_gap").alias("_gap")
    )
    return found.select(
        "inn", end_of_month("_first").alias("first_month"), end_of_month("_last").alias("last_month"), "n_months",
        F.col("_gap").cast("decimal(22,2)").alias("largest_gap"),
        (F.col("_last") == report.agg(F.max(month)).scalar()).alias("is_open"),
    )


def shortfall_episodes_of_firms(spark: SparkSession, folder: str) -> DataFrame:
    """How long and how deeply each firm stayed below its required minimum."""
    return shortfall_episodes(reporting.trigger_report(spark, folder))


# --- workload ------------------------------------------------------------------------------


def workload_trend(report: DataFrame) -> DataFrame:
    """Alerts per department and calendar month, from the report's earliest to its latest month,
    with the change from the month before.  Months without alerts count 0."""
    month = month_index(F.col("dates"))
    fired = report.groupBy("department", month.alias("_m")).agg(F.sum("trig").cast("long").alias("_n"))
    span = report.agg(F.min(month).alias("_lo"), F.max(month).alias("_hi"))
    grid = report.select("department").distinct().withColumns({"_lo": span.select("_lo").scalar(), "_hi": span.select("_hi").scalar()})
    grid = grid.where(F.col("_lo").isNotNull()).select("department", F.explode(F.sequence("_lo", "_hi")).alias("_m"))
    same = [grid["department"].eqNullSafe(fired["department"]), grid["_m"] == fired["_m"]]
    months = grid.join(fired, same, "left").select(grid["department"], grid["_m"], F.coalesce("_n", F.lit(0)).cast("long").alias("n_fired"))
    before = F.lag("n_fired").over(Window.partitionBy("department").orderBy("_m"))
    return months.select("department", end_of_month("_m").alias("month_end"), "n_fired", (F.col("n_fired") - before).alias("change"))


def department_workload_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per department and month with the change from the month before."""
    return workload_trend(reporting.trigger_report(spark, folder))


WORKLIST = ["trg_num", "dates", "department", "curator", "inn", "name", "trg_name", "trg_wasvalue", "trg_nowvalue", "abs_ch", "otn_ch", "diapazon"]


def worklists(report: DataFrame) -> DataFrame:
    """The distinct alerts of every person in charge.  ``curator`` parts persons by semicolons and
    may add notes in brackets; alerts that it leaves to nobody have the person NULL."""
    names = F.transform(F.split("curator", ";"), lambda part: F.trim(F.substring_index(part, "(", 1)))
    persons = F.array_distinct(F.filter(names, lambda name: ~name.isin("", "-")))
    fired = report.where(F.col("trig") == 1).select(*WORKLIST).distinct()
    return fired.select(F.explode_outer(persons).alias("person"), *WORKLIST)


def curator_worklists(spark: SparkSession, folder: str) -> DataFrame:
    """Every person's alerts, each person's list written to a folder of its own."""
    lists = worklists(reporting.trigger_report(spark, folder))
    path = f"{new_workspace(spark, 'worklists')}/lists"
    lists.withColumn("_list", F.col("person")).write.partitionBy("_list").parquet(path)
    return spark.read.parquet(path).drop("_list")


# --- filings -------------------------------------------------------------------------------


def correction_effects(original: DataFrame, corrected: DataFrame) -> DataFrame:
    """Capital alerts that differ between the report on original filings and the one on corrected
    filings; NULL where a report lacks the key."""
    fired = lambda report, name: report.where(F.col("trg_name").isin(OWN_FUNDS, SHORTFALL_NAME)).select(
        "trg_num", "trg_name", F.lit(name).alias("_report"), "trig"
    )
    both = fired(original, "original").unionByName(fired(corrected, "corrected")).groupBy("trg_num", "trg_name")
    outcome = lambda name: F.max(F.when(F.col("_report") == name, F.col("trig"))).cast("int").alias(f"fired_{name}")
    return both.agg(outcome("original"), outcome("corrected")).where(~F.col("fired_original").eqNullSafe(F.col("fired_corrected")))


def effects_of_corrections(spark: SparkSession, folder: str, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Which capital alerts would come or go if the latest corrections counted."""
    path = new_workspace(spark, "corrections")
    configs = {"original": cfg, "corrected": replace(cfg, use_corrections=True)}
    reports = [materialize(reporting.report_over_everything(spark, folder, cfg=c), f"{path}/{name}") for name, c in configs.items()]
    return correction_effects(*reports)


def _first_failing(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule that isn't met, or ``reported``."""
    unmet = lambda met: ~F.coalesce(met, F.lit(False))
    return F.coalesce(*[F.when(unmet(met), F.lit(name)) for name, met in rules], F.lit("reported"))


def reconcile_filings(t: S.Tables, h: S.Histories, cfg: SupervisionConfig = DEFAULT) -> DataFrame:
    """Counts of all filed rows by date and by the first rule that keeps them out of the report.

    Rules are judged once for each firm and date, form, and line and date, never for each row, and
    rows are counted before they are joined, so a firm with many filings stays small."""
    yes = F.lit(True)
    at = F.col("dates")
    excluded = S.dealer_only_exclusion(t, h, cfg)
    nobody = excluded.agg(F.count("*") == 0).scalar()
    after = at > ts_lit(cfg.cutoff)

    def licensed(pairs: DataFrame, types, firm: str) -> DataFrame:
        return join_as_of(pairs, h.licenses.where(F.col("lic_type").isin(*types)), [(firm, "id")], at, how="left_semi")

    firms = t.own_funds.select("id", "dates").unionByName(t.min_funds.select("id", "dates")).where(at.isNotNull()).distinct()
    firms = join_as_of(firms, h.company, [("id", "id")], at, take={"inn": "inn"})
    licences = licensed(firms, cfg.capital_licences, "id").select("id", "dates", yes.alias("_licence"))
    firms = firms.join(licences, ["id", "dates"], "left").join(excluded.withColumn("_dealer", yes), "inn", "left")
    admitted = F.when(F.col("inn").isNull(), nobody).otherwise(F.col("_dealer").isNull())
    firms = firms.select("id", "dates", yes.alias("_firm"), "_licence", admitted.alias("_admitted"))
    originals = t.report_forms.where(F.col("version") == 0).select("form_id").distinct().withColumn("_original", yes)
    lines = h.form_lines.where(F.col("line_name") == cfg.own_funds_line)

    def capital(source: str, any_line: bool) -> DataFrame:
        rows = getattr(t, source).select("id", "form_id", "line_id", "dates")
        if any_line:
            rows = rows.withColumn("_line", yes)
        else:
            rows = join_as_of(rows, lines, [("line_id", "line_id")], at, take={"line_id": "_of"}, how="left").withColumn("_line", F.col("_of").isNotNull())
        counted = rows.groupBy("id", "form_id", "dates", "_line").agg(F.count("*").alias("n_rows"))
        counted = counted.join(originals, "form_id", "left").groupBy("id", "dates", "_line", "_original").agg(F.sum("n_rows").alias("n_rows"))
        rules = [
            ("no_firm", F.col("_firm")), ("no_licence", F.col("_licence")), ("not_original", F.col("_original")),
            ("other_line", F.col("_line")), ("excluded", F.col("_admitted")), ("before_cutoff", after),
        ]
        return counted.join(firms, ["id", "dates"], "left").select(F.lit(source).alias("source"), "dates", _first_failing(rules).alias("outcome"), "n_rows")

    counts = t.client_counts.groupBy("inn", "bo_du_dep", "dates").agg(F.count("*").alias("n_rows"))
    clients = join_as_of(counts.select("inn", "dates").distinct(), h.company, [("inn", "inn")], at, take={"id": "_id"})
    holders = licensed(clients, cfg.client_licences, "_id").select("inn", "dates", yes.alias("_licence")).distinct()
    clients = clients.select("inn", "dates", yes.alias("_firm")).distinct().join(holders, ["inn", "dates"], "left")
    known = F.col("bo_du_dep").isin(*[activity for activity, _ in cfg.activities])
    rules = [("no_firm", F.col("_firm")), ("no_licence", F.col("_licence")), ("other_activity", known), ("before_cutoff", after)]
    counts = counts.join(clients, ["inn", "dates"], "left").select(F.lit("client_counts").alias("source"), "dates", _first_failing(rules).alias("outcome"), "n_rows")
    rows = capital("own_funds", any_line=False).unionByName(capital("min_funds", any_line=True)).unionByName(counts)
    return rows.groupBy("source", "dates", "outcome").agg(F.sum("n_rows").cast("long").alias("n_rows"))


def filing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every filed row."""
    return reconcile_filings(*prepared(spark, folder))


#: The licence that each activity needs: broker, asset manager, depositary.
NEEDED_LICENCES = {"Брокерская деятельность": "PT_BR", "Доверительное управление": "PT_SC", "Депозитарная деятельность": "PT_DP"}


def unlicensed_activity(counts: DataFrame, company: DataFrame, licenses: DataFrame, needed: dict[str, str] = NEEDED_LICENCES) -> DataFrame:
    """Client counts of firms that held no licence for the activity at the time, with the reason:
    ``unregistered``, ``ended``, ``not_yet`` or ``never``."""
    key = ["inn", "bo_du_dep", "dates"]
    at = F.col("dates")
    rows = counts.where((F.col("clients") > 0) & F.col("bo_du_dep").isin(*needed)).select(*key, "clients").distinct()
    rows = rows.groupBy(*key).agg(F.sum("clients").cast("long").alias("clients"))
    licence = F.element_at(F.create_map(*[F.lit(x) for pair in needed.items() for x in pair]), F.col("bo_du_dep"))
    firms = join_as_of(rows, company, [("inn", "inn")], at, take={"id": "_id"}, how="left").withColumn("_type", licence)
    held = valid_at(licenses).select(F.col("id").alias("_id"), F.col("lic_type").alias("_type"), "effective_from", "effective_to")
    firms = firms.join(held, ["_id", "_type"], "left")
    some = lambda condition: F.coalesce(F.max(condition), F.lit(False))
    judged = firms.groupBy(*key, "clients").agg(
        F.max(F.col("_id").isNotNull()).alias("_known"),
        some((F.col("effective_from") <= at) & (at <= F.col("effective_to"))).alias("_held"),
        some(F.col("effective_to") < at).alias("_ended"),
        some(F.col("effective_from") > at).alias("_later"),
    )
    reason = F.when(~F.col("_known"), "unregistered").when(F.col("_ended"), "ended").when(F.col("_later"), "not_yet").otherwise("never")
    return judged.where(~F.col("_held")).select(*key, reason.alias("reason"), "clients")


def firms_without_licence(spark: SparkSession, folder: str) -> DataFrame:
    """Firms that report clients in an activity for which they held no licence."""
    t, h = prepared(spark, folder)
    return unlicensed_activity(t.client_counts, h.company, h.licenses)


# --- loads ---------------------------------------------------------------------------------


def rows_kept_out(t: S.Tables) -> dict[str, DataFrame]:
    """The rows of each dimension's loads that its history doesn't take, with the reason."""
    return {s.table: H.quarantined_rows(getattr(t, s.table), s) for s in DIMENSIONS}


def quarantine_of_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined rows of all dimensions in one table; columns that a dimension lacks are
    NULL.  Each dimension's rows are also written beside its history."""
    t = S.Tables.read(spark, folder)
    base = new_workspace(spark, "dimensions")
    types = {f.name: f.dataType for s in DIMENSIONS for f in getattr(t, s.table).schema.fields if f.name != s.load_col}
    tables = []
    for spec in DIMENSIONS:
        materialize(H.build_history(getattr(t, spec.table), spec), f"{base}/{spec.table}/history")
        kept_out = materialize(rows_kept_out(t)[spec.table], f"{base}/{spec.table}/quarantine")
        columns = [F.col(c) if c in kept_out.columns else F.lit(None).cast(kind).alias(c) for c, kind in types.items()]
        tables.append(kept_out.select(F.lit(spec.table).alias("table_name"), "update_date", "reason", *columns))
    return reduce(DataFrame.unionByName, tables)
