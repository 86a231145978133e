"""Jobs over the dimension snapshots: histories, change classification, diffs, validation
and snapshot edits.  Each job takes ``(spark, folder)`` where ``folder`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import ts_lit
from tidemark.operators import history as H
from tidemark.plans.inputs import first_load, latest_load, load_at, prepared
from tidemark.plans.supervision import Tables, category_intervals as _intervals
from tidemark.schemas import COMPANY_V, CURATORS_V, DIMENSIONS, FORM_LINES_V, LICENSES_V, Versioned
from tidemark.session import materialize, new_workspace

LAST_LOAD = datetime(2024, 12, 1)
AS_OF_DEFAULT = datetime(2024, 6, 15)


def _company(spark: SparkSession, folder: str) -> DataFrame:
    return Tables.read(spark, folder).company


def _history_job(spark: SparkSession, folder: str, spec: Versioned) -> DataFrame:
    """Build a dimension's full history, write it with the quarantined rows beside it, and
    return the history as written."""
    snapshots = getattr(Tables.read(spark, folder), spec.table)
    base = new_workspace(spark, f"{spec.table}-history")
    materialize(H.quarantined_rows(snapshots, spec), f"{base}/quarantine")
    return materialize(H.build_history(snapshots, spec), f"{base}/history")


def company_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of the firm register over all loads (key ``id``)."""
    return _history_job(spark, folder, COMPANY_V)


def license_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of licences over all loads (key ``lic_id``)."""
    return _history_job(spark, folder, LICENSES_V)


def curator_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of curator assignments over all loads (key ``inn``)."""
    return _history_job(spark, folder, CURATORS_V)


def form_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of the filing form's line dictionary over all loads (key ``line_id``)."""
    return _history_job(spark, folder, FORM_LINES_V)


def category_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Size-category events as validity intervals per firm, written as a table."""
    t = Tables.read(spark, folder)
    return materialize(_intervals(t.categorization), f"{new_workspace(spark, 'category-intervals')}/intervals")


def scd2_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """The first company load as a history: one open, live version per non-quarantined firm."""
    return H.initial_history(first_load(_company(spark, folder)), COMPANY_V)


def scd2_apply(spark: SparkSession, folder: str, load: datetime = LAST_LOAD) -> DataFrame:
    """Apply the company load at ``load`` to the history of the loads before it."""
    c = _company(spark, folder)
    before = c.where(F.col("update_date") < ts_lit(load))
    return H.apply_snapshot(H.build_history(before, COMPANY_V), load_at(c, load), COMPANY_V, load)


def scd2_change_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Every firm at every load after the first: new, unchanged, changed, deleted,
    still_deleted, reopened or quarantined."""
    return H.classify_changes(_company(spark, folder), COMPANY_V)


def _company_versions(spark: SparkSession, folder: str) -> DataFrame:
    h = H.build_history(_company(spark, folder), COMPANY_V, with_reason=True)
    w = Window.partitionBy("id").orderBy("effective_from")
    return h.withColumn("_next_reason", F.lead("_opened_by").over(w))


def _history_cols(df: DataFrame) -> DataFrame:
    return df.select(*COMPANY_V.history_columns)


def scd2_changed_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Live versions opened by a load because the firm changed or came back."""
    v = _company_versions(spark, folder)
    return _history_cols(v.where(F.col("_opened_by").isin("changed", "reopened")))


def scd2_close_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Versions a load closed because their firm changed or came back."""
    v = _company_versions(spark, folder)
    return _history_cols(v.where(F.col("_next_reason").isin("changed", "reopened")))


def scd2_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """First versions of firms first seen after the first load."""
    v = _company_versions(spark, folder)
    return _history_cols(v.where(F.col("_opened_by") == "new"))


def scd2_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """For each deletion: the closed last live version and the tombstone after it."""
    v = _company_versions(spark, folder)
    return _history_cols(v.where((F.col("_opened_by") == "deleted") | (F.col("_next_reason") == "deleted")))


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The firm register as it stands now: open, live versions."""
    t, h = prepared(spark, folder)
    return H.current(h.company)


def dimension_as_of(spark: SparkSession, folder: str, at: datetime = AS_OF_DEFAULT) -> DataFrame:
    """The firm register as valid at ``at``, reconstructed from its history."""
    t, h = prepared(spark, folder)
    return H.as_of(h.company, at).select("id", "inn", "name", "address", "type")


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the history rules in the four dimension histories (none when the
    histories were built by these rules)."""
    t, h = prepared(spark, folder)
    out = None
    for spec in DIMENSIONS:
        v = H.integrity_violations(getattr(h, spec.table), spec.key, spec.table)
        out = v if out is None else out.unionByName(v)
    return out


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Each company load against the previous one: inserted, deleted, changed, quarantined."""
    return H.diff_neighbouring_loads(_company(spark, folder), COMPANY_V)


def vanished_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Firms seen in some load but missing from the latest, with when they were last seen."""
    c = _company(spark, folder).where(F.col("id").isNotNull())
    latest = c.agg(F.max("update_date")).scalar()
    return (
        c.groupBy("id")
        .agg(F.max("update_date").alias("last_seen"))
        .where(F.col("last_seen") < latest)
    )


def snapshot_validation(spark: SparkSession, folder: str) -> DataFrame:
    """NULL keys and conflicting keys per load of the four dimension snapshots.  The
    offending rows are written to a quarantine beside the report."""
    t = Tables.read(spark, folder)
    base = new_workspace(spark, "snapshot-validation")
    out = None
    for spec in DIMENSIONS:
        snaps = getattr(t, spec.table)
        materialize(H.quarantined_rows(snaps, spec), f"{base}/quarantine/{spec.table}")
        v = H.validate_snapshots(snaps, spec)
        out = v if out is None else out.unionByName(v)
    return out


def incremental_extract(spark: SparkSession, folder: str, load: datetime = LAST_LOAD) -> DataFrame:
    """Company rows stamped at or after the watermark of the history built from the loads
    before ``load``.  The complete key set of the latest load is written beside the extract,
    since deletions must be judged against it, not against the partial extract."""
    c = _company(spark, folder)
    h = H.build_history(c.where(F.col("update_date") < ts_lit(load)), COMPANY_V)
    watermark = h.agg(F.max("effective_from")).scalar()
    base = new_workspace(spark, "incremental-extract")
    materialize(H.keys_of(latest_load(c).where(F.col("id").isNotNull()), ["id"]), f"{base}/keys")
    return c.where(F.col("update_date") >= watermark)


def update_where(df: DataFrame, condition, assignments: dict) -> DataFrame:
    """Set columns on rows where ``condition`` is true; rows where it is false or NULL, and
    every other column, stay as they are."""
    hit = F.coalesce(condition, F.lit(False))
    return df.select(
        *[F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c) if c in assignments else F.col(c) for c in df.columns]
    )


def delete_where(df: DataFrame, condition) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def _inn_of_first_load(c: DataFrame, firm_id: int):
    return first_load(c).where(F.col("id") == firm_id).agg(F.max("inn")).scalar()


def client_count_correction(
    spark: SparkSession,
    folder: str,
    firm_id: int = 1000000000001,
    dates: datetime = datetime(2022, 1, 31),
    clients: int = 15,
    activity: str = "Брокерская деятельность",
) -> DataFrame:
    """Correct one client count in place before a run: the brokerage count of the firm
    ``firm_id`` (by its inn in the first load) at ``dates`` becomes ``clients``."""
    t = Tables.read(spark, folder)
    inn = _inn_of_first_load(t.company, firm_id)
    cond = (F.col("inn") == inn) & (F.col("bo_du_dep") == activity) & (F.col("dates") == ts_lit(dates))
    return update_where(t.client_counts, cond, {"clients": F.lit(clients)})


def curator_removal(spark: SparkSession, folder: str, firm_id: int = 1000000000002) -> DataFrame:
    """Drop the curator rows of one firm (by its inn in the first load) from the latest load
    before versioning it."""
    t = Tables.read(spark, folder)
    inn = _inn_of_first_load(t.company, firm_id)
    return delete_where(latest_load(t.curators), F.col("inn") == inn)
