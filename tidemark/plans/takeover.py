"""Taking over the dimension histories of an earlier system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import history as H
from tidemark.operators.legacy import mended_history, unusable_rows
from tidemark.schemas import DIMENSIONS
from tidemark.session import materialize

COLUMNS = [
    "table_name", "key_value", "id", "inn", "name", "address", "type", "lic_type", "curator", "department",
    "other_dep", "line_name", "effective_from", "effective_to", "is_deleted",
]


def take_over(kept: dict[str, DataFrame], loads: dict[str, DataFrame], root: str) -> DataFrame:
    """Mend the histories in ``kept`` and bring them up to date with the load in ``loads``.

    Both hold one DataFrame for each dimension; each load is a full snapshot with one load time.
    Keys that the earlier system believed deleted open again if the load has them.  Each
    history is written to ``root/history/<table>``, and the rows that can't be used, with the
    reason, to ``root/quarantine/<table>``.  Returns all versions in one table: ``key_value`` is
    the key, and columns that a dimension doesn't track are NULL.
    """
    out = None
    for spec in DIMENSIONS:
        rows, load = kept[spec.table], loads[spec.table]
        as_of = load.agg(F.max(spec.load_col)).first()[0]
        if as_of is None:
            raise ValueError(f"the load of {spec.table} is empty; applying it would delete every key")
        materialize(unusable_rows(rows, spec), f"{root}/quarantine/{spec.table}")
        mended = materialize(mended_history(rows, spec), f"{root}/mended/{spec.table}")
        history = materialize(H.apply_snapshot(mended, load, spec, as_of), f"{root}/history/{spec.table}")
        versions = history.select(
            F.lit(spec.table).alias("table_name"),
            F.col(spec.key).alias("key_value"),
            *spec.tracked,
            "effective_from", "effective_to", "is_deleted",
        )
        out = versions if out is None else out.unionByName(versions, allowMissingColumns=True)
    return out.select(*COLUMNS)
