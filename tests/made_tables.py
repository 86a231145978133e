"""Small input tables for tests; all firms and figures are made up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from tidemark.plans.supervision import Tables
from tidemark.schemas import INPUT_SCHEMAS

BROKERAGE = "Брокерская деятельность"
OWN_LINE = 1001


def tables(spark: SparkSession, loads: list[datetime], firms, **rows) -> Tables:
    """Tables in which every load holds the own-funds line, one curator and, for each firm
    ``(id, inn, name)`` that ``firms`` gives for it, the firm and a broker's licence."""
    present = [(load, firm) for load in loads for firm in firms(load)]
    made = {
        "company": [(i, inn, name, "-", "АО", load) for load, (i, inn, name) in present],
        "licenses": [(10 * i, i, "PT_BR", load) for load, (i, _, _) in present],
        "curators": [(0, "Nobody", None, None, load) for load in loads],
        "form_lines": [(OWN_LINE, "Размер собственных средств", load) for load in loads],
    } | rows
    return Tables(**{name: spark.createDataFrame(made.get(name, []), schema) for name, schema in INPUT_SCHEMAS.items()})
