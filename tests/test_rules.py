"""Tolerance bands, labels and fire decisions on hand-derived cases."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tidemark.functions import tolerance_text
from tidemark.operators import rules as R
from tidemark.plans.config import BROKERAGE, DEFAULT, DEPOSITARY, OWN_FUNDS, SHORTFALL_NAME, TRUST

# (metric, was, now, otn_ch, p, diapazon, trig)
CASES = [
    (OWN_FUNDS, "8000000000", "6400000000", "-0.2", "0.2", "(-.2;.2)", 1),
    (OWN_FUNDS, "7000000000", "5600000000", "-0.2", "0.25", "(-.25;.25)", 0),
    (OWN_FUNDS, "500000000", "340000000", "-0.32", "0.4", "(-.4;.4)", 0),
    (OWN_FUNDS, "350000000", "245000000", "-0.3", "0.3", "(-.3;.3)", 1),
    (OWN_FUNDS, "0", "0", "0", "0.4", "0", 1),
    (OWN_FUNDS, "10000000000", "11999496000", "0.1999", "0.2", "(-.2;.2)", 0),
    (OWN_FUNDS, "0.004", "0.004", "0", "0.4", "0", 1),
    (OWN_FUNDS, "-100", "-50", "-0.5", "0.4", "(-.4;.4)", 1),
    (SHORTFALL_NAME, "15000000", "14999999.99", "0", "0", "-", 1),
    (SHORTFALL_NAME, "15000000", "15000000", "0", "0", "-", 0),
    (SHORTFALL_NAME, "15000000", "0", "-1", "0", "-", 1),
    (BROKERAGE, "0", "2", "0", "3", "(-10;10)", 0),
    (BROKERAGE, "0", "3", "0", "3", "(-10;10)", 1),
    (BROKERAGE, "5", "0", "-1", "1", "(-1;1)", 1),
    (BROKERAGE, "2", "8", "3", "3", "(-3;3)", 1),
    (BROKERAGE, "10", "11", "0.1", "0.7", "(-.7;.7)", 0),
    (BROKERAGE, "480", "447", "-0.0688", "0.25", "(-.25;.25)", 0),
    (TRUST, "1000", "800", "-0.2", "0.2", "(-.2;.2)", 1),
    (TRUST, "5001", "4600", "-0.0802", "0.1", "(-.1;.1)", 0),
    (DEPOSITARY, "50", "28", "-0.44", "0.45", "(-.45;.45)", 0),
    (DEPOSITARY, "100001", "95000", "-0.05", "0.05", "(-.05;.05)", 1),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(m, D(w), D(n)) for m, w, n, *_ in CASES]
    df = spark.createDataFrame(rows, "trg_name string, was decimal(22,4), now decimal(22,4)")
    m = R.change_measures(F.col("was"), F.col("now"))
    df = df.select("trg_name", *[v.alias(k) for k, v in m.items()])
    metric = F.col("trg_name")
    df = df.withColumn("p", R.tolerance(DEFAULT.rules, metric, F.col("maximum"), F.col("otn_ch")))
    df = df.select(
        "*",
        R.range_label(DEFAULT.rules, metric, F.col("trg_wasvalue"), F.col("p")).alias("diapazon"),
        R.fires(DEFAULT.rules, metric, F.col("trg_wasvalue"), F.col("trg_nowvalue"), F.col("abs_ch"), F.col("otn_ch"), F.col("p")).alias("trig"),
    )
    return df.collect()


@pytest.mark.parametrize("i", range(len(CASES)))
def test_trigger_case(judged, i):
    metric, was, now, otn, p, label, trig = CASES[i]
    row = judged[i]
    assert row["otn_ch"] == D(otn)
    assert row["p"] == D(p)
    assert row["diapazon"] == label
    assert row["trig"] == trig


def test_measure_types(spark):
    df = spark.createDataFrame([(D("1.005"), D("2.0049"))], "was decimal(22,4), now decimal(22,4)")
    m = R.change_measures(F.col("was"), F.col("now"))
    out = df.select(*[v.alias(k) for k, v in m.items()])
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types == {
        "trg_wasvalue": "decimal(22,2)", "trg_nowvalue": "decimal(22,2)", "abs_ch": "decimal(22,2)",
        "otn_ch": "decimal(28,4)", "maximum": "decimal(22,4)",
    }
    row = out.first()
    assert row["trg_wasvalue"] == D("1.01")  # half away from zero
    assert row["trg_nowvalue"] == D("2.00")


def test_tolerance_text(spark):
    df = spark.createDataFrame([(D(x),) for x in ("0.20", "0.25", "0.05", "1.00", "3.00", "0.00")], "p decimal(3,2)")
    assert [r[0] for r in df.select(tolerance_text(F.col("p"))).collect()] == [".2", ".25", ".05", "1", "3", "0"]


def test_corrected_band_applies_between_350_and_1000(spark):
    own = DEFAULT.rule(OWN_FUNDS).with_band(D(350), D("0.28"))
    bounds = [b for b, _ in own.bands]
    assert bounds == sorted(bounds, reverse=True)
    df = spark.createDataFrame([(OWN_FUNDS, D("500000000"), D("0"))], "trg_name string, maximum decimal(22,4), otn_ch decimal(28,4)")
    p = df.select(R.tolerance([own], F.col("trg_name"), F.col("maximum"), F.col("otn_ch"))).first()[0]
    assert p == D("0.28")


def test_relative_change_is_rounded_once(spark):
    rows = spark.createDataFrame(
        [("8000000001.5999", "9599600001.9198"), ("100", "80"), ("-100", "-80"), ("-100", "20"), ("0", "5"), ("3", "3"), ("20000", "20001")],
        "w string, n string",
    )
    found = rows.select(R.change_measures(F.col("w").cast("decimal(22,4)"), F.col("n").cast("decimal(22,4)"))["otn_ch"])
    assert [str(r[0]) for r in found.collect()] == ["0.1999", "-0.2000", "-0.2000", "-1.2000", "0.0000", "0.0000", "0.0001"]
