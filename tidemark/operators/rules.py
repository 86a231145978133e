"""Tiered-threshold alerting: change measures, size-banded tolerances, range labels and the
fire decision.  Rules are data (:class:`MetricRule`); each becomes one ``CASE`` chain, so
evaluation stays in generated JVM code."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import tolerance_text
from tidemark.schemas import MONEY, MONEY_2, RATIO, TOLERANCE

CAPITAL, SHORTFALL, COUNT = "capital", "shortfall", "count"


@dataclass(frozen=True)
class MetricRule:
    """How one metric is judged.

    ``bands`` are ``(bound, p)`` pairs, highest bound first: ``p`` applies to the first band
    with ``size > bound``, so upper edges are inclusive.  ``size`` is the larger of *was*
    and *now* divided by ``scale``.  Below every band, ``p`` is ``fallback``, or for count
    metrics ``fallback_falling`` when the relative change is negative.
    """

    name: str
    kind: str
    suffix: str
    unit: str
    bands: tuple[tuple[Decimal, Decimal], ...] = ()
    fallback: Decimal = Decimal("0")
    fallback_falling: Decimal | None = None
    scale: Decimal = Decimal("1")

    def with_band(self, bound: Decimal, p: Decimal) -> MetricRule:
        """A copy with band ``bound: p`` added or replaced, keeping highest-first order."""
        kept = [b for b in self.bands if b[0] != bound] + [(bound, p)]
        return replace(self, bands=tuple(sorted(kept, key=lambda b: b[0], reverse=True)))


def _d(x) -> Column:
    return F.lit(Decimal(str(x)))


def change_measures(was: Column, now: Column) -> dict[str, Column]:
    """Rounded values, signed difference, relative change and size from raw *was*/*now*.

    Arithmetic is exact decimal with rounding half away from zero.  The ratio is rounded once,
    from whole numbers of ten-thousandths; it is 0 when *was* is exactly 0.
    """
    w, n = was.cast(MONEY), now.cast(MONEY)
    whole = T.DecimalType(22, 0)
    base, gap = F.abs((w * 10000).cast(whole)), F.abs(((n - w) * 10000).cast(T.DecimalType(23, 0)))
    # twice the quotient's numerator plus one half, over twice its denominator
    over, under = gap * 20000 + base, F.when(base != 0, base * 2)
    size = ((over - over % under) / under).cast(T.DecimalType(30, 0)) * F.lit(Decimal("0.0001"))
    ratio = F.when(w == 0, F.lit(Decimal("0"))).otherwise(F.when((n < w) == (w > 0), -size).otherwise(size))
    return {
        "trg_wasvalue": F.round(w, 2).cast(MONEY_2),
        "trg_nowvalue": F.round(n, 2).cast(MONEY_2),
        "abs_ch": F.round(n - w, 2).cast(MONEY_2),
        "otn_ch": ratio.cast(RATIO),
        "maximum": F.greatest(w, n).cast(MONEY),
    }


def tolerance(rules: Sequence[MetricRule], metric: Column, maximum: Column, otn_ch: Column) -> Column:
    """The tolerated relative change ``p`` for each row, as ``decimal(3,2)``."""
    out = None
    for r in rules:
        chain = None
        for bound, p in r.bands:
            cond = maximum > _d(Decimal(bound) * r.scale)
            chain = F.when(cond, _d(p)) if chain is None else chain.when(cond, _d(p))
        if r.fallback_falling is not None:
            fb = F.when(otn_ch < 0, _d(r.fallback_falling)).otherwise(_d(r.fallback))
        else:
            fb = _d(r.fallback)
        value = fb if chain is None else chain.otherwise(fb)
        out = F.when(metric == r.name, value) if out is None else out.when(metric == r.name, value)
    return out.cast(TOLERANCE)


def range_label(rules: Sequence[MetricRule], metric: Column, trg_wasvalue: Column, p: Column) -> Column:
    """The tolerated range as text: ``-`` for the shortfall, ``0`` (capital) or ``(-10;10)``
    (counts) from a zero base, else ``(-p;p)`` with ``p`` written as in :func:`tolerance_text`."""
    pt = tolerance_text(p)
    band = F.concat(F.lit("(-"), pt, F.lit(";"), pt, F.lit(")"))
    out = None
    for r in rules:
        if r.kind == SHORTFALL:
            value = F.lit("-")
        elif r.kind == CAPITAL:
            value = F.when(trg_wasvalue == 0, F.lit("0")).otherwise(band)
        else:
            value = F.when(trg_wasvalue == 0, F.lit("(-10;10)")).otherwise(band)
        out = F.when(metric == r.name, value) if out is None else out.when(metric == r.name, value)
    return out


def fires(
    rules: Sequence[MetricRule],
    metric: Column,
    trg_wasvalue: Column,
    trg_nowvalue: Column,
    abs_ch: Column,
    otn_ch: Column,
    p: Column,
) -> Column:
    """1 when the row fires, else 0, judged on the rounded measures.

    Shortfall fires when *now* is strictly below *was*; capital always fires from a zero
    base, else when ``|otn_ch| >= p``; counts compare the absolute difference with ``p``
    from a zero base and the relative change otherwise.
    """
    out = None
    for r in rules:
        if r.kind == SHORTFALL:
            cond = trg_nowvalue < trg_wasvalue
        elif r.kind == CAPITAL:
            cond = (trg_wasvalue == 0) | (F.abs(otn_ch) >= p)
        else:
            cond = F.when(trg_wasvalue == 0, F.abs(abs_ch) >= p).otherwise(F.abs(otn_ch) >= p)
        out = F.when(metric == r.name, cond) if out is None else out.when(metric == r.name, cond)
    return F.when(F.coalesce(out, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def lookup(rules: Sequence[MetricRule], metric: Column, attr: str) -> Column:
    """A per-metric constant (``suffix``, ``unit`` ...) as a column."""
    out = None
    for r in rules:
        v = F.lit(getattr(r, attr))
        out = F.when(metric == r.name, v) if out is None else out.when(metric == r.name, v)
    return out
