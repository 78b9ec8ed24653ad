"""Grade, readiness and waste-band lookups as CASE expressions.

The bands are a handful of fixed rows, so a CASE expression beats any join: it is
constant-folded, runs inside whole-stage code generation and never moves data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promptlens import catalog


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _band(total: Column, pick: int) -> Column:
    expr = None
    for row in catalog.GRADES:
        lo, hi = row[2], row[3]
        cond = (total >= lo) & (total <= hi)
        expr = F.when(cond, F.lit(row[pick])) if expr is None else expr.when(cond, F.lit(row[pick]))
    return expr


def grade_of(total: Column | str) -> Column:
    """Grade letter of a 0-100 total; null outside 0-100 or for null."""
    return _band(_c(total), 0)


def grade_label_of(total: Column | str) -> Column:
    return _band(_c(total), 1)


def grade_note_of(total: Column | str) -> Column:
    return _band(_c(total), 4)


def grade_label_of_grade(grade: Column | str) -> Column:
    """The label that belongs to a grade letter."""
    g = _c(grade)
    expr = None
    for letter, label, *_ in catalog.GRADES:
        expr = F.when(g == letter, F.lit(label)) if expr is None else expr.when(g == letter, F.lit(label))
    return expr


def readiness_of(total: Column | str, ready: int = catalog.READY_AT,
                 review: int = catalog.REVIEW_AT) -> Column:
    """ready at or above ``ready``, review at or above ``review``, else revise (also for null)."""
    t = _c(total)
    return F.when(t >= ready, "ready").when(t >= review, "review").otherwise("revise")


def waste_band_of(pct: Column | str) -> Column:
    """Severity of a waste percentage; null or negative gives null."""
    p = _c(pct)
    expr = None
    for band, lo, hi in catalog.WASTE_BANDS:
        cond = (p >= lo) if hi is None else ((p >= lo) & (p <= hi))
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr
