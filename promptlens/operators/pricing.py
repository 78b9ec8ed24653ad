"""Price and context-window lookups: resolve overlapping validity windows, then join by time.

``model_prices`` may hold overlapping windows for one model or family; at any instant the
row with the latest ``valid_from`` holds. :func:`resolve_timeline` turns the rows into
non-overlapping intervals (elementary intervals between all window boundaries, the winning
row for each, then adjacent intervals of the same row merged), all with window functions.

:func:`as_of_join` attaches the interval valid at each fact row's time. Spark picks the join from
the timeline's size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def resolve_timeline(prices: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Non-overlapping ``[from_ts, to_ts)`` intervals per ``key`` with the winning row's values.

    ``to_ts`` is null for an open interval. Gaps (no valid row) produce no interval.
    """
    bounds = (prices.select(key, F.col("valid_from").alias("b"))
              .unionByName(prices.filter(F.col("valid_to").isNotNull()).select(key, F.col("valid_to").alias("b")))
              .distinct())
    w = Window.partitionBy(key).orderBy("b")
    elem = bounds.withColumn("e", F.lead("b").over(w))
    cand = elem.join(prices, key).filter(
        (F.col("valid_from") <= F.col("b")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("b"))))
    win = cand.groupBy(key, "b", "e").agg(
        F.max_by(F.struct("price_id", *value_cols), F.struct("valid_from", "price_id")).alias("_w"))
    win = win.select(key, "b", "e", "_w.*")
    # Merge runs of elementary intervals held by the same row.
    w2 = Window.partitionBy(key).orderBy("b")
    starts = win.withColumn(
        "_new", F.when((F.lag("price_id").over(w2) == F.col("price_id")) & (F.lag("e").over(w2) == F.col("b")), 0).otherwise(1))
    grouped = starts.withColumn("_run", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    firsts = [F.first(c).alias(c) for c in ["price_id", *value_cols]]
    return grouped.groupBy(key, "_run").agg(
        F.min("b").alias("from_ts"),
        F.max_by("e", "b").alias("to_ts"),
        *firsts).drop("_run")


def as_of_join(facts: DataFrame, timeline: DataFrame, ts_col: str, fact_key: str, timeline_key: str,
               how: str = "left") -> DataFrame:
    """Attach to each fact row the interval of its key that is valid at ``facts[ts_col]``.

    A join on the key; the time is a further condition. An interval without an end stays open. The
    timeline's columns other than its key come along unchanged.
    """
    f, tl = facts.alias("_f"), timeline.alias("_tl")
    at = F.col(f"_f.{ts_col}")
    valid = (F.col("_tl.from_ts") <= at) & (F.col("_tl.to_ts").isNull() | (at < F.col("_tl.to_ts")))
    joined = f.join(tl, (F.col(f"_f.{fact_key}") == F.col(f"_tl.{timeline_key}")) & valid, how)
    return joined.select(*[F.col(f"_f.{c}") for c in facts.columns],
                         *[F.col(f"_tl.{c}") for c in timeline.columns if c not in facts.columns])


def dollars(units: Column, power: int, kind: str = "decimal(24,8)") -> Column:
    """Units over a power of ten. Multiplying by its inverse keeps all digits; dividing would round."""
    return (units.cast("decimal(26,4)") * F.lit(Decimal(1).scaleb(-power))).cast(kind)
