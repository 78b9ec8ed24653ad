"""Exact percentiles per group without holding a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in its buffer, so one
hot group (a busy day, say) must fit in one task. Here a mergeable quantile sketch
(``percentile_approx``, rank error at most n / accuracy) brackets each wanted rank, an
exact count of the values below the bracket fixes the offset, and only the rows inside
the bracket (about 4 / accuracy of the group) are ranked exactly. A group whose bracket
misses the rank is retried with a wider bracket, ending with the whole range, so the
result is always exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptlens.session import new_table_dir


def exact_percentiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float],
                      accuracy: int = 10_000) -> DataFrame:
    """Per group: ``n`` and, for each name in ``probs``, the percentile with linear
    interpolation between closest ranks (as SQL ``percentile_cont``)."""
    vals = df.select(*groups, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    names = list(probs)
    counts = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    # Wanted 0-based ranks per group and name: h = p * (n - 1), lo = floor(h), hi = ceil(h).
    targets = counts.select(*groups, "_n", F.explode(F.array(*[
        F.struct(F.lit(nm).alias("_name"), F.lit(float(p)).alias("_p")) for nm, p in probs.items()])).alias("_t"))
    targets = targets.select(*groups, "_n", "_t._name", "_t._p").withColumn("_h", F.col("_p") * (F.col("_n") - 1))
    targets = targets.withColumns({"_lo": F.floor("_h").cast("long"), "_hi": F.ceil("_h").cast("long")})

    resolved = None
    pending = targets
    width = 4.0 / accuracy
    while True:
        lo_p = {nm: max(0.0, p - width) for nm, p in probs.items()}
        hi_p = {nm: min(1.0, p + width) for nm, p in probs.items()}
        pcts = sorted(set(lo_p.values()) | set(hi_p.values()))
        sketch = vals.groupBy(*groups).agg(F.percentile_approx("_v", pcts, accuracy).alias("_q"))
        bounds = pending.join(sketch, groups)
        pick = {x: i for i, x in enumerate(pcts)}
        lo_expr = F.lit(None).cast("double")
        hi_expr = F.lit(None).cast("double")
        for nm in names:
            lo_expr = F.when(F.col("_name") == nm, F.col("_q")[pick[lo_p[nm]]]).otherwise(lo_expr)
            hi_expr = F.when(F.col("_name") == nm, F.col("_q")[pick[hi_p[nm]]]).otherwise(hi_expr)
        bounds = bounds.withColumns({"_L": F.when(F.lit(width) >= 1, F.lit(float("-inf"))).otherwise(lo_expr),
                                     "_U": F.when(F.lit(width) >= 1, F.lit(float("inf"))).otherwise(hi_expr)}).drop("_q")
        joined = vals.join(bounds, groups)
        below = joined.groupBy(*groups, "_name").agg(
            F.count(F.when(F.col("_v") < F.col("_L"), 1)).alias("_below"),
            F.count(F.when((F.col("_v") >= F.col("_L")) & (F.col("_v") <= F.col("_U")), 1)).alias("_inside"))
        cand = joined.filter((F.col("_v") >= F.col("_L")) & (F.col("_v") <= F.col("_U")))
        w = Window.partitionBy(*groups, "_name").orderBy("_v")
        ranked = cand.withColumn("_r", F.row_number().over(w) - 1).join(below, [*groups, "_name"])
        ranked = ranked.withColumn("_rank", F.col("_r") + F.col("_below"))
        got = ranked.filter((F.col("_rank") == F.col("_lo")) | (F.col("_rank") == F.col("_hi"))).groupBy(
            *groups, "_name").agg(
            F.max(F.when(F.col("_rank") == F.col("_lo"), F.col("_v"))).alias("_vlo"),
            F.max(F.when(F.col("_rank") == F.col("_hi"), F.col("_v"))).alias("_vhi"))
        done = (pending.join(got, [*groups, "_name"])
                .filter(F.col("_vlo").isNotNull() & F.col("_vhi").isNotNull())
                .select(*groups, "_name", "_n",
                        (F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias("_val")))
        done = done.checkpoint()
        resolved = done if resolved is None else resolved.unionByName(done)
        pending = pending.join(done.select(*groups, "_name"), [*groups, "_name"], "left_anti").checkpoint()
        if width >= 1 or pending.limit(1).count() == 0:
            break
        width = min(1.0, width * 16)
    wide = resolved.groupBy(*groups).pivot("_name", names).agg(F.first("_val"))
    return counts.withColumnRenamed("_n", "n").join(wide, groups, "left")


def running_total(df: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Add ``position`` (from 1) in the whole table's order, and ``running``, the sum of ``value`` up to there.

    The rows are sorted into ranges and stored, so no task sees more than its range. What lies before a
    range comes from a table with one row per range.
    """
    path = new_table_dir(df.sparkSession, "ranges")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("_range").agg(F.count("*").alias("n"), F.sum(value).alias("total")).select(
        "_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_n"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("_total"))
    own = Window.partitionBy("_range").orderBy(*order)
    so_far = F.coalesce(F.sum(value).over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    return rows.withColumns({"position": F.row_number().over(own), "running": so_far}).join(before, "_range").select(
        *df.columns, (F.col("position") + F.col("_n")).cast("long").alias("position"), (F.col("running") + F.col("_total")).alias("running"))
