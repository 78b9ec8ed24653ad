"""Cross-model analysis: context-window fit, per-family adjusted totals and model factors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlens import catalog


def fit_label(prompt_tokens: Column, response_tokens: Column, window: Column) -> Column:
    """overflow if prompt plus response exceed the window; tight if the prompt alone takes a
    quarter of it or more; else ok. Null when the window is unknown."""
    return (F.when(window.isNull(), F.lit(None).cast("string"))
             .when(prompt_tokens + response_tokens > window, "overflow")
             .when(prompt_tokens * 4 >= window, "tight")
             .otherwise("ok"))


def factor_triggered(factor: catalog.ModelFactor, fit: Column) -> Column:
    if factor.trigger == "window":
        return F.coalesce(fit != "ok", F.lit(False))
    return F.col(f"cues.{factor.trigger}") == 1


def adjusted_total(total: Column, family: Column, fit: Column) -> Column:
    """The total as it would be on a model family, from the factors that the prompt triggers there."""
    adj = F.lit(0)
    for f in catalog.MODEL_FACTORS:
        change = F.lit(0)
        for name, points in f.adjustments.items():
            change = F.when(family == name, points).otherwise(change)
        adj = adj + F.when(factor_triggered(f, fit), change).otherwise(0)
    return F.least(F.lit(100), F.greatest(F.lit(0), total + adj)).cast("int")


def variance(df: DataFrame) -> DataFrame:
    """Best and worst family, spread and a note, from one column of adjusted totals per family."""
    # Ties go to the earlier family column: order by (value, -position).
    entries = [F.struct(F.col(f).alias("v"), F.lit(-i).alias("neg_pos"), F.lit(f).alias("family"))
               for i, f in enumerate(catalog.FAMILY_IDS)]
    best = F.array_max(F.array(*entries))
    worst_entries = [F.struct(F.col(f).alias("v"), F.lit(i).alias("pos"), F.lit(f).alias("family"))
                     for i, f in enumerate(catalog.FAMILY_IDS)]
    worst = F.array_min(F.array(*worst_entries))
    df = df.withColumns({"best_family": best["family"], "worst_family": worst["family"],
                         "spread": (best["v"] - worst["v"]).cast("int")})
    note = F.format_string("Scores highest on %s (%d) and lowest on %s (%d), a spread of %d points.",
                           F.col("best_family"), best["v"], F.col("worst_family"), worst["v"], F.col("spread"))
    return df.withColumn("variance_note", note)


def factor_report(scored: DataFrame, fit: Column) -> DataFrame:
    """One row per prompt and model factor for the prompt's target family."""
    rows = []
    fam = F.col("target_family")
    for f in catalog.MODEL_FACTORS:
        adj = F.lit(None).cast("int")
        note = F.lit(None).cast("string")
        for family in catalog.FAMILY_IDS:
            adj = F.when(fam == family, F.lit(f.adjustments[family])).otherwise(adj)
            note = F.when(fam == family, F.lit(f.notes[family])).otherwise(note)
        trig = factor_triggered(f, fit)
        rows.append(F.struct(F.lit(f.factor).alias("factor"), trig.alias("triggered"),
                             F.when(trig, adj).otherwise(0).cast("int").alias("adjustment"), note.alias("note")))
    return scored.select("prompt_id", "target_family", F.inline(F.array(*rows)))
