"""Explain a rubric scorecard: per-dimension feedback, ranked issues and the long form.

All three work on the ``cues`` struct that :func:`promptlens.operators.rubric.scorecard`
keeps, as array and struct expressions inside one projection: no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlens import catalog
from promptlens.operators.rubric import FINDINGS, ISSUE_TEXT


def _finding_expr(dimension: str, issue: str, kind: str, points: int) -> Column:
    position = catalog.DIMENSION_IDS.index(dimension) + 1
    c = F.col("cues")
    if issue == "filler":
        filler = c["n_pleasantry"] + c["n_preamble"] + c["n_rephrase"]
        cond, pts = filler > 0, F.least(F.lit(13), 2 * filler)
    elif issue == "delimiter":
        cond = F.greatest(c["xml_tag"], c["md_header"], c["label_line"]) == 0
        pts = F.lit(points)
    else:
        cond = (c[issue] == 1) if kind == "present" else (c[issue] == 0)
        pts = F.lit(points)
    return F.when(cond, F.struct(
        (-pts).cast("int").alias("neg_points"), F.lit(position).alias("position"),
        F.lit(issue).alias("issue"), F.lit(dimension).alias("dimension"),
        pts.cast("int").alias("points"), F.lit(ISSUE_TEXT[issue]).alias("text")))


def with_findings(scored: DataFrame, out: str = "findings") -> DataFrame:
    """Add an array of findings (missing reward cues and present penalties) ordered by cost."""
    arr = F.array_compact(F.array(*[_finding_expr(*f) for f in FINDINGS]))
    return scored.withColumn(out, F.sort_array(arr))


def dimension_feedback(scored: DataFrame) -> DataFrame:
    """One advice row per prompt and dimension naming the cues that cost points."""
    rows = []
    for pos, (dim, _label, _abbr) in enumerate(catalog.DIMENSIONS, start=1):
        mine = [f for f in FINDINGS if f[0] == dim]
        found = sorted(((-_points_hint(f), f[1], f) for f in mine))
        texts = F.array_compact(F.array(*[F.when(_finding_expr(*f).isNotNull(), F.lit(ISSUE_TEXT[f[1]]))
                                          for _, _, f in found]))
        rows.append(F.struct(
            F.lit(dim).alias("dimension"), F.lit(pos).alias("position"),
            F.col(dim).cast("int").alias("score"), (F.lit(catalog.DIMENSION_MAX) - F.col(dim)).cast("int").alias("lost"),
            F.array_join(texts, "; ").alias("feedback")))
    return scored.select("prompt_id", F.inline(F.array(*rows)))


def _points_hint(finding: tuple) -> int:
    """Fixed weight of a finding, for ordering feedback text (filler counts as its cap)."""
    return 13 if finding[1] == "filler" else finding[3]


def top_issues(scored: DataFrame, k: int = 3) -> DataFrame:
    """The k costliest findings per prompt: points desc, then dimension order, then issue."""
    df = with_findings(scored)
    return (df.select("prompt_id", F.posexplode(F.slice(F.col("findings"), 1, k)).alias("pos", "f"))
              .select("prompt_id", (F.col("pos") + 1).cast("int").alias("rank"),
                      F.col("f.dimension").alias("dimension"), F.col("f.issue").alias("issue"),
                      F.col("f.points").alias("points")))


def dimension_breakdown(scored: DataFrame) -> DataFrame:
    """Long form: one row per prompt and dimension with label, abbreviation and percent."""
    rows = [F.struct(F.lit(d).alias("dimension"), F.lit(i).alias("position"), F.lit(label).alias("label"),
                     F.lit(abbr).alias("abbr"), F.col(d).cast("int").alias("score"),
                     F.lit(catalog.DIMENSION_MAX).alias("max_score"),
                     F.round(F.lit(100.0) * F.col(d) / catalog.DIMENSION_MAX).cast("int").alias("pct"))
            for i, (d, label, abbr) in enumerate(catalog.DIMENSIONS, start=1)]
    return scored.select("prompt_id", F.inline(F.array(*rows)))
