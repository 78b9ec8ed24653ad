"""Inputs shared by many queries: the clean prompt set and its rubric scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptlens.operators import prompts as P
from promptlens.operators import rubric as R
from promptlens.session import new_table_dir
from promptlens.sources.tables import read_table


def prompt_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prompt_log")


def scored_prompts(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
                   keep_cues: bool = False, rubric: R.Rubric = R.DEFAULT_RUBRIC) -> DataFrame:
    """Rubric scorecards of the distinct non-blank prompts of ``prompt_log``.

    Blank rows are filtered at the scan; scoring runs before de-duplication so that the
    shuffle carries narrow scorecards rather than whole texts (only ``columns`` ride along).
    """
    keep = ["prompt_id", "text"] + [c for c in (columns or []) if c not in ("prompt_id", "text")]
    scored = R.scorecard(P.drop_blank(prompt_log(spark, base_dir)).select(*keep), rubric=rubric,
                         keep_cues=keep_cues, bulk=True)
    if "text" not in (columns or []):
        scored = scored.drop("text")
    # Intermediate terms of the token model are not part of a scorecard; dropping them
    # keeps the de-duplication key narrow.
    scored = scored.drop("filler", "prompt_waste", "response_waste", "retry_waste", "followups")
    return P.distinct_prompts(scored)


def write_table(df: DataFrame, spark: SparkSession, name: str, out_dir: str | None = None,
                partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet (a fresh shared folder unless ``out_dir``) and return the path."""
    path = out_dir or new_table_dir(spark, name)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
