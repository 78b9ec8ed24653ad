"""Write rewritten prompts out as files, one folder per grade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlens.functions.text import is_blank

EXPORT_COLUMNS = ["prompt_id", "grade", "text", "improved_prompt", "rationale"]


def improved_export(rewritten: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write rows with a non-blank rewrite to ``path`` as Parquet or JSON Lines, by grade.

    The original text is written beside its rewrite.
    """
    if fmt not in ("parquet", "json"):
        raise ValueError("fmt must be 'parquet' or 'json'")
    rows = rewritten.filter(~is_blank("improved_prompt")).select(*EXPORT_COLUMNS)
    rows.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("grade").format(fmt).save(path)


def read_export(spark, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path).select(*EXPORT_COLUMNS).withColumn("grade", F.col("grade").cast("string"))
