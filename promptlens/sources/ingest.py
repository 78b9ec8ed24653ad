"""Load prompts from files in several formats, or from the user turns of a chat log.

Every reader takes an explicit schema (no inference). Multi-line texts survive each
format: CSV is read with ``multiLine`` and quoting, JSON Lines escapes newlines, and
whole-text mode keeps one file as one prompt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptlens.operators import chat as CH

FORMATS = ("parquet", "json", "csv", "text", "chat")


def prompt_ingest(spark: SparkSession, path: str, fmt: str = "parquet", text_col: str = "text",
                  id_col: str | None = "prompt_id", schema: T.StructType | str | None = None) -> DataFrame:
    """Read prompts as a frame with ``prompt_id`` and ``text`` (other columns pass through).

    * ``parquet`` / ``json`` (JSON Lines) / ``csv`` (header, multi-line quoted fields):
      ``schema`` names the columns; without one, ``id_col`` and ``text_col`` are read as
      long and string.
    * ``text``: each file is one prompt (whole-text mode).
    * ``chat``: a chat-turn table (Parquet); user turns with text become prompts with
      ``prompt_id = conv_id * 10000 + turn``.

    Without an id column, ``prompt_id`` is the 64-bit xxhash of the source file and the text.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    if fmt == "chat":
        from promptlens.sources.tables import SCHEMAS
        return CH.user_turn_prompts(spark.read.schema(SCHEMAS["chat_turns"]).parquet(path))
    if fmt == "text":
        df = spark.read.text(path, wholetext=True).withColumnRenamed("value", "text")
        return df.select(F.xxhash64(F.input_file_name(), F.col("text")).alias("prompt_id"), "text")
    if schema is None:
        fields = [T.StructField(text_col, T.StringType(), True)]
        if id_col:
            fields.insert(0, T.StructField(id_col, T.LongType(), True))
        schema = T.StructType(fields)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        df = reader.options(header=True, multiLine=True, escape='"').csv(path)
    elif fmt == "json":
        df = reader.json(path)
    else:
        df = reader.parquet(path)
    if not id_col or id_col not in df.columns:
        df = df.withColumn("prompt_id", F.xxhash64(F.input_file_name(), F.col(text_col)))
    elif id_col != "prompt_id":
        df = df.withColumnRenamed(id_col, "prompt_id")
    if text_col != "text":
        df = df.withColumnRenamed(text_col, "text")
    return df
