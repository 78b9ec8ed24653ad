"""Declared schemas of the input tables and a reader that never infers types.

Each table is one Parquet dataset named ``<name>.parquet`` inside a base folder. Reading
with an explicit schema keeps column pruning and filter pushdown intact and makes a
drifted file fail loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _TS, _B = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType(), T.BooleanType()
_PRICE = T.DecimalType(10, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "prompt_log": _schema(
        ("prompt_id", _L), ("user_id", _L), ("team", _S), ("ts", _TS), ("ingested_at", _TS),
        ("source", _S), ("prompt_key", _L), ("tier", _I), ("target_family", _S), ("text", _S),
        ("input_tokens", _L)),
    "judge_replies": _schema(
        ("reply_id", _L), ("prompt_id", _L), ("request_key", _S), ("judge_model", _S),
        ("attempt", _I), ("status", _I), ("reply", _S), ("error", _S), ("received_at", _TS)),
    "score_runs": _schema(
        ("prompt_id", _L), ("model_version", _S), ("tier", _I), ("total", _I), ("scored_at", _TS)),
    "chat_turns": _schema(
        ("conv_id", _L), ("turn", _I), ("role", _S), ("text", _S), ("user_id", _L), ("ts", _TS),
        ("model", _S), ("input_tokens", _L), ("output_tokens", _L)),
    "history_clears": _schema(
        ("clear_id", _L), ("user_id", _L), ("cleared_at", _TS), ("client", _S)),
    "human_ratings": _schema(
        ("rating_id", _L), ("prompt_id", _L), ("rater_id", _L), ("overall", _I), ("ready", _B),
        ("rated_at", _TS)),
    "prompt_library": _schema(
        ("variant_id", _L), ("prompt_key", _L), ("target_family", _S), ("tier", _I),
        ("owner_id", _L), ("status", _S), ("text", _S), ("updated_at", _TS)),
    "library_changes": _schema(
        ("change_id", _L), ("variant_id", _L), ("prompt_key", _L), ("op", _S),
        ("target_family", _S), ("tier", _I), ("status", _S), ("text", _S), ("changed_at", _TS)),
    "judge_prices": _schema(
        ("price_id", _L), ("judge_model", _S), ("input_per_million", _PRICE), ("output_per_million", _PRICE),
        ("valid_from", _TS), ("valid_to", _TS)),
    "model_prices": _schema(
        ("price_id", _L), ("family", _S), ("model", _S), ("window_tokens", _L),
        ("input_per_million", _PRICE), ("output_per_million", _PRICE), ("valid_from", _TS),
        ("valid_to", _TS)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows get CPU-heavy per-row work (regex scoring, JSON parsing) before any
# shuffle. Other tables go straight into a keyed shuffle, which spreads them anyway.
TEXT_TABLES = frozenset({"prompt_log", "judge_replies"})


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool | None = None) -> DataFrame:
    """Read one input table with its declared schema.

    A text table stored as a few large row groups scans as a few tasks, which would leave
    most cores idle during regex scoring. When the scan yields fewer splits than the
    cluster's default parallelism, the rows are spread round-robin to that many
    partitions. A large table already scans as many splits and is left as it is, so no
    shuffle is added where the scan is parallel.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    if spread if spread is not None else name in TEXT_TABLES:
        df = spread_partitions(df)
    return df


def spread_partitions(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` to the default parallelism if its scan has fewer splits."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream.

    The stream watches ``base_dir`` and picks up the table's files, so new files that land
    in the table's folder (or new tables written under the same name) arrive as new
    micro-batches.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or "://" in path and not path.startswith("file:"):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
