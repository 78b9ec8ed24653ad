"""Tables that only grow: each append is one folder of Parquet files, and counts once its mark is written.

Layout under the table's path::

    data/<random name>/*.parquet    the rows of one append
    marks/*.parquet                 one row per finished append: its folder and its label

Readers look at the marks first, so an append that stopped half-way is never seen, and what was
appended before never changes. A job that gives each append a label can ask which are done and carry
on after a stop. There is one mark for each append, so a table written once a day has a few hundred.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MARK = "folder string, label string"


def _marks(spark: SparkSession, path: str) -> list:
    try:
        return spark.read.schema(_MARK).parquet(f"{path}/marks").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def labels(spark: SparkSession, path: str) -> set[str]:
    """The labels of all finished appends; none if the table does not exist yet."""
    return {mark["label"] for mark in _marks(spark, path)}


def appends(spark: SparkSession, path: str) -> int:
    """How many appends are finished."""
    return len(_marks(spark, path))


def append(rows: DataFrame, path: str, label: str, partition_by: list[str] | None = None) -> None:
    """Add ``rows`` to the table, all of them or, if the job stops before the end, none.

    Without rows there is no mark, so a rerun that finds nothing new leaves the table as it is.
    """
    spark, folder = rows.sparkSession, uuid.uuid4().hex
    rows.write.partitionBy(*partition_by or []).parquet(f"{path}/data/{folder}")
    if spark.read.schema(rows.schema).parquet(f"{path}/data/{folder}").isEmpty():
        return
    spark.createDataFrame([(folder, label)], _MARK).coalesce(1).write.mode("append").parquet(f"{path}/marks")


def read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All rows appended so far. A table that does not exist yet has none."""
    folders = [f"{path}/data/{mark['folder']}" for mark in _marks(spark, path)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
