"""Per-user scoring history: append entries, honour clears, show the newest, recall by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptlens.functions.text import preview
from promptlens.operators.prompts import distinct_prompts, drop_blank
from promptlens.operators.rubric import scorecard
from promptlens.sources import appended

# A stored history: one row per scored prompt, and the month whose load added it.
TABLE = "prompt_id long, user_id long, ts timestamp, text string, total int, grade string, loaded_month date"
COLUMNS = [field.split()[0] for field in TABLE.split(", ")]


def _clock(millis: Column) -> Column:
    """12-hour clock label in UTC, such as 03:07 PM."""
    minutes = F.pmod(F.floor(millis / 60_000), F.lit(1440))
    hour = F.pmod(F.floor(minutes / 60) + 11, F.lit(12)) + 1
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.lpad((minutes % 60).cast("string"), 2, "0"),
                    F.when(minutes < 720, " AM").otherwise(" PM"))


def history_entries(scored: DataFrame) -> DataFrame:
    """History rows for scored prompts: epoch milliseconds, 12-hour clock label and preview."""
    return scored.select(
        "user_id", "prompt_id", "ts", F.unix_millis("ts").alias("epoch_ms"),
        _clock(F.unix_millis("ts")).alias("time_label"), preview("text").alias("preview"), "text", "total", "grade")


def append_prompts(prompts: DataFrame, table_path: str, label: str) -> None:
    """Score the non-blank ``prompts`` that the history lacks and add them; what it holds stays as it is.

    ``prompts`` has ``prompt_id``, ``user_id``, ``ts``, ``text`` and ``loaded_month``.
    """
    held = read_history(prompts.sparkSession, table_path).select("prompt_id")
    new = drop_blank(prompts).join(held, "prompt_id", "left_anti")
    scored = scorecard(new, keep_cues=False, bulk=True).select(*COLUMNS)
    appended.append(distinct_prompts(scored), table_path, label)


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """All entries of a stored history, with their scores as they were when they were added."""
    return appended.read(spark, table_path, TABLE)


def apply_clears(history: DataFrame, clears: DataFrame) -> DataFrame:
    """Hide entries at or before their user's latest clear.

    Clears collapse to one latest time per user (partial aggregation), so the join has at
    most one row per user on its right side; an entry stays when it is newer. A clear hides a user's
    oldest entries, so cut the history down first: the newest entries, or those asked for.
    """
    latest = clears.groupBy("user_id").agg(F.max("cleared_at").alias("_cleared_at"))
    joined = history.join(latest, "user_id", "left")
    return joined.filter(F.col("_cleared_at").isNull() | (F.col("ts") > F.col("_cleared_at"))).drop("_cleared_at")


def recent(history: DataFrame, n: int = 15, by: str | None = "user_id") -> DataFrame:
    """The n newest entries (ts desc, then prompt_id desc) per user, ranked from 1.

    The rank filter is planned as a window group limit: each task keeps at most n rows per
    user before the shuffle, so a user with a huge history never sends it all to one task.
    """
    order = [F.col("ts").desc(), F.col("prompt_id").desc()]
    w = (Window.partitionBy(by) if by else Window.partitionBy(F.lit(0))).orderBy(*order)
    return history.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def recall(history: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored entries for the requested prompt ids (each id once), without rescoring."""
    return history.join(ids.select("prompt_id").distinct(), "prompt_id", "left_semi")
