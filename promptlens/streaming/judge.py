"""Parse judge replies as they arrive, splitting scorecards from failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.operators import judge as JG
from promptlens.session import apply_runtime_conf, new_table_dir
from promptlens.sources.tables import read_table_stream
from promptlens.streaming.runner import run, write_epoch

COLUMNS = ["reply_id", "prompt_id", "outcome", "total", "grade"]


def stream_judge_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stateless parse of the reply stream into a scorecard table and a quarantine table.

    Returns both tables together, one row per reply id, as the batch parse would.
    """
    apply_runtime_conf(spark)
    root = out_dir or new_table_dir(spark, "stream_judge_parse")
    cards, quarantine, ck = f"{root}/scorecards", f"{root}/quarantine", f"{root}/_checkpoint"
    parsed = JG.scorecard_fields(JG.parse_replies(read_table_stream(spark, base_dir, "judge_replies", max_files_per_trigger)))
    parsed = parsed.select(*COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_epoch(batch.filter(F.col("outcome") == "ok"), cards, batch_id)
        write_epoch(batch.filter(F.col("outcome") != "ok").withColumn("reason", F.col("outcome")), quarantine, batch_id)
        batch.unpersist()

    run(parsed.writeStream.foreachBatch(write), ck)
    ok = spark.read.parquet(cards).select(*COLUMNS)
    bad = spark.read.parquet(quarantine).select(*COLUMNS)
    return ok.unionByName(bad)
