"""The scorecard store: each distinct prompt text is scored once per rubric version, and reports read the scores.

A text is known by the SHA-256 of its bytes, so equal texts of all logs share a scorecard, and the store can
serve every job of a cluster. It only grows: a new rubric version adds scorecards beside the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptlens import catalog
from promptlens.functions import grading
from promptlens.operators import prompts as P
from promptlens.operators import rubric as R
from promptlens.plans.common import prompt_log, write_table
from promptlens.session import shared_root
from promptlens.sources import appended

CARD = ["text_key", "rubric_version", *catalog.DIMENSION_IDS, "total", "grade", "prompt_tokens", "response_tokens", "waste_pct"]


def default_store(spark: SparkSession) -> str:
    """The store that reports share, in the cluster's common folder."""
    return f"{shared_root(spark)}/promptlens/scorecard_store"


def _score(texts: DataFrame, rubric: R.Rubric) -> DataFrame:
    return R.scorecard(texts, rubric=rubric, bulk=True).withColumn("rubric_version", F.lit(rubric.version)).select(*CARD, "cues")


def _schema(spark: SparkSession, rubric: R.Rubric) -> T.StructType:
    return _score(spark.createDataFrame([], "text_key string, text string"), rubric).schema


def stored_scorecards(spark: SparkSession, store: str, rubric: R.Rubric = R.DEFAULT_RUBRIC, keep_cues: bool = True) -> DataFrame:
    """One scorecard per text under the rubric's version, with its cue flags if ``keep_cues``.

    Two jobs that met the same new text at once have both added it, with equal scores. One append alone has no text
    twice, so its scorecards are read without a shuffle.
    """
    cards = appended.read(spark, store, _schema(spark, rubric)).filter(F.col("rubric_version") == rubric.version)
    cards = cards if keep_cues else cards.drop("cues")
    return cards.distinct() if appended.appends(spark, store) > 1 else cards


def score_new_texts(prompts: DataFrame, store: str, rubric: R.Rubric = R.DEFAULT_RUBRIC) -> None:
    """Score the non-blank texts of ``prompts`` (``prompt_id``, ``text``) that the store lacks, and add them.

    Only hashes and ids are compared. A text is read again, from one prompt that has it, if it is new.
    """
    spark = prompts.sparkSession
    known = appended.read(spark, store, _schema(spark, rubric)).filter(F.col("rubric_version") == rubric.version).select("text_key")
    keyed = P.drop_blank(prompts).select("prompt_id", "text", F.sha2("text", 256).alias("text_key"))
    missing = keyed.groupBy("text_key").agg(F.min("prompt_id").alias("prompt_id")).join(known, "text_key", "left_anti")
    missing = spark.read.parquet(write_table(missing, spark, "texts_to_score"))
    if not missing.isEmpty():
        # Copies of a prompt go before scoring, as the join has brought them together, in order.
        once = keyed.join(missing, ["prompt_id", "text_key"]).dropDuplicates(["prompt_id", "text_key"])
        appended.append(_score(once, rubric), store, rubric.version)


def report_scorecards(spark: SparkSession, base_dir: str, columns: list[str] | None = None, keep_cues: bool = False,
                      store: str | None = None) -> DataFrame:
    """Scorecards of the distinct non-blank prompts in the log, with the log's ``columns``, from the store.

    New texts are scored and stored first. Apart from that, no text is scored for a report.
    """
    store = store or default_store(spark)
    log = prompt_log(spark, base_dir)
    score_new_texts(log.select("prompt_id", "text"), store)
    cards = stored_scorecards(spark, store, keep_cues=keep_cues).drop("rubric_version")
    prompts = P.distinct_prompts(P.drop_blank(log).select("prompt_id", *(columns or []), F.sha2("text", 256).alias("text_key")))
    return prompts.join(cards, "text_key").drop("text_key").withColumns({
        "grade_label": grading.grade_label_of("total"), "readiness": grading.readiness_of("total"),
        "waste_band": grading.waste_band_of("waste_pct")})


def scorecard_store_job(spark: SparkSession, base_dir: str, store: str | None = None,
                        rubric: R.Rubric = R.DEFAULT_RUBRIC) -> DataFrame:
    """Bring the store up to date with the prompt log and return the scorecards of the log's texts."""
    store = store or default_store(spark)
    log = prompt_log(spark, base_dir).select("prompt_id", "text")
    score_new_texts(log, store, rubric)
    texts = P.drop_blank(log).select(F.sha2("text", 256).alias("text_key")).distinct()
    return stored_scorecards(spark, store, rubric, keep_cues=False).join(texts, "text_key", "left_semi").select(*CARD)
