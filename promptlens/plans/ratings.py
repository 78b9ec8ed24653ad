"""Jobs over human expert ratings."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens import catalog
from promptlens.operators import ratings as RT
from promptlens.plans.common import write_table
from promptlens.plans.scorecards import report_scorecards
from promptlens.sources.tables import read_table


def rater_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rater: deviation from other raters of the same prompts and readiness agreement."""
    return RT.rater_agreement(read_table(spark, base_dir, "human_ratings"))


def _featured(spark: SparkSession, base_dir: str, chosen: list[str]) -> DataFrame:
    # Training reads the features several times, so the scorecards are joined to the log once and written.
    cards = report_scorecards(spark, base_dir, keep_cues=True).select("prompt_id", "prompt_tokens", *catalog.DIMENSION_IDS, "cues")
    return RT.features(spark.read.parquet(write_table(cards, spark, "featured_prompts")), chosen).select("prompt_id", "features")


def rubric_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refit the rubric's cue weights to mean human ratings; predict 0-100 for every prompt.

    Trained on prompts with even ids, so odd ids stay held out for evaluation.
    """
    feats = _featured(spark, base_dir, RT.CUE_FLAGS)
    labels = (read_table(spark, base_dir, "human_ratings").filter(F.col("overall").isNotNull())
              .groupBy("prompt_id").agg(F.avg("overall").alias("label")))
    train, _ = RT.train_test(feats.join(labels, "prompt_id"))
    model = RT.fit_calibration(train)
    pred = model.transform(feats)
    return pred.select("prompt_id", F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("prediction"))).alias("predicted"))


def ready_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn library-readiness from human labels (majority, ties ready); p_ready for every prompt."""
    feats = _featured(spark, base_dir, RT.TEXT_FEATURES)
    r = read_table(spark, base_dir, "human_ratings")
    labels = r.groupBy("prompt_id").agg(
        (F.sum(F.col("ready").cast("int")) * 2 >= F.count(F.lit(1))).cast("double").alias("label"))
    train, _ = RT.train_test(feats.join(labels, "prompt_id"))
    model = RT.fit_ready(train)
    pred = model.transform(feats)
    return pred.select("prompt_id", vector_to_array("probability")[1].alias("p_ready"))
