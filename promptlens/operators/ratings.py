"""Human expert ratings: rater agreement, and models trained on the ratings.

The models are Spark ML pipelines over the rubric's cue flags and text measures, so
training and scoring run distributed like every other job.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptlens import catalog
from promptlens.operators.rubric import DEFAULT_CUES


def rater_agreement(ratings: DataFrame) -> DataFrame:
    """Per rater: ratings with other raters, mean deviation from them, readiness agreement.

    Per prompt totals minus the rater's own ratings give the "others" of each rating, so
    each prompt is one window partition and nothing is paired up.
    """
    r = ratings.filter(F.col("overall").isNotNull())
    own = r.groupBy("prompt_id", "rater_id").agg(
        F.sum("overall").alias("own_sum"), F.count(F.lit(1)).alias("own_n"),
        F.sum(F.col("ready").cast("int")).alias("own_ready"))
    wp = Window.partitionBy("prompt_id")
    own = own.withColumns({
        "o_sum": F.sum("own_sum").over(wp) - F.col("own_sum"),
        "o_n": F.sum("own_n").over(wp) - F.col("own_n"),
        "o_ready": F.sum("own_ready").over(wp) - F.col("own_ready"),
    }).filter(F.col("o_n") > 0)
    per = r.join(own.select("prompt_id", "rater_id", "o_sum", "o_n", "o_ready"), ["prompt_id", "rater_id"])
    majority = F.when(F.col("o_ready") * 2 > F.col("o_n"), True).when(F.col("o_ready") * 2 < F.col("o_n"), False)
    agree = F.when(majority.isNull(), True).otherwise(F.col("ready") == majority)
    return per.groupBy("rater_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg(F.col("overall") - F.col("o_sum") / F.col("o_n")).alias("mean_dev"),
        F.avg(agree.cast("double")).alias("ready_agree"))


CUE_FLAGS = [*DEFAULT_CUES, "terse"]
TEXT_FEATURES = [*CUE_FLAGS, "filler_count", "log_chars", "log_words", *catalog.DIMENSION_IDS]


def features(scored: DataFrame, chosen: list[str]) -> DataFrame:
    """The ``chosen`` numeric features as a vector, from a scored frame keeping ``cues``."""
    cols: dict[str, Column] = {f"f_{c}": F.col(f"cues.{c}").cast("double") for c in CUE_FLAGS}
    cols["f_filler_count"] = (F.col("cues.n_pleasantry") + F.col("cues.n_preamble") + F.col("cues.n_rephrase")).cast("double")
    cols["f_log_chars"] = F.log1p(F.col("cues.char_count").cast("double"))
    cols["f_log_words"] = F.log1p(F.col("prompt_tokens").cast("double"))
    for d in catalog.DIMENSION_IDS:
        cols[f"f_{d}"] = F.col(d).cast("double")
    df = scored.withColumns(cols)
    return VectorAssembler(inputCols=[f"f_{c}" for c in chosen], outputCol="features").transform(df)


def train_test(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split on prompt id parity: even ids train, odd ids test."""
    return labelled.filter(F.col("prompt_id") % 2 == 0), labelled.filter(F.col("prompt_id") % 2 == 1)


def fit_calibration(train: DataFrame, reg: float = 0.1):
    return LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0).fit(train)


def fit_ready(train: DataFrame, reg: float = 0.05):
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0).fit(train)
