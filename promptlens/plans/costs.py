"""Spend, waste and model-fit reports priced from ``model_prices``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptlens import catalog
from promptlens.functions.text import month_start, norm_role, norm_team
from promptlens.operators import chat as CH
from promptlens.operators import models as M
from promptlens.operators import pricing as PR
from promptlens.plans.scorecards import report_scorecards
from promptlens.sources.tables import read_table

PRICE_VALUES = ["family", "model", "window_tokens", "input_per_million", "output_per_million"]


def prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_prices")


def price_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """One non-overlapping price timeline per model (the latest valid_from wins an overlap)."""
    tl = PR.resolve_timeline(prices(spark, base_dir), "model",
                             ["family", "input_per_million", "output_per_million"])
    return tl.select("model", "family", "price_id", "from_ts", "to_ts", "input_per_million", "output_per_million")


def family_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model family, the price row in force over time (later valid_from wins)."""
    return PR.resolve_timeline(prices(spark, base_dir), "family",
                               ["window_tokens", "input_per_million", "output_per_million"])


def priced_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecards of distinct non-blank prompts with the family price valid at submission.

    Prompts without a price (unknown family, or no row valid then) are left out. Money is
    kept as exact decimals: ``spend_units`` is tokens times dollars per million.
    """
    cards = report_scorecards(spark, base_dir, columns=["user_id", "team", "ts", "target_family"])
    priced = PR.as_of_join(cards, family_timeline(spark, base_dir).withColumnRenamed("family", "target_family"),
                           "ts", "target_family", "target_family", how="inner")
    units = (F.col("prompt_tokens").cast("decimal(20,0)") * F.col("input_per_million")
             + F.col("response_tokens").cast("decimal(20,0)") * F.col("output_per_million"))
    return priced.withColumns({
        "team": norm_team("team"),
        "month": month_start("ts"),
        "spend_units": units,
        "wasted_units": units * F.col("waste_pct").cast("decimal(10,0)"),
    })


def cost_rollup(priced: DataFrame) -> DataFrame:
    """Spend and wasted spend by month, team and user with rollup subtotals and a level."""
    agg = priced.rollup("month", "team", "user_id").agg(
        F.count(F.lit(1)).alias("prompts"), F.sum("spend_units").alias("s"), F.sum("wasted_units").alias("w"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "user").when(F.col("_gid") == 1, "team")
              .when(F.col("_gid") == 3, "month").otherwise("total"))
    return agg.select("month", "team", "user_id", level.alias("level"), "prompts",
                      PR.dollars(F.col("s"), 6).alias("spend_usd"), PR.dollars(F.col("w"), 8).alias("wasted_usd"))


def cost_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly spend and wasted spend by team and user, with team, month and grand subtotals."""
    return cost_rollup(priced_prompts(spark, base_dir))


def team_waste_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, teams ranked by wasted spend (1 = most; ties share a rank, dense)."""
    p = priced_prompts(spark, base_dir)
    per = p.groupBy("month", "team").agg(F.count(F.lit(1)).alias("prompts"), F.sum("spend_units").alias("s"),
                                         F.sum("wasted_units").alias("w"))
    per = per.select("month", "team", "prompts", PR.dollars(F.col("s"), 6).alias("spend_usd"),
                     PR.dollars(F.col("w"), 8).alias("wasted_usd"))
    return per.withColumn("rank", F.dense_rank().over(Window.partitionBy("month").orderBy(F.col("wasted_usd").desc()))
                          .cast("int"))


def chat_cost_by_model_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed chat spend per model and month, each assistant turn at the price valid then."""
    turns = (CH.distinct_turns(read_table(spark, base_dir, "chat_turns"))
             .filter(norm_role("role") == "assistant")
             .select("model", "ts", F.coalesce("input_tokens", F.lit(0)).alias("i"),
                     F.coalesce("output_tokens", F.lit(0)).alias("o")))
    tl = PR.resolve_timeline(prices(spark, base_dir), "model", ["input_per_million", "output_per_million"])
    priced = PR.as_of_join(turns, tl, "ts", "model", "model", how="left")
    cost = (F.col("i").cast("decimal(20,0)") * F.col("input_per_million")
            + F.col("o").cast("decimal(20,0)") * F.col("output_per_million"))
    return priced.groupBy("model", month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("turns"), F.count(F.when(F.col("price_id").isNull(), 1)).alias("unpriced_turns"),
        F.sum("i").alias("input_tokens"), F.sum("o").alias("output_tokens"),
        F.coalesce(F.sum(cost), F.lit(0)).alias("_u")
    ).select("model", "month", "turns", "unpriced_turns", "input_tokens", "output_tokens",
             PR.dollars(F.col("_u"), 6, "decimal(30,10)").alias("cost_usd"))


def _on_each_family(cards: DataFrame, prices: DataFrame) -> DataFrame:
    """``cards`` once for each model family in ``prices``, with the family's price row valid at ``ts``, if any."""
    families = prices.agg(F.collect_set("family")).scalar()
    timeline = PR.resolve_timeline(prices, "family", ["window_tokens", "input_per_million", "output_per_million"])
    return PR.as_of_join(cards.withColumn("family", F.explode(families)), timeline, "ts", "family", "family")


def _fit() -> Column:
    return M.fit_label(F.col("prompt_tokens"), F.col("response_tokens"), F.col("window_tokens"))


def context_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per prompt and model family: share of the context window used and a fit label."""
    cards = report_scorecards(spark, base_dir, columns=["ts"]).select("prompt_id", "ts", "prompt_tokens", "response_tokens")
    used = (F.col("prompt_tokens") + F.col("response_tokens")) / F.nullif("window_tokens", F.lit(0))
    return _on_each_family(cards, prices(spark, base_dir)).select(
        "prompt_id", "family", "window_tokens", used.alias("used"), _fit().alias("fit"))


def _family_totals(cards: DataFrame, prices: DataFrame) -> DataFrame:
    """``cards`` once for each configured family, with ``family_total``, ``fit`` and the price row valid at ``ts``."""
    each = cards.withColumn("family", F.explode(F.array(*map(F.lit, catalog.FAMILY_IDS))))
    timeline = PR.resolve_timeline(prices, "family", ["window_tokens", "input_per_million", "output_per_million"])
    priced = PR.as_of_join(each, timeline, "ts", "family", "family").withColumn("fit", _fit())
    return priced.withColumn("family_total", M.adjusted_total(F.col("total"), F.col("family"), F.col("fit")))


def model_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjusted total per family, best and worst family, spread and a variance note."""
    cards = report_scorecards(spark, base_dir, columns=["ts"], keep_cues=True)
    totals = _family_totals(cards, prices(spark, base_dir)).groupBy("prompt_id").agg(
        *[F.max(F.when(F.col("family") == family, F.col("family_total"))).alias(family) for family in catalog.FAMILY_IDS])
    return M.variance(totals).select("prompt_id", *catalog.FAMILY_IDS, "best_family", "worst_family", "spread", "variance_note")


def model_choice_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cheapest family on which each prompt is no less ready than on its own, and what switching saves.

    A family needs a price, and a window that holds prompt and response. Ties go to the prompt's own family,
    then in the configured order.
    """
    cards = report_scorecards(spark, base_dir, columns=["ts", "target_family"], keep_cues=True).filter(
        F.col("target_family").isin(*catalog.FAMILY_IDS))
    units = (F.col("prompt_tokens").cast("decimal(20,0)") * F.col("input_per_million")
             + F.col("response_tokens").cast("decimal(20,0)") * F.col("output_per_million"))
    step = F.when(F.col("family_total") >= catalog.READY_AT, 0).when(F.col("family_total") >= catalog.REVIEW_AT, 1).otherwise(2)
    own = F.col("family") == F.col("target_family")
    place = F.array_position(F.array(*map(F.lit, catalog.FAMILY_IDS)), F.col("family"))
    offer = F.struct(PR.dollars(units, 6, "decimal(30,10)").alias("usd"), (~own).alias("other"), place.alias("place"),
                     F.col("family").alias("family"), step.alias("step"))
    offers = _family_totals(cards, prices(spark, base_dir)).groupBy("prompt_id", "target_family").agg(
        F.max(F.when(own, offer)).alias("own"),
        *[F.min(F.when((F.col("fit") != "overflow") & F.col("price_id").isNotNull() & (step <= worst), offer)).alias(f"best_{worst}")
          for worst in range(3)])
    best = F.when(F.col("own.step") == 0, F.col("best_0")).when(F.col("own.step") == 1, F.col("best_1")).otherwise(F.col("best_2"))
    return offers.withColumn("best", best).select(
        "prompt_id", "target_family", F.col("own.usd").alias("current_usd"), F.col("best.family").alias("best_family"),
        F.col("best.usd").alias("best_usd"), (F.col("own.usd") - F.col("best.usd")).cast("decimal(30,10)").alias("saved_usd"))


def model_factor_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the five model factors each prompt triggers on its target family, and their effect.

    The context-window factor uses the configured default window of the target family.
    """
    cards = report_scorecards(spark, base_dir, columns=["target_family"], keep_cues=True).filter(
        F.col("target_family").isNotNull())
    window = F.lit(None).cast("long")
    for fam, size in catalog.FAMILIES:
        window = F.when(F.col("target_family") == fam, F.lit(size)).otherwise(window)
    fit = M.fit_label(F.col("prompt_tokens"), F.col("response_tokens"), window)
    return M.factor_report(cards, fit)
