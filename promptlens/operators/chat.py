"""Chat-log operators: prompts from user turns, and retry waste per conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptlens.functions.text import is_blank, norm_role


def distinct_turns(turns: DataFrame) -> DataFrame:
    """One row per (conv_id, turn): rows sharing that key are exact copies (hash distinct)."""
    return turns.distinct()


def user_turn_prompts(turns: DataFrame) -> DataFrame:
    """User turns with non-blank text as prompts; id = conv_id * 10000 + turn."""
    kept = distinct_turns(turns).filter((norm_role("role") == "user") & ~is_blank("text"))
    return kept.select((F.col("conv_id") * 10000 + F.col("turn")).alias("prompt_id"), "conv_id", "turn", "user_id",
                       "ts", "model", "text")


def retry_waste(turns: DataFrame) -> DataFrame:
    """Per conversation: user turns, follow-ups, first-try and later tokens, ratio, unanswered.

    A turn's exchange is the number of user turns up to and including it (system turns
    before the first user turn are exchange 0); exchanges 0 and 1 are the first try.
    """
    t = distinct_turns(turns).withColumn("_role", norm_role("role"))
    w = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = t.withColumn("_exchange", F.sum((F.col("_role") == "user").cast("int")).over(w))
    tokens = F.when(F.col("_role") == "assistant",
                    F.coalesce("input_tokens", F.lit(0)) + F.coalesce("output_tokens", F.lit(0))).otherwise(0)
    per = t.groupBy("conv_id").agg(
        F.count(F.when(F.col("_role") == "user", 1)).alias("user_turns"),
        F.sum(F.when(F.col("_exchange") <= 1, tokens).otherwise(0)).alias("first_tokens"),
        F.sum(F.when(F.col("_exchange") > 1, tokens).otherwise(0)).alias("later_tokens"),
        F.max_by("_role", "turn").alias("_last_role"))
    return per.select(
        "conv_id", "user_turns", F.greatest(F.col("user_turns") - 1, F.lit(0)).cast("long").alias("followups"),
        F.col("first_tokens").cast("long").alias("first_tokens"), F.col("later_tokens").cast("long").alias("later_tokens"),
        F.when(F.col("first_tokens") != 0,
               (F.col("first_tokens") + F.col("later_tokens")) / F.col("first_tokens")).alias("ratio"),
        (F.col("_last_role") == "user").alias("unanswered"))


def first_prompts(turns: DataFrame) -> DataFrame:
    """(conv_id, first_turn, text): each conversation's first user turn; none without a user turn."""
    return turns.filter(norm_role("role") == "user").groupBy("conv_id").agg(
        F.min("turn").alias("first_turn"), F.min_by("text", "turn").alias("text"))


def merged_prompts(turns: DataFrame) -> DataFrame:
    """(conv_id, user_turns, first_text, merged_text) of conversations with two or more non-blank user turns."""
    asked = distinct_turns(turns).filter((norm_role("role") == "user") & ~is_blank("text"))
    texts = asked.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "text"))).alias("asked"))
    return texts.filter(F.size("asked") >= 2).select(
        "conv_id", F.size("asked").cast("long").alias("user_turns"), F.col("asked")[0]["text"].alias("first_text"),
        F.array_join(F.col("asked")["text"], "\n\n").alias("merged_text"))


def first_answers(turns: DataFrame) -> DataFrame:
    """Non-blank first prompts that the next turn answers, with its model and billed output tokens."""
    later = turns.select("conv_id", "turn", "role", "model", "output_tokens").join(first_prompts(turns), "conv_id").filter(
        F.col("turn") > F.col("first_turn"))
    following = later.groupBy("conv_id").agg(
        F.any_value("text").alias("text"), F.min_by(F.struct("role", "model", "output_tokens"), "turn").alias("next"))
    return following.select("conv_id", "text", "next.*").filter(
        ~is_blank("text") & (norm_role("role") == "assistant") & F.col("output_tokens").isNotNull())
