"""Prompt hygiene and profile operators: de-duplication, blank handling, counts, readiness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlens import catalog
from promptlens.functions import grading
from promptlens.functions.text import (char_count, char_count_utf16, is_blank, norm_team,
                                       preview, word_count)


def distinct_prompts(df: DataFrame, key: str = "prompt_id") -> DataFrame:
    """One row per prompt id. Rows sharing an id are exact copies, so de-duplicating whole
    rows gives one row per id.

    ``distinct`` plans as a hash aggregate keyed on the row with a map-side partial step, so
    repeated rows collapse before the shuffle; ``dropDuplicates([key])`` would instead keep
    ``first()`` of every other column, which for strings falls back to a sort-based
    aggregate. ``key`` names the id the copies share.
    """
    return df.distinct()


def drop_blank(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Keep rows whose text has a non-white-space character. Survivors stay untrimmed."""
    return df.filter(~is_blank(text_col))


def clean_team(df: DataFrame, col: str = "team", null_as: str | None = None) -> DataFrame:
    """Team trimmed and lower-cased; null stays null unless ``null_as`` is given."""
    return df.withColumn(col, norm_team(col, null_as))


def text_profile(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word_count, char_count, char_count_utf16 and a 65-character preview."""
    return df.withColumns({
        "word_count": word_count(text_col),
        "char_count": char_count(text_col),
        "char_count_utf16": char_count_utf16(text_col),
        "preview": preview(text_col),
    })


def readiness_gate(scored: DataFrame, ready: int = catalog.READY_AT, review: int = catalog.REVIEW_AT,
                   keep_only_ready: bool = False, total_col: str = "total") -> DataFrame:
    """Label each scored row ready, review or revise; optionally keep only ready rows.

    With ``keep_only_ready``, pass totals that are aggregate outputs (for example ``max`` per
    prompt id): Catalyst pushes a filter on a plain projected total down to the scan, where
    it would evaluate the whole rubric a second time.
    """
    out = scored.withColumn("readiness", grading.readiness_of(total_col, ready, review))
    if keep_only_ready:
        out = out.filter(F.col("readiness") == "ready")
    return out
