"""Library gates, rescoring and templates, and retries by grade: laws on whole tables and small made-up rows."""

import os

import pytest
from pyspark.sql import functions as F

from promptlens.operators import chat as CH
from promptlens.operators import rubric as R
from promptlens.plans import activity, judging
from promptlens.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_judge_rewrites_are_scored_like_any_text(spark, base):
    found = judging.judge_rewrite_uplift(spark, base)
    assert found.count() == found.select("prompt_id").distinct().count() > 0
    assert found.filter("delta <> after - before or met <> (after >= 85)").count() == 0
    totals = R.total_only(read_table(spark, base, "prompt_log"), "text", "total").select("prompt_id", "total").distinct()
    assert found.join(totals, "prompt_id").filter("before <> total").count() == 0


def test_retries_by_grade_add_up(spark, base):
    rows = activity.retries_by_first_grade(spark, base).collect()
    assert sorted(r.grade for r in rows) == ["A", "B", "C", "D", "F", "S", "none"]
    whole = activity.chat_retry_waste_job(spark, base).filter("user_turns > 0").agg(
        F.count("*").alias("conversations"), *[F.sum(c).alias(c) for c in ("followups", "first_tokens", "later_tokens")]).first()
    for name in whole.asDict():
        assert sum(r[name] for r in rows) == whole[name]


def test_first_answers_follow_the_first_prompt_at_once(spark):
    turns = [(1, 0, "system", "x", None), (1, 1, " User", "hi", None), (1, 2, "assistant", "a", 5), (1, 3, "assistant", "b", 9),
             (2, 0, "user", "hi", None), (2, 1, "user", "again", None), (2, 2, "assistant", "a", 5),
             (3, 0, "user", " ", None), (3, 1, "assistant", "a", 5), (4, 0, "user", "hi", None), (4, 1, "assistant", "a", None)]
    rows = spark.createDataFrame([(*t, "m") for t in turns + turns[:3]],
                                 "conv_id long, turn int, role string, text string, output_tokens long, model string")
    assert [(r.conv_id, r.text, r.output_tokens) for r in CH.first_answers(rows).collect()] == [(1, "hi", 5)]
