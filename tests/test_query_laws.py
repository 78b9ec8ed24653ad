"""Laws of queries whose exact output depends on a template or a hash: judge request
bodies, rewrite uplift and the rewrite fix-point, checked over whole sf0.01 tables."""

import hashlib
import json

from pyspark.sql import functions as F

from promptlens.functions.text import is_blank
from promptlens.operators import judge as JG
from promptlens.operators import rewrite as RW
from promptlens.operators import rubric as R
from promptlens.plans import judging, rewriting, scoring


def _distinct_non_blank(spark, base):
    log = spark.read.parquet(f"{base}/prompt_log.parquet")
    return log.filter(~is_blank("text")).select("prompt_id", "text").distinct().toPandas()


def test_judge_request_bodies(spark, sf001):
    got = judging.judge_requests(spark, sf001).toPandas()
    prompts = _distinct_non_blank(spark, sf001)
    assert got.prompt_id.is_unique
    assert set(got.prompt_id) == set(prompts.prompt_id)
    text_of = dict(zip(prompts.prompt_id, prompts.text))
    for r in got.itertuples():
        assert r.request_key == hashlib.sha256(r.body.encode("utf-8")).hexdigest()
        body = json.loads(r.body)
        assert body["model"] == JG.DEFAULT_JUDGE_MODEL and body["max_tokens"] == 1000
        assert body["system"] == JG.DEFAULT_SYSTEM
        assert body["messages"] == [{"role": "user", "content": "Score this prompt:\n\n" + text_of[r.prompt_id]}]
    # Equal texts share a key; different texts never do.
    keyed = got.assign(text=got.prompt_id.map(text_of))
    assert (keyed.groupby("text").request_key.nunique() == 1).all()
    assert (keyed.groupby("request_key").text.nunique() == 1).all()
    other = judging.judge_requests(spark, sf001, model="another-judge").toPandas()
    assert not set(other.request_key) & set(got.request_key)


def test_rewrite_uplift_laws(spark, sf001):
    got = rewriting.rewrite_uplift(spark, sf001).toPandas()
    cards = scoring.rubric_scorecards(spark, sf001).select("prompt_id", "total").toPandas()
    assert got.prompt_id.is_unique and set(got.prompt_id) == set(cards.prompt_id)
    m = got.merge(cards, on="prompt_id")
    assert (m.before == m.total).all()
    assert (m.delta == m.after - m.before).all()
    assert (m.met == (m.after >= 85)).all()
    # after is the rubric total of the rewrite, scored as any other prompt.
    rw = rewriting.rewritten(spark, sf001).select("prompt_id", F.col("improved_prompt").alias("text"))
    rescored = R.scorecard(rw, keep_cues=False).select("prompt_id", F.col("total").alias("again")).toPandas()
    m = m.merge(rescored, on="prompt_id")
    assert (m.after == m.again).all()


def test_rewrite_fixpoint_laws(spark, sf001):
    got = rewriting.rewrite_fixpoint(spark, sf001).toPandas()
    prompts = _distinct_non_blank(spark, sf001)
    assert got.prompt_id.is_unique and set(got.prompt_id) == set(prompts.prompt_id)
    assert (got.rounds >= 0).all() and (got.rounds > 0).any()
    m = got.merge(prompts, on="prompt_id")
    assert ((m.rounds == 0) == (m.final_prompt == m.text)).all()
    # A final prompt rewrites to itself and scores total_after.
    finals = spark.createDataFrame(got[["prompt_id", "final_prompt"]]).withColumnRenamed("final_prompt", "text")
    again = RW.rewrite(R.scorecard(finals, keep_cues=True)).select(
        "prompt_id", "text", "improved_prompt", "total").toPandas().merge(got, on="prompt_id")
    assert (again.improved_prompt == again.text).all()
    assert (again.total == again.total_after).all()
