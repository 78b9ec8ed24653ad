"""Laws of the table-writing jobs."""

import os

import pandas as pd
from pyspark.sql import functions as F

from promptlens.plans import judging, rewriting, scoring


def test_ingest_output_plus_quarantine_cover_every_id_once(spark, odd_dir, scratch):
    out = f"{scratch}/ingest"
    good = scoring.prompt_ingest_job(spark, odd_dir, out_dir=out)
    bad = scoring.prompt_ingest_quarantine(spark, out)
    ids = pd.read_parquet(f"{odd_dir}/prompt_log.parquet").prompt_id
    g, b = good.toPandas(), bad.toPandas()
    assert g.prompt_id.is_unique and b.prompt_id.is_unique
    assert set(g.prompt_id) | set(b.prompt_id) == set(ids) and not set(g.prompt_id) & set(b.prompt_id)
    assert set(b.reason) <= {"null_text", "blank_text"} and len(b) > 0
    assert (g.team.dropna() == g.team.dropna().str.strip().str.lower()).all()


def test_reply_ingest_writes_three_tables(spark, sf001, scratch):
    out = f"{scratch}/replies"
    cards = judging.judge_reply_ingest_job(spark, sf001, out_dir=out)
    q = spark.read.parquet(f"{out}/quarantine")
    a = spark.read.parquet(f"{out}/audit")
    n = pd.read_parquet(f"{sf001}/judge_replies.parquet").shape[0]
    ok = spark.read.parquet(f"{out}/parsed").filter(F.col("outcome") == "ok").count()
    assert ok + q.count() == n
    assert cards.select("prompt_id").distinct().count() == cards.count()
    assert a.count() > 0 and set(r.check for r in a.select("check").distinct().collect()) <= {
        "missing", "range", "sum", "grade", "count"}


def test_export_only_unready_with_text(spark, sf001, scratch):
    out = f"{scratch}/export"
    exported = rewriting.rewrite_export_job(spark, sf001, out_dir=out).toPandas()
    assert set(os.listdir(out)) >= {f"grade={g}" for g in exported.grade.unique()}
    assert exported.improved_prompt.str.strip().str.len().gt(0).all()
    assert exported.text.notna().all()
    cards = scoring.rubric_scorecards(spark, sf001).toPandas().set_index("prompt_id")
    assert (cards.loc[exported.prompt_id, "total"] < 85).all()
