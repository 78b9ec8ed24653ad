"""Multi-line prompts survive every input format; the export sink round-trips."""

import json
import os

import pandas as pd

from promptlens.operators import rubric as R
from promptlens.sources.export import improved_export, read_export
from promptlens.sources.ingest import prompt_ingest

# Made-up prompts for the test, with newlines, quotes, commas and non-ASCII text.
TEXTS = ["Summarize the following note.\nUse at most 50 words.", 'He said "hi", then left,\nthen came back.',
         "Résumé\twith tab and emoji 🙂", "  leading and trailing  "]


def test_formats_round_trip(spark, scratch):
    pdf = pd.DataFrame({"prompt_id": range(1, len(TEXTS) + 1), "text": TEXTS})
    pdf.to_parquet(f"{scratch}/p.parquet", index=False)
    with open(f"{scratch}/p.jsonl", "w") as fh:
        for r in pdf.itertuples():
            fh.write(json.dumps({"prompt_id": r.prompt_id, "text": r.text}) + "\n")
    pdf.to_csv(f"{scratch}/p.csv", index=False)
    os.makedirs(f"{scratch}/txt")
    for r in pdf.itertuples():
        with open(f"{scratch}/txt/{r.prompt_id}.txt", "w") as fh:
            fh.write(r.text)
    for fmt, path in [("parquet", "p.parquet"), ("json", "p.jsonl"), ("csv", "p.csv")]:
        got = prompt_ingest(spark, f"{scratch}/{path}", fmt).toPandas().sort_values("prompt_id")
        assert got.text.tolist() == TEXTS, fmt
    whole = prompt_ingest(spark, f"{scratch}/txt", "text").toPandas()
    assert sorted(whole.text) == sorted(TEXTS) and whole.prompt_id.is_unique


def test_chat_ingest(spark, sf001):
    got = prompt_ingest(spark, f"{sf001}/chat_turns.parquet", "chat").toPandas()
    assert (got.prompt_id == got.conv_id * 10000 + got.turn).all()


def test_dimension_operators_match_scorecard(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "prompt_id long, text string")
    full = {r.prompt_id: r for r in R.scorecard(df).collect()}
    one = df
    for op in [R.score_clarity, R.score_context, R.score_specificity, R.score_efficiency, R.score_alignment]:
        one = op(one)
    for r in one.collect():
        for d in ["clarity", "context", "specificity", "efficiency", "alignment"]:
            assert r[d] == full[r.prompt_id][d]


def test_export_round_trip(spark, scratch):
    rows = [(1, "B", "orig\nline", "new\nline", "added a role"), (2, "C", "x", "   ", "none"), (3, "C", "y", None, "none")]
    df = spark.createDataFrame(rows, "prompt_id long, grade string, text string, improved_prompt string, rationale string")
    for fmt in ["parquet", "json"]:
        improved_export(df, f"{scratch}/{fmt}", fmt)
        back = read_export(spark, f"{scratch}/{fmt}", fmt).collect()
        assert [(r.prompt_id, r.text, r.improved_prompt) for r in back] == [(1, "orig\nline", "new\nline")]
