"""Near duplicates and shared-text components against brute force; rewrite and model laws."""

import itertools
import os
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from promptlens.operators import rewrite as RW
from promptlens.operators import rubric as R
from promptlens.plans import ratings

WS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"


def normal(t: str) -> str:
    t = unicodedata.normalize("NFC", t).lower()
    out, prev_ws = [], False
    for ch in t:
        if ch in WS:
            if not prev_ws:
                out.append(" ")
            prev_ws = True
        else:
            out.append(ch)
            prev_ws = False
    return "".join(out).strip(" ")


def brute_pairs(rows):
    sets = {pid: set(w for w in normal(t).split(" ") if w) for pid, t in rows}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        u = sets[a] | sets[b]
        j = len(sets[a] & sets[b]) / len(u) if u else 1.0
        if j >= 0.8:
            out[(a, b)] = j
    return out


def test_rewrite_laws(spark, sf001):
    df = spark.read.parquet(f"{sf001}/prompt_log.parquet").select("prompt_id", "text").dropna().limit(500)
    once = RW.rewrite(R.scorecard(df, keep_cues=True))
    p = once.select("prompt_id", "text", "total", "improved_prompt").toPandas()
    rescored = R.total_only(once.select("prompt_id", "improved_prompt"), "improved_prompt", "after").toPandas()
    m = p.merge(rescored, on="prompt_id")
    assert (m.after >= m.total).all()
    second = RW.rewrite(R.scorecard(once.select("prompt_id", F.col("improved_prompt").alias("text")), keep_cues=True))
    again = second.select("prompt_id", F.col("text").alias("first"), F.col("improved_prompt").alias("second")).toPandas()
    assert (again["first"] == again["second"]).mean() > 0.99


def test_calibration_beats_mean_baseline(spark, sf001):
    pred = ratings.rubric_calibration(spark, sf001).toPandas()
    hr = pd.read_parquet(f"{sf001}/human_ratings.parquet")
    lab = hr[hr.overall.notna()].groupby("prompt_id").overall.mean().rename("label").reset_index()
    m = pred.merge(lab, on="prompt_id")
    tr, te = m[m.prompt_id % 2 == 0], m[m.prompt_id % 2 == 1]
    assert pred.predicted.between(0, 100).all()
    assert (te.predicted - te.label).abs().mean() <= 0.8 * (te.label - tr.label.mean()).abs().mean()


def test_ready_classifier_scores_every_prompt(spark, sf001):
    p = ratings.ready_classifier(spark, sf001).toPandas()
    assert p.p_ready.between(0, 1).all()
    assert p.prompt_id.is_unique


def test_has_words_agrees_with_word_count(spark):
    from pyspark.sql import functions as F

    from promptlens.functions.text import has_words, word_count
    # Made-up texts: leading and trailing space, a no-break space, a tab run and a null.
    texts = [None, "", "   ", "one", " a b c d e ", "a b c d e f", "a\u00a0b c d e f",
             "a\tb\t\tc d e f g", "\u3000a b c d e f\u3000", "x" * 5000 + " b c d e"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(word_count("text").alias("n"), *[has_words("text", k).alias(f"h{k}") for k in (1, 5, 6, 7)]).collect()
    for r in rows:
        for k in (1, 5, 6, 7):
            assert r[f"h{k}"] == (r["n"] >= k)



def test_collapse_ws_matches_regex_form(spark):
    import re

    from promptlens.functions.text import WS, WS_LIST, collapse_ws, normal_form, trim_ws
    # Made-up texts with white-space runs, both ends, rare white space and composed accents.
    texts = [None, "", " ", "a", "  a  b  ", "a\u00a0\u00a0b", "\u3000x y\u2009", "\ufeffz w\u0085",
             "e\u0301te\u0301", "tab\tand\nnew\r\nline", "a\u1680\u2028b", "keep\u200bjoined"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(collapse_ws("text").alias("a"),
                     trim_ws(F.regexp_replace("text", f"{WS}+", " ")).alias("b"),
                     normal_form("text").alias("n")).collect()
    for r, t in zip(rows, texts):
        assert r.a == r.b
        if t is None:
            assert r.n is None
            continue
        words = re.split("[" + re.escape(WS_LIST) + "]+", unicodedata.normalize("NFC", t).lower())
        assert r.n == " ".join(w for w in words if w)
