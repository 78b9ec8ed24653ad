"""Hand-computed cases for text measures, bands and the rubric scorer."""

from pyspark.sql import functions as F

from promptlens.functions import grading
from promptlens.functions.text import fold_ascii
from promptlens.operators import explain
from promptlens.operators import prompts as P
from promptlens.operators import rubric as R
from promptlens.plans import activity, rewriting


def _one(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "prompt_id long, text string")


def test_blank_and_counts(spark):
    texts = [None, "", "\t\n", "\u00a0", "\ufeff", "a\u00a0b", "a\U0001F600b", "x" * 65, "y" * 66, " keep  me "]
    df = P.text_profile(_one(spark, texts)).orderBy("prompt_id").collect()
    kept = {r.prompt_id for r in P.drop_blank(_one(spark, texts)).collect()}
    assert kept == {5, 6, 7, 8, 9}
    assert df[0].word_count == 0 and df[0].char_count == 0 and df[0].preview is None
    assert df[5].word_count == 2
    assert df[6].char_count == 3 and df[6].char_count_utf16 == 4
    assert df[7].preview == "x" * 65
    assert df[8].preview == "y" * 65 + "…"
    assert P.drop_blank(_one(spark, texts)).filter("prompt_id = 9").first().text == " keep  me "


def test_grade_readiness_and_waste_bands(spark):
    totals = [34, 35, 49, 50, 64, 65, 79, 80, 89, 90, -1, 101, None, 84, 85]
    df = spark.createDataFrame([(t,) for t in totals], "total int").select(
        "total", grading.grade_of("total").alias("g"), grading.readiness_of("total").alias("r"))
    got = {r.total: (r.g, r.r) for r in df.collect()}
    assert [got[t][0] for t in [34, 35, 49, 50, 64, 65, 79, 80, 89, 90]] == list("FDDCCBBAAS")
    assert got[-1][0] is None and got[101][0] is None and got[None][0] is None
    assert [got[t][1] for t in [64, 65, 84, 85, None]] == ["revise", "review", "review", "ready", "revise"]
    w = spark.createDataFrame([(x,) for x in [10, 11, 25, 26, 50, 51, -1, None]], "w int").select(
        "w", grading.waste_band_of("w").alias("b")).collect()
    bands = {r.w: r.b for r in w}
    assert [bands[x] for x in [10, 11, 25, 26, 50, 51]] == [
        "Efficient", "Moderate", "Moderate", "Significant", "Significant", "Severe"]
    assert bands[-1] is None and bands[None] is None


# Our own sample prompts, weak to strong (written for these tests).
VAGUE = "Tell me about databases"
STRONG = ("You are a senior data engineer. Review the following SQL query and identify only performance "
          "problems in the JOIN clauses. Return a JSON array where each item has: severity, description, fix. "
          "Use at most 150 words. Do not rewrite the query.\nFor example: {\"severity\": \"HIGH\"}\n"
          "First list the joins, then rate them.\n<query>\nSELECT 1\n</query>")


def test_scores_in_range_and_ordered(spark):
    df = R.scorecard(_one(spark, [VAGUE, STRONG, "Hello, could you please help me, thanks!"])).orderBy("prompt_id").collect()
    for r in df:
        for d in ["clarity", "context", "specificity", "efficiency", "alignment"]:
            assert 0 <= r[d] <= 20
        assert r.total == r.clarity + r.context + r.specificity + r.efficiency + r.alignment
        assert 0 <= r.waste_pct <= 100
    assert df[0].grade == "F" and df[1].grade in ("A", "S") and df[1].total > 80
    assert df[2].efficiency < df[1].efficiency


def test_scorecard_plan_has_no_shuffle_or_python(spark):
    df = R.scorecard(_one(spark, [VAGUE, STRONG]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_top_issues_ranked(spark):
    issues = explain.top_issues(R.scorecard(_one(spark, [VAGUE]))).orderBy("rank").collect()
    assert [r.rank for r in issues] == [1, 2, 3]
    pts = [r.points for r in issues]
    assert pts == sorted(pts, reverse=True)
    none = explain.top_issues(R.scorecard(_one(spark, [STRONG + " Audience: developers. Background: none."])))
    assert none.count() <= 3


def test_equal_texts_equal_scores(spark):
    df = R.scorecard(_one(spark, [STRONG, STRONG]))
    assert df.select("total").distinct().count() == 1


def test_dimension_feedback_names_costly_cues(spark):
    fb = {(r.prompt_id, r.dimension): r for r in explain.dimension_feedback(R.scorecard(_one(spark, [VAGUE, STRONG]))).collect()}
    assert len(fb) == 10
    for r in fb.values():
        assert r.lost == 20 - r.score
    assert "no precise action verb" in fb[(0, "clarity")].feedback
    assert fb[(1, "clarity")].feedback == "" or fb[(1, "clarity")].lost > 0
    assert "too short to act on" in fb[(0, "efficiency")].feedback
    assert fb[(1, "efficiency")].feedback == ""


def test_start_hints_keep_every_cue_flag(spark):
    import os

    from promptlens.functions.text import fold_ascii
    # Whole sf0.01 and odd prompt texts plus made-up lines that start with each cue word.
    made_up = [w + " x" for w in ["analyze", "Return", "e.g. this", "for instance", "I've been working",
                                  "in other words", "step by step", "first then", "up to 5", "don't"]]
    frames = [spark.createDataFrame([(t,) for t in made_up], "text string")]
    for scale in ("sf0.01", "odd"):
        frames.append(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "prompt_log.parquet"))
                      .select("text"))
    texts = frames[0].unionByName(frames[1]).unionByName(frames[2])
    cued = R.add_cues(texts).withColumn("_low", F.lower(fold_ascii(F.col("text"))))
    mismatch = None
    for name in R.CUE_STARTS:
        plain = F.coalesce(F.col("_low").rlike(R.DEFAULT_CUES[name]).cast("int"), F.lit(0))
        bad = F.col(f"cues.{name}") != plain
        mismatch = bad if mismatch is None else mismatch | bad
    assert cued.filter(mismatch).count() == 0


def test_patterns_run_only_where_they_can_match(spark):
    # Made-up lines: one or more for each way in which a cue can match, in a text that holds nothing else.
    lines = ["help me", "need help", "tell me", "take a look", "look at it", "explain it", "only", "focus on", "specifically",
             "limited to", "you are a", "act as an", "as a", "i'm a", "I am an", "x. as a", "the audience", "client-facing",
             "for users", "for the new customers", "for developer", "reference", "according to", "based on", "years of",
             "background:", "context:", "json", "xml", "csv", "yaml", "markdown", "table", "format", "each item", "numbered",
             "bullet", "bullets", "must have", "max 5", "maximum 5", "at most 5", "no more than 5", "up to 5", "under 5",
             "do not", "don\u2019t", "ignore", "exclude", "avoid", "tone", "end with", "start with", "hi there", "hello",
             "please", "kindly", "possibly", "thanks", "thank you", "appreciate", "could you", "can you", "if you could",
             "I\u2019ve been working", "I was wondering", "I need help", "i want you to", "what i'm looking for", "in other words",
             "step by step", "step-by-step", "first a then", "example", "for instance", "e.g.", "</a>", "# x", "a\n## x"]
    cued = R.add_cues(_one(spark, lines)).withColumn("low", F.lower(fold_ascii("text")))
    plain = {name: F.col("low").rlike(R.DEFAULT_CUES[name]).cast("int") for name in R.CUE_PARTS}
    rows = cued.select("text", *[F.struct(F.col(f"cues.{name}").alias("got"), found.alias("want")).alias(name)
                                 for name, found in plain.items()]).collect()
    assert [(r.text, name) for r in rows for name in plain if r[name].got != r[name].want] == []
    assert all(any(r[name].want for name in plain) for r in rows)
    assert "contains(_cues_lower" in cued._jdf.queryExecution().optimizedPlan().toString().lower()


def test_fixpoint_keeps_the_scores_of_its_rounds(spark, sf001):
    # The result is read from what the rounds have stored: no text is scored again for the totals.
    settled = rewriting.rewrite_fixpoint(spark, sf001)
    assert "RLIKE" not in settled._jdf.queryExecution().optimizedPlan().toString()
    again = R.total_only(settled, "final_prompt", "again")
    assert settled.count() > 0 and again.filter("again != total_after").count() == 0


def test_first_prompts_are_scored_once(spark, sf001):
    plan = activity.retries_by_first_grade(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("analy[sz]e") == 1


def test_few_long_words_and_line_starts(spark):
    # Made-up texts: words are separated and held by characters of every range, and cues stand at line starts.
    from promptlens.functions import text as X
    texts = [f"{space}a{space}{word * 300}{space}" for space in X.WS_LIST for word in ("!", "~", "\x01", "\u00e9", "\u4e00", "\U0001f600")]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(X.has_words("text", 2).alias("two"), X.has_words("text", 3).alias("three"))
    assert {(r.two, r.three) for r in got.collect()} == {(True, False)}
    lines = [("- a", 1), ("x\n  2. b", 1), ("x - a", 0), ("x\r- a", 0), ("a\n", 0), ("\n* c", 1)]
    cued = R.add_cues(_one(spark, [t for t, _ in lines])).orderBy("prompt_id").select("cues.list_item").collect()
    assert [r.list_item for r in cued] == [want for _, want in lines]


def test_scoring_tries_no_character_twice(spark):
    from promptlens.functions import text as X
    # A text gives no words back letter by letter, and a line's start is an anchor, not a choice at each character.
    assert "]++" in str(X.has_words(F.lit("a"), 6))
    assert R.with_start_hint("list_item", R.DEFAULT_CUES["list_item"]).startswith("(?md:^)")


def test_bulk_scoring_equals_scoring(spark, sf001, odd_dir):
    # Whole logs, and made-up texts with typographic and other non-ASCII characters beside the cues.
    made_up = [None, "", "Hello,hello! \u00e9hello thanks", "I\u2019ve been working\nfirst a, then b", "for the new\ncustomers", "a\x00json", "# x\n- y:\n"]
    texts = _one(spark, made_up).select("text")
    for base in (sf001, odd_dir):
        texts = texts.unionByName(spark.read.parquet(f"{base}/prompt_log.parquet").select("text"))
    odd = R.Rubric(cues={**R.DEFAULT_CUES, "tone": r"\btone(?! of)\b"})  # a pattern that only Java's expressions know
    for rubric in (R.DEFAULT_RUBRIC, odd):
        both = R.add_cues(R.add_cues(texts, rubric=rubric, out="one"), rubric=rubric, out="bulk", bulk=True)
        assert both.filter(~F.col("one").eqNullSafe(F.col("bulk"))).count() == 0


def test_whole_logs_are_searched_by_arrow_once(spark, sf001):
    from promptlens.plans import scoring
    for query, searches in ((scoring.rubric_scorecards, 1), (scoring.readiness_gate, 1), (rewriting.rewrite_uplift, 2)):
        plan = query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == searches and plan.count("i was wondering") <= 1, query.__name__


def test_bulk_scoring_leaves_no_default_cue_to_spark(spark):
    # Folding a text and searching it for cues takes Spark several times as long as Arrow.
    plan = R.add_cues(_one(spark, ["a"]), bulk=True).select("cues")._jdf.queryExecution().optimizedPlan().toString()
    assert "_cues_folded" not in plan and "generate" not in plan and "[A-Z]" not in plan


def test_filler_is_removed_only_where_some_was_counted(spark):
    from promptlens.operators import rewrite as RW
    texts = ["Hello, list it", " list it ", "\u00e9hello list it", "LIST it, Please", "I\u2019m here, thanks"]
    rows = RW.rewrite(R.scorecard(_one(spark, texts))).withColumn("want", RW.strip_filler(F.col("text"))).collect()
    assert all(r.want in r.improved_prompt.split("\n") for r in rows)
