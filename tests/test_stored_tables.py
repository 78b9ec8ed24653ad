"""Stores that outlive a run: growing history, scorecard store, judge waves, compacted stream snapshots."""

import datetime as dt
import json
import os
import re
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from promptlens.operators import history as H
from promptlens.operators import judge as JG
from promptlens.operators import rubric as R
from promptlens.operators import stats as ST
from promptlens.plans import activity, costs, judging, ratings, reporting, scorecards
from promptlens.plans.common import prompt_log
from promptlens.sources import appended
from promptlens.sources.tables import SCHEMAS
from promptlens.streaming import prompts as SP
from promptlens.streaming import stateful as SS

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # the made-up judges run in Python workers
DAY = dt.datetime(2026, 1, 31, 23, 30, tzinfo=dt.timezone.utc)


def table(spark, base, name, rows):
    """Write ``rows`` (dictionaries; columns left out are null) as a table of the folder ``base``."""
    columns = SCHEMAS[name].names
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")


def prompt(prompt_id, text, days=0, **more):
    at = DAY + dt.timedelta(days=days)
    return {"prompt_id": prompt_id, "user_id": 1, "ts": at, "ingested_at": at, "source": "web", "text": text} | more


@pytest.fixture()
def plain_joins(spark):
    """No broadcasts and no adaptive changes, so that plans show every shuffle."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# --- History ----------------------------------------------------------------------------

def test_history_keeps_both_logs_and_repeats_nothing(spark, tmp_path):
    path = str(tmp_path / "history")
    table(spark, tmp_path / "one", "prompt_log", [prompt(1, "first"), prompt(1, "first"), prompt(2, "second", 1), prompt(3, " ")])
    table(spark, tmp_path / "two", "prompt_log", [prompt(2, "changed since", 1), prompt(4, "fourth", 2), prompt(5, "fourth", 40)])
    activity.history_append_job(spark, str(tmp_path / "one"), table_path=path)
    both = activity.history_append_job(spark, str(tmp_path / "two"), table_path=path)
    want = {(1, "first", dt.date(2026, 1, 1)), (2, "second", dt.date(2026, 2, 1)), (4, "fourth", dt.date(2026, 2, 1)),
            (5, "fourth", dt.date(2026, 3, 1))}
    assert {(r.prompt_id, r.text, r.loaded_month) for r in both.collect()} == want
    marks = appended._marks(spark, path)
    again = activity.history_append_job(spark, str(tmp_path / "one"), table_path=path, months=[dt.date(2026, 2, 1), dt.date(2026, 1, 1)])
    assert again.count() == 4 and appended._marks(spark, path) == marks
    table(spark, tmp_path / "one", "history_clears", [{"user_id": 1, "cleared_at": DAY}])
    newest = activity.history_job(spark, str(tmp_path / "one"), table_path=path)  # of all that the table holds
    assert [(r["rank"], r.prompt_id) for r in newest.orderBy("rank").collect()] == [(1, 5), (2, 4), (3, 2)]


def test_an_append_that_stopped_is_not_seen(spark, tmp_path):
    path = str(tmp_path)
    rows = spark.createDataFrame([(1,)], "n long")
    appended.append(rows, path, "a")
    rows.write.parquet(f"{path}/data/stopped")  # written, but without its mark
    assert appended.read(spark, path, "n long").count() == 1 and appended.labels(spark, path) == {"a"}
    appended.append(rows.filter("n > 1"), path, "nothing")
    assert appended.labels(spark, path) == {"a"} and appended.labels(spark, f"{path}/absent") == set()


def test_history_is_cut_to_the_newest_before_it_moves(spark, sf001, plain_joins):
    plan = plan_of(activity.history_job(spark, sf001))
    history = plan[:plan.index("cleared_at")] if "cleared_at" in plan else plan
    scan = plan.rindex("WindowGroupLimit")
    assert "Partial" in plan[scan:scan + 250]  # the innermost step on the history's side
    assert "Exchange" not in plan[scan:].split("FileScan")[0] and history


# --- Scorecard store --------------------------------------------------------------------

def test_store_scores_each_text_once_per_version(spark, tmp_path):
    base, store = str(tmp_path / "log"), str(tmp_path / "store")
    table(spark, base, "prompt_log", [prompt(1, "Summarize this"), prompt(2, "Summarize this"), prompt(3, "summarize this"), prompt(4, "")])
    cards = scorecards.scorecard_store_job(spark, base, store=store)
    assert cards.count() == 2 and len(appended._marks(spark, store)) == 1
    scorecards.scorecard_store_job(spark, base, store=store)
    assert len(appended._marks(spark, store)) == 1  # nothing was scored again
    stricter = R.Rubric(cues={**R.DEFAULT_CUES, "action": r"\btranslate\b"})
    changed = scorecards.scorecard_store_job(spark, base, store=store, rubric=stricter)
    assert {r.clarity for r in changed.collect()} == {r.clarity - 7 for r in cards.collect()}
    assert scorecards.scorecard_store_job(spark, base, store=store).count() == 2
    assert appended.read(spark, store, "text_key string, rubric_version string").count() == 4


def test_scorecards_of_one_append_are_read_without_a_shuffle(spark, tmp_path):
    base, store = str(tmp_path / "log"), str(tmp_path / "store")
    table(spark, base, "prompt_log", [prompt(1, "Summarize this"), prompt(1, "Summarize this"), prompt(2, "Translate this")])
    scorecards.scorecard_store_job(spark, base, store=store)
    cards = scorecards.stored_scorecards(spark, store)
    assert cards.count() == 2 and "Aggregate" not in plan_of(cards)
    appended.append(cards, store, "again")  # as if another job had met the same texts at the same time
    assert scorecards.stored_scorecards(spark, store).count() == 2


def test_features_are_joined_once(spark, sf001):
    assert "Join" not in plan_of(ratings.rubric_calibration(spark, sf001))


def test_scored_prompts_are_found_with_one_parse_of_each_reply(spark, sf001):
    replies = spark.read.parquet(f"{sf001}/judge_replies.parquet")
    plan = judging.scored_by(replies, JG.DEFAULT_JUDGE_MODEL)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") <= 2  # the envelope and the scorecard in it


@pytest.mark.parametrize("report", [reporting.grade_distribution, reporting.top_issues, costs.cost_report_job, costs.context_fit,
                                    costs.model_variance], ids=lambda f: f.__name__)
def test_reports_score_no_text(spark, sf001, report):
    plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "summari[sz]e" not in plan


# --- Judge ------------------------------------------------------------------------------

def made_up_reply(total):
    return json.dumps({"content": [{"type": "text", "text": json.dumps({"total": total, "grade": "B"})}]})


def test_waves_go_on_where_they_stopped(spark, tmp_path):
    requests = JG.judge_requests(spark.range(200).select(F.col("id").alias("prompt_id"), F.col("id").cast("string").alias("text")))
    calls = str(tmp_path / "calls")
    os.makedirs(calls)

    def client(stop_at=None):
        def call(body):
            number = re.search(r"(\d+)\"}]}$", body)[1]
            if stop_at and len(os.listdir(calls)) >= stop_at:
                os._exit(1)  # a lost worker, not a failed call
            with open(f"{calls}/{number}-{os.urandom(4).hex()}", "w"):
                pass
            return 200, made_up_reply(70), None
        return call

    path = str(tmp_path / "judge")
    with pytest.raises(Exception):
        JG.judge_in_waves(requests, lambda: client(stop_at=120), path, wave_size=50, partitions=1, concurrency=1)
    done = appended.labels(spark, f"{path}/replies")
    before = [name.split("-")[0] for name in os.listdir(calls)]
    replies = JG.judge_in_waves(requests, client, path, wave_size=50, partitions=1)
    assert replies.count() == 200 and 1 <= len(done) < 4
    sent = [name.split("-")[0] for name in os.listdir(calls)]
    twice = {n for n in sent if sent.count(n) > 1}
    assert len(set(sent)) == 200 and len(twice) < 80 and twice <= set(before)  # at most the wave that was open


def test_the_chosen_judge_wins(spark, tmp_path):
    base = str(tmp_path)
    table(spark, base, "prompt_log", [prompt(1, "asked of another judge"), prompt(2, "asked of another judge"), prompt(3, "scored already")])
    reply = {"status": 200, "received_at": DAY, "request_key": "k"}
    table(spark, base, "judge_replies", [
        {**reply, "reply_id": 1, "prompt_id": 1, "judge_model": "older", "attempt": 3, "reply": made_up_reply(40)},
        {**reply, "reply_id": 2, "prompt_id": 3, "judge_model": JG.DEFAULT_JUDGE_MODEL, "attempt": 1, "reply": made_up_reply(50)}])
    cards = judging.judge_scoring_job(spark, base, lambda: lambda body: (200, made_up_reply(70), None), out_dir=f"{base}/out")
    assert {r.prompt_id: r.total for r in cards.collect()} == {1: 70, 2: 70, 3: 50}
    assert appended.read(spark, f"{base}/out/replies", JG.INVOKE_SCHEMA).count() == 1


def test_rewrites_are_exported_as_sent(spark, tmp_path):
    def reply(n, **card):
        text = json.dumps({"total": 1, **card})
        return {"reply_id": n, "prompt_id": n, "request_key": "k", "judge_model": "j", "attempt": 1, "status": 200, "received_at": DAY,
                "reply": json.dumps({"content": [{"type": "text", "text": text}]})}

    table(spark, tmp_path, "prompt_log", [prompt(1, " as logged "), prompt(1, " as logged ")])
    table(spark, tmp_path, "judge_replies", [
        reply(1, improvedPrompt=" Two\nlines, \"quoted\" ", improvementRationale="", llmVarianceNote=None),
        reply(2, improvedPrompt="  "), reply(3, improvedPrompt=""), reply(4, improvedPrompt=7), reply(5)])
    want = {(1, " as logged ", " Two\nlines, \"quoted\" ", "", None), (2, None, "  ", None, None)}
    for _ in range(2):
        rows = judging.judge_rewrite_export_job(spark, str(tmp_path), out_dir=f"{tmp_path}/export").collect()
        assert {(r.prompt_id, r.text, r.improved_prompt, r.rationale, r.variance_note) for r in rows} == want and len(rows) == 2


# --- Clusters and running totals --------------------------------------------------------


def test_running_total(spark):
    rows = [(i, (i * 7919) % 13, None if i % 11 == 0 else i) for i in range(500)]
    got = ST.running_total(spark.createDataFrame(rows, "id long, weight long, value long").repartition(7), [F.desc("weight"), F.asc("id")], "value")
    position, running = {}, 0
    for n, (i, _, value) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1):
        running += value or 0
        position[i] = (n, running)
    assert {r.id: (r.position, r.running) for r in got.collect()} == position


# --- Streams ----------------------------------------------------------------------------

def test_snapshots_depend_on_keys_not_batches(spark, tmp_path):
    path, schema = str(tmp_path / "snapshots"), "user_id long, version long, rank int"
    for batch in range(23):
        rows = [(user, batch + 1, rank) for user in range(batch % 3, 6) for rank in (1, 2)]
        SS.write_snapshots(spark.createDataFrame(rows, schema), path, batch, "user_id", cycle=4)
        if batch == 15:  # a repeated batch changes nothing
            SS.write_snapshots(spark.createDataFrame(rows, schema), path, batch, "user_id", cycle=4)
    newest = {(r.user_id, r.version, r["rank"]) for r in SS.latest_snapshots(spark, path, "user_id").collect()}
    assert newest == {(user, 22 if user == 0 else 23 if user > 0 and 22 % 3 <= user else 23, rank) for user in range(6) for rank in (1, 2)}
    assert spark.read.parquet(path).count() <= (4 + 2) * 12


def test_late_prompts_do_not_depend_on_the_session(spark, tmp_path):
    table(spark, tmp_path, "prompt_log", [
        prompt(1, "kept", ingested_at=dt.datetime(2026, 2, 1, 23, 59, 59, tzinfo=dt.timezone.utc)),
        prompt(2, "late", ingested_at=dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)),
        prompt(3, "a month late", ingested_at=dt.datetime(2026, 3, 3, 12, tzinfo=dt.timezone.utc))])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        late = {r.prompt_id: r.hours_late for r in SP.stream_late_prompts(spark, str(tmp_path), out_dir=f"{tmp_path}/late").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert late == {2: 24.0, 3: 732.0}
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_history_table_is_read_without_scoring(spark, tmp_path):
    path = str(tmp_path / "history")
    table(spark, tmp_path, "prompt_log", [prompt(7, "Translate this text into French, please")])
    table(spark, tmp_path, "history_clears", [])
    activity.history_append_job(spark, str(tmp_path), table_path=path)
    held = H.read_history(spark, path).first()
    asked = spark.createDataFrame([(7,), (7,), (8,)], "prompt_id long")
    assert [r.total for r in activity.history_recall(spark, str(tmp_path), asked, path).collect()] == [held.total]
    assert prompt_log(spark, str(tmp_path)).count() == 1
