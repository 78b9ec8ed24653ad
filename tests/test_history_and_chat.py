"""History clears and top-n, and chat retry waste, on small built inputs."""

import datetime as dt

from promptlens.operators import chat as CH
from promptlens.operators import history as H

T0 = dt.datetime(2026, 1, 1, 0, 7)


def test_history_top_n_and_clears(spark):
    rows = [(1, i, T0 + dt.timedelta(minutes=i), f"p{i}", 50, "C") for i in range(16)]
    rows.append((1, 100, T0 + dt.timedelta(minutes=3), "p3", 50, "C"))  # same text twice stays twice
    rows += [(2, 200, T0, "old", 40, "D"), (2, 201, T0 + dt.timedelta(hours=2), "new", 60, "C")]
    hist = spark.createDataFrame(rows, "user_id long, prompt_id long, ts timestamp, text string, total int, grade string")
    entries = H.history_entries(hist)
    clears = spark.createDataFrame([(2, T0 + dt.timedelta(hours=1))], "user_id long, cleared_at timestamp")
    top = {(r.user_id, r.rank): r for r in H.recent(H.apply_clears(entries, clears), 15).collect()}
    assert len([k for k in top if k[0] == 1]) == 15
    assert top[(1, 1)].prompt_id == 15 and top[(1, 15)].prompt_id in (2, 3, 100)
    assert [k for k in top if k[0] == 2] == [(2, 1)] and top[(2, 1)].prompt_id == 201
    assert top[(1, 15)].time_label.endswith("AM")
    first = H.history_entries(spark.createDataFrame([(1, 1, T0, "x", 1, "F")], hist.schema)).first()
    assert first.time_label == "12:07 AM"


def test_chat_retry_waste(spark):
    rows = [
        (1, 0, "system", 10, None, None), (1, 1, "user", 10, None, None), (1, 2, "assistant", 10, 5, 20),
        (1, 3, " User", 10, None, None), (1, 4, "assistant", 10, 7, None), (1, 5, "user", 10, None, None),
        (1, 5, "user", 10, None, None), (2, 1, "user", 11, None, None), (2, 2, "assistant", 11, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, user_id long, input_tokens long, output_tokens long")
    out = {r.conv_id: r for r in CH.retry_waste(df).collect()}
    assert (out[1].user_turns, out[1].followups, out[1].first_tokens, out[1].later_tokens) == (3, 2, 25, 7)
    assert out[1].ratio == 32 / 25 and out[1].unanswered is True
    assert out[2].ratio is None and out[2].unanswered is False
