"""Reply parsing edge cases (the replies below are made up for the tests)."""

import json

import pytest

from promptlens.operators import judge as JG
from promptlens.session import apply_runtime_conf

CARD = {"scores": {"clarity": 10, "context": 10, "specificity": 10, "efficiency": 10, "alignment": 10},
        "total": 50, "grade": "C", "gradeLabel": "Weak",
        "tokenEstimate": {"currentPromptTokens": 10, "estimatedResponseTokens": 90, "inefficiencyWaste": 20},
        "dimensionFeedback": {"clarity": "a", "context": "b", "specificity": "c", "efficiency": "d", "alignment": "e"},
        "topIssues": ["x", "y", "z"], "improvedPrompt": "p", "improvementRationale": "r", "llmVarianceNote": "v"}


def env(text, first=None):
    blocks = ([first] if first else []) + [{"type": "text", "text": text}]
    return json.dumps({"content": blocks})


CASES = [
    ("ok_plain", env(json.dumps(CARD)), "ok"),
    ("ok_fenced", env("```json\n" + json.dumps(CARD) + "\n```"), "ok"),
    ("transport", None, "transport"),
    ("html", "<html><body>502</body></html>", "bad_envelope"),
    ("envelope_trailing", env(json.dumps(CARD)) + " trailing", "bad_envelope"),
    ("no_content", json.dumps({"type": "error"}), "no_text"),
    ("empty_content", json.dumps({"content": []}), "no_text"),
    ("text_second_block", env("{}", first={"type": "tool_use", "id": "x"}), "no_text"),
    ("truncated", env(json.dumps(CARD)[:60]), "bad_json"),
    ("prose_after", env(json.dumps(CARD) + "\nHope this helps"), "bad_json"),
    ("single_quotes", env(str(CARD)), "bad_json"),
    ("nan", env('{"total": NaN}'), "bad_json"),
    ("two_objects", env('{"a": 1}{"b": 2}'), "bad_json"),
    ("upper_fence", env("```JSON\n" + json.dumps(CARD) + "\n```"), "bad_json"),
    ("null", env("null"), "bad_json"),
    ("array", env("[" + json.dumps(CARD) + "]"), "bad_json"),
    ("empty_object", env("{}"), "ok"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    apply_runtime_conf(spark)
    rows = [(i, i, "k", "m", 1, 200, reply, None) for i, (_, reply, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "reply_id long, prompt_id long, request_key string, judge_model string, "
                                     "attempt int, status int, reply string, error string")
    return JG.scorecard_fields(JG.parse_replies(df)).drop("card", "envelope").toPandas().set_index("reply_id")


@pytest.mark.parametrize("idx", range(len(CASES)), ids=[c[0] for c in CASES])
def test_outcome(parsed, idx):
    assert parsed.loc[idx, "outcome"] == CASES[idx][2]


def test_values_kept_as_sent(spark):
    apply_runtime_conf(spark)
    card = dict(CARD, total="50", grade=7)
    dup = '{"total": 40, "total": 45, "scores": {"clarity": 25}}'
    fenced = dict(CARD, improvedPrompt="use ```json fences``` inside")
    rows = [(1, env(json.dumps(card))), (2, env(dup)), (3, env(json.dumps(fenced)))]
    df = spark.createDataFrame(rows, "reply_id long, reply string")
    out = {r.reply_id: r for r in JG.scorecard_fields(JG.parse_replies(df)).collect()}
    assert out[1].outcome == "ok" and out[1].total is None and out[1].grade is None and out[1].clarity == 10
    assert out[2].total == 45 and out[2].clarity == 25
    assert out[3].improved_prompt == "use  fences inside"


def test_audit_checks(spark):
    apply_runtime_conf(spark)
    bad = dict(CARD, total=51, grade="Z", topIssues=["a", "b"])
    bad["scores"] = dict(CARD["scores"], clarity=25)
    rows = [(1, env(json.dumps(bad))), (2, env("{}")), (3, env(json.dumps(CARD)))]
    df = spark.createDataFrame(rows, "reply_id long, reply string")
    audit = {(r.reply_id, r.check, r.field) for r in JG.scorecard_audit(JG.succeeded(JG.parse_replies(df))).collect()}
    assert (1, "range", "clarity") in audit and (1, "sum", None) in audit
    assert (1, "grade", "grade") in audit and (1, "count", None) in audit
    assert {a for a in audit if a[0] == 2} == {(2, "missing", f) for f, _ in JG.SCORECARD_FIELDS}
    assert not {a for a in audit if a[0] == 3}
