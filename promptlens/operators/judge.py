"""The model-judge pipeline: build requests, find pending ones, call the judge, parse replies.

Requests are keyed by the SHA-256 of their body, so equal prompts share one call and a
new model or instruction text makes every prompt pending again. Replies are stored raw,
then parsed by :func:`parse_replies` into a scorecard or a failure reason:

* ``transport``    - no reply body at all (the call never got an answer);
* ``bad_envelope`` - the body is not JSON (an HTML error page, say);
* ``no_text``      - the first content block has no text, or there is no content;
* ``bad_json``     - the text, without code fences and trimmed, is not one JSON object;
* ``ok``           - a scorecard object (its values are kept as sent, never recomputed).
"""

from __future__ import annotations

import sys

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlens import catalog
from promptlens.functions import grading
from promptlens.functions import json_reply as J
from promptlens.functions.text import trim_ws
from promptlens.sources import appended

# Functions of this module run inside Python workers; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_JUDGE_MODEL = "judge-large-2026-01"
DEFAULT_MAX_TOKENS = 1000
USER_LEAD_IN = "Score this prompt:"

# Instructions sent to the judge as system text: the rubric and the scorecard schema.
DEFAULT_SYSTEM = """You review prompts that engineers send to large language models. Rate the prompt on five dimensions, each from 0 to 20, and reply with a single JSON object and nothing else.

Dimensions:
- clarity: is the task stated with a precise verb, a named target and a bounded scope?
- context: does the prompt give the role, domain, audience and background the model needs?
- specificity: does it fix the output format, structure, length and what to leave out?
- efficiency: is every token useful, without pleasantries, preamble or restatement?
- alignment: does it use examples, delimiters and stepwise cues the model can follow?

Reply with this object:
{"scores": {"clarity": 0-20, "context": 0-20, "specificity": 0-20, "efficiency": 0-20, "alignment": 0-20},
 "total": the sum of the five scores,
 "grade": one of S (90-100), A (80-89), B (65-79), C (50-64), D (35-49), F (0-34),
 "gradeLabel": one of Elite, Strong, Adequate, Weak, Poor, Broken, matching the grade,
 "tokenEstimate": {"currentPromptTokens": integer, "estimatedResponseTokens": integer, "inefficiencyWaste": 0-100},
 "dimensionFeedback": {"clarity": text, "context": text, "specificity": text, "efficiency": text, "alignment": text},
 "topIssues": [three short texts],
 "improvedPrompt": the whole prompt, rewritten so that it could be approved for the prompt library,
 "improvementRationale": what you changed and which low score each change lifts, for the prompt's author,
 "llmVarianceNote": the model family on which the prompt is most at risk, and why}"""

SCORECARD_FIELDS: list[tuple[str, str]] = [
    ("scores", "object"), ("total", "number"), ("grade", "string"), ("gradeLabel", "string"),
    ("tokenEstimate", "object"), ("dimensionFeedback", "object"), ("topIssues", "array"),
    ("improvedPrompt", "string"), ("improvementRationale", "string"), ("llmVarianceNote", "string"),
]
OUTCOMES = ["ok", "transport", "bad_envelope", "no_text", "bad_json"]


def request_body(model: Column, text: Column, system: str = DEFAULT_SYSTEM, max_tokens: int = DEFAULT_MAX_TOKENS) -> Column:
    """The JSON body that asks ``model`` to score ``text``."""
    message = F.struct(F.lit("user").alias("role"), F.concat(F.lit(USER_LEAD_IN + "\n\n"), text).alias("content"))
    return F.to_json(F.struct(model.alias("model"), F.lit(max_tokens).alias("max_tokens"), F.lit(system).alias("system"),
                              F.array(message).alias("messages")))


def judge_requests(prompts: DataFrame, model: str = DEFAULT_JUDGE_MODEL, system: str = DEFAULT_SYSTEM,
                   max_tokens: int = DEFAULT_MAX_TOKENS, text_col: str = "text") -> DataFrame:
    """One request body per prompt row, plus ``request_key`` = SHA-256 hex of the body."""
    return (prompts.withColumn("body", request_body(F.lit(model), F.col(text_col), system, max_tokens))
                   .withColumn("request_key", F.sha2(F.col("body"), 256))
                   .withColumn("judge_model", F.lit(model)))


def parse_replies(replies: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Add ``outcome`` and the typed scorecard fields to raw reply rows (one row each)."""
    # A reply may repeat a JSON key; the last value holds.
    replies.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    env = "_env"
    df = replies.withColumn(env, J.parse(F.col(reply_col)))
    envelope_ok = J.is_strict_json(F.col(reply_col), F.col(env))
    text = J.string(F.col(env), "$.content[0].text")
    df = df.withColumns({"_envelope_ok": envelope_ok, "_text": text})
    body = trim_ws(F.regexp_replace(F.col("_text"), "```json|```", ""))
    df = df.withColumn("_body", body).withColumn("_card", J.parse(F.col("_body")))
    object_ok = J.is_strict_json(F.col("_body"), F.col("_card")) & J.is_object(F.col("_card"))
    outcome = (F.when(F.col(reply_col).isNull(), "transport")
                .when(~F.col("_envelope_ok"), "bad_envelope")
                .when(F.col("_text").isNull(), "no_text")
                .when(~object_ok, "bad_json")
                .otherwise("ok"))
    df = df.withColumn("outcome", outcome)
    card = F.when(F.col("outcome") == "ok", F.col("_card"))
    df = df.withColumn("card", card).withColumn("envelope", F.when(F.col("_envelope_ok"), F.col(env)))
    return df.drop(env, "_envelope_ok", "_text", "_body", "_card")


def scorecard_fields(parsed: DataFrame) -> DataFrame:
    """Typed scorecard values of parsed replies (null when missing, mistyped, or not ok)."""
    v = F.col("card")
    cols = {
        "total": J.as_int(J.number(v, "$.total")),
        "grade": J.string(v, "$.grade"),
        "grade_label": J.string(v, "$.gradeLabel"),
        "top_issues": F.when(J.is_array(v, "$.topIssues"),
                             F.try_variant_get(v, "$.topIssues", "array<string>")),
        "n_issues": F.when(J.is_array(v, "$.topIssues"),
                           F.array_size(F.try_variant_get(v, "$.topIssues", "array<variant>"))).cast("int"),
        "improved_prompt": J.string(v, "$.improvedPrompt"),
        "rationale": J.string(v, "$.improvementRationale"),
        "variance_note": J.string(v, "$.llmVarianceNote"),
        "prompt_tokens": J.as_long(J.number(v, "$.tokenEstimate.currentPromptTokens")),
        "response_tokens": J.as_long(J.number(v, "$.tokenEstimate.estimatedResponseTokens")),
        "waste_pct": J.as_int(J.number(v, "$.tokenEstimate.inefficiencyWaste")),
    }
    for d in catalog.DIMENSION_IDS:
        cols[d] = J.as_int(J.number(v, f"$.scores.{d}"))
    return parsed.withColumns(cols)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Failed attempts, with the failure reason."""
    return parsed.filter(F.col("outcome") != "ok").withColumn("reason", F.col("outcome"))


def succeeded(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("outcome") == "ok")


def latest_success(parsed: DataFrame, columns: list[str], key: str = "prompt_id", model: str | None = None) -> DataFrame:
    """Per key, ``columns`` of the successful attempt with the highest number, then latest arrival.

    With ``model``, that judge's attempts come before all others. A ``max_by`` aggregate keeps one
    candidate per key and partition before the shuffle. Failed attempts are left out by their order, not
    by a filter, which would be pushed below the parsing and parse every reply a second time.
    """
    order = F.struct(F.lit(True) if model is None else F.col("judge_model") == model, "attempt", "received_at", "reply_id")
    best = parsed.groupBy(key).agg(F.max_by(F.struct(*columns), F.when(F.col("outcome") == "ok", order)).alias("_best"))
    return best.filter(F.col("_best").isNotNull()).select(key, "_best.*")


def scorecard_audit(parsed_ok: DataFrame) -> DataFrame:
    """One row per breach of the scorecard contract: (reply_id, check, field)."""
    v = F.col("card")
    checks: list[Column] = []

    def row(check: str, field: str | None, cond: Column) -> Column:
        return F.when(cond, F.struct(F.lit(check).alias("check"), F.lit(field).cast("string").alias("field")))

    type_test = {"object": J.is_object, "number": J.is_number, "string": J.is_string, "array": J.is_array}
    for name, kind in SCORECARD_FIELDS:
        checks.append(row("missing", name, ~type_test[kind](v, f"$.{name}")))
    scores = {d: J.number(v, f"$.scores.{d}") for d in catalog.DIMENSION_IDS}
    total = J.number(v, "$.total")
    for d, s in scores.items():
        checks.append(row("range", d, (s < 0) | (s > catalog.DIMENSION_MAX)))
    checks.append(row("range", "total", (total < 0) | (total > 100)))
    all_present = total.isNotNull()
    for s in scores.values():
        all_present = all_present & s.isNotNull()
    score_sum = sum(scores.values(), F.lit(0.0))
    checks.append(row("sum", None, all_present & (total != score_sum)))
    band_grade = F.when(total == F.floor(total), grading.grade_of(total.cast("int")))
    band_label = grading.grade_label_of_grade(band_grade)
    grade, label = J.string(v, "$.grade"), J.string(v, "$.gradeLabel")
    checks.append(row("grade", "grade", total.isNotNull() & ~grade.eqNullSafe(band_grade)))
    checks.append(row("grade", "gradeLabel", total.isNotNull() & ~label.eqNullSafe(band_label)))
    n_issues = F.when(J.is_array(v, "$.topIssues"),
                      F.array_size(F.try_variant_get(v, "$.topIssues", "array<variant>")))
    checks.append(row("count", None, n_issues.isNotNull() & (n_issues != 3)))
    return (parsed_ok.select("reply_id", F.inline(F.array_compact(F.array(*checks)))))


# --- Calling the judge from executors -------------------------------------------------

JudgeClient = Callable[[str], tuple[int | None, str | None, str | None]]
INVOKE_SCHEMA = ("request_key string, prompt_id long, judge_model string, attempt int, status int, "
                 "reply string, error string, received_at timestamp")


def _retryable(status: int | None, reply: str | None) -> bool:
    return reply is None or status is None or status == 429 or status >= 500


def judge_invoke(requests: DataFrame, client_factory: Callable[[], JudgeClient], concurrency: int = 4,
                 max_attempts: int = 3, partitions: int | None = None,
                 backoff_seconds: float = 0.0) -> DataFrame:
    """Call the judge for each request on the executors; every attempt becomes a row.

    ``client_factory`` builds one client per partition on the executor (credentials are
    read there, never carried in the plan); the client maps a request body to
    ``(status, reply, error)``. Up to ``concurrency`` calls run at once per partition and
    transport failures, 429 and 5xx replies are retried up to ``max_attempts``. A failed
    call is a row, not a task failure. Store the result before parsing it: every action
    on this DataFrame calls the judge again.
    """
    reqs = requests.select("request_key", "prompt_id", "judge_model", "body")
    if partitions:
        reqs = reqs.repartition(partitions, "request_key")

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()

        def one(rec: tuple) -> list[tuple]:
            key, prompt_id, model, body = rec
            out = []
            for attempt in range(1, max_attempts + 1):
                try:
                    status, reply, error = client(body)
                except Exception as exc:
                    status, reply, error = None, None, f"{type(exc).__name__}: {exc}"
                out.append((key, prompt_id, model, attempt, status, reply, error, pd.Timestamp.now(tz="UTC")))
                if not _retryable(status, reply):
                    break
                if backoff_seconds:
                    time.sleep(backoff_seconds * attempt)
            return out

        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                recs = list(pdf[["request_key", "prompt_id", "judge_model", "body"]].itertuples(index=False, name=None))
                rows = [r for res in pool.map(one, recs) for r in res]
                yield pd.DataFrame(rows, columns=["request_key", "prompt_id", "judge_model", "attempt", "status",
                                                  "reply", "error", "received_at"])

    return reqs.mapInPandas(call_all, INVOKE_SCHEMA)


def judge_in_waves(requests: DataFrame, client_factory: Callable[[], JudgeClient], path: str, wave_size: int = 100_000,
                   partitions: int | None = None, **options) -> DataFrame:
    """Send the requests in waves of about ``wave_size`` and return all replies, read from ``path``.

    The requests are stored first, and each wave's replies before the next wave begins. Called again with
    the same ``path`` after a stop, it goes on with the requests stored there, from the first open wave. So
    at most one wave is ever sent twice. ``options`` go to :func:`judge_invoke`.
    """
    spark = requests.sparkSession
    schema = "request_key string, prompt_id long, judge_model string, body string, wave int"
    if not appended.labels(spark, f"{path}/requests"):
        waves = max(1, -(-requests.count() // wave_size))
        wave = F.pmod(F.xxhash64("request_key"), F.lit(waves)).cast("int")
        appended.append(requests.select("request_key", "prompt_id", "judge_model", "body", wave.alias("wave")),
                        f"{path}/requests", "all", partition_by=["wave"])
    stored, done = appended.read(spark, f"{path}/requests", schema), appended.labels(spark, f"{path}/replies")
    for row in stored.select("wave").distinct().orderBy("wave").collect():
        if str(row["wave"]) not in done:
            sent = judge_invoke(stored.filter(F.col("wave") == row["wave"]), client_factory,
                                partitions=partitions or spark.sparkContext.defaultParallelism, **options)
            appended.append(sent, f"{path}/replies", str(row["wave"]))
    return appended.read(spark, f"{path}/replies", INVOKE_SCHEMA)


def with_reply_ids(raw: DataFrame) -> DataFrame:
    """Give freshly called replies a stable 64-bit id from request key and attempt."""
    return raw.withColumn("reply_id", F.xxhash64("request_key", "attempt", "received_at"))
