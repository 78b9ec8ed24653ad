"""Jobs and reports over stored model-judge replies (``judge_replies``)."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens import catalog
from promptlens.functions import grading
from promptlens.functions import json_reply as J
from promptlens.functions.text import month_start, norm_team, utc_date
from promptlens.operators import judge as JG
from promptlens.operators import prompts as P
from promptlens.operators import rubric as R
from promptlens.operators.pricing import as_of_join, dollars, resolve_timeline
from promptlens.operators.stats import running_total
from promptlens.plans.common import prompt_log, write_table
from promptlens.plans.scorecards import report_scorecards
from promptlens.session import apply_runtime_conf, new_table_dir
from promptlens.sources.tables import read_table


def parsed_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored reply attempt with its outcome and typed scorecard fields."""
    apply_runtime_conf(spark)
    return JG.scorecard_fields(JG.parse_replies(read_table(spark, base_dir, "judge_replies")))


def judge_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per reply attempt: outcome and, on success, the scores as sent."""
    return parsed_replies(spark, base_dir).select(
        "reply_id", "prompt_id", "outcome", "total", "grade", *catalog.DIMENSION_IDS, "n_issues")


def judge_requests(spark: SparkSession, base_dir: str, model: str = JG.DEFAULT_JUDGE_MODEL,
                   system: str = JG.DEFAULT_SYSTEM, max_tokens: int = JG.DEFAULT_MAX_TOKENS) -> DataFrame:
    """One judge request body per distinct non-blank prompt, keyed by the body's SHA-256."""
    prompts = P.distinct_prompts(P.drop_blank(prompt_log(spark, base_dir).select("prompt_id", "text")))
    return JG.judge_requests(prompts, model, system, max_tokens).select("prompt_id", "request_key", "body")


def judge_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request keys of stored replies none of whose attempts succeeded, with the last failure.

    One aggregate per key (partial aggregation before the shuffle): attempts, whether any
    succeeded, the earliest prompt id, and the status and error of the latest attempt.
    """
    parsed = parsed_replies(spark, base_dir)
    last = F.struct("received_at", "reply_id")
    per_key = parsed.groupBy("request_key", "judge_model").agg(
        F.min("prompt_id").alias("prompt_id"),
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("outcome") == "ok").cast("int")).alias("_any_ok"),
        F.max_by(F.struct("status", "error"), last).alias("_last"))
    return (per_key.filter(F.col("_any_ok") == 0)
                   .select("request_key", "judge_model", "prompt_id", "attempts",
                           F.col("_last.status").alias("last_status"), F.col("_last.error").alias("last_error")))


def scorecard_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract breaches of successfully parsed judge scorecards."""
    return JG.scorecard_audit(JG.succeeded(JG.parse_replies(read_table(spark, base_dir, "judge_replies"))))


def _judge_scorecards(parsed: DataFrame, model: str | None = None) -> DataFrame:
    return JG.latest_success(parsed, ["request_key", "judge_model", *catalog.DIMENSION_IDS, "total", "grade", "grade_label",
                                      "top_issues", "improved_prompt", "received_at"], model=model)


def judge_reply_ingest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn stored replies into one scorecard per prompt; quarantine failures; audit breaches.

    Writes three tables under one folder: ``scorecards`` (latest successful attempt per
    prompt), ``quarantine`` (failed attempts with their reason) and ``audit`` (contract
    breaches of successful replies). The raw replies are parsed once, into a written
    table, and the three outputs are read from it. Returns the scorecards.
    """
    root = out_dir or new_table_dir(spark, "judge_reply_ingest")
    parsed_path = write_table(parsed_replies(spark, base_dir).drop("envelope"), spark, "parsed",
                              f"{root}/parsed", partition_by=["outcome"])
    parsed = spark.read.parquet(parsed_path)
    write_table(JG.quarantine(parsed).select("reply_id", "prompt_id", "request_key", "judge_model", "attempt",
                                             "status", "error", "received_at", "reason"),
                spark, "quarantine", f"{root}/quarantine")
    write_table(JG.scorecard_audit(JG.succeeded(parsed)), spark, "audit", f"{root}/audit")
    write_table(_judge_scorecards(parsed), spark, "scorecards", f"{root}/scorecards")
    return spark.read.parquet(f"{root}/scorecards")


def judge_scorecards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest successful judge scorecard per prompt (not written)."""
    return _judge_scorecards(parsed_replies(spark, base_dir))


def grade_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade, label and library note recomputed from each judge-sent total."""
    ok = JG.succeeded(parsed_replies(spark, base_dir))
    return ok.select(
        "reply_id", "total",
        grading.grade_of("total").alias("g"),
        grading.grade_label_of("total").alias("grade_label"),
        grading.grade_note_of("total").alias("note"),
        F.col("grade").alias("sent")
    ).select("reply_id", "total", F.col("g").alias("grade"), "grade_label", "note",
             F.coalesce(F.col("sent") == F.col("g"), F.lit(False)).alias("matches"))


def waste_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """The severity band of each judge-reported waste percentage."""
    ok = JG.succeeded(parsed_replies(spark, base_dir))
    return ok.select("reply_id", "waste_pct", grading.waste_band_of("waste_pct").alias("waste_band"))


def judge_token_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported prompt and response tokens and waste, with the implied wasted tokens."""
    ok = JG.succeeded(parsed_replies(spark, base_dir))
    wasted = F.floor((F.col("prompt_tokens") + F.col("response_tokens")) * F.col("waste_pct") / 100).cast("long")
    return ok.select("reply_id", "prompt_tokens", "response_tokens", "waste_pct", wasted.alias("wasted_tokens"))


def judge_call_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per judge model and day: calls, outcomes by reason, retries and success rate."""
    parsed = JG.parse_replies(read_table(spark, base_dir, "judge_replies"))
    counts = [F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in JG.OUTCOMES]
    stats = parsed.groupBy("judge_model", utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), *counts,
        F.count(F.when(F.col("attempt") > 1, 1)).alias("retries"))
    return stats.select("judge_model", "day", "calls", *JG.OUTCOMES, "retries",
                        (F.col("ok") / F.col("calls")).alias("success_rate"))


def judge_token_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens billed by the judge per model and month, from the envelopes' usage block."""
    parsed = JG.parse_replies(read_table(spark, base_dir, "judge_replies"))
    env = F.col("envelope")
    inp, out = J.number(env, "$.usage.input_tokens"), J.number(env, "$.usage.output_tokens")
    billed = parsed.filter(inp.isNotNull() | out.isNotNull()).select(
        "judge_model", month_start("received_at").alias("month"),
        F.coalesce(inp, F.lit(0.0)).cast("long").alias("i"), F.coalesce(out, F.lit(0.0)).cast("long").alias("o"))
    return billed.groupBy("judge_model", "month").agg(
        F.count(F.lit(1)).alias("replies"), F.sum("i").alias("input_tokens"), F.sum("o").alias("output_tokens"))


def judge_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per judge model and grade as sent: prompts and mean total of the winning scorecards."""
    cards = judge_scorecards(spark, base_dir)
    return cards.groupBy("judge_model", F.coalesce("grade", F.lit("none")).alias("grade")).agg(
        F.count(F.lit(1)).alias("prompts"), F.avg("total").alias("mean_total"))


def _band_by_floor(x) -> F.Column:
    return (F.when(x >= 90, "S").when(x >= 80, "A").when(x >= 65, "B").when(x >= 50, "C")
             .when(x >= 35, "D").otherwise("F"))


def judge_human_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely judge totals agree with the mean human rating, per judge model."""
    cards = judge_scorecards(spark, base_dir).filter(F.col("total").isNotNull()).select("prompt_id", "judge_model", "total")
    human = (read_table(spark, base_dir, "human_ratings").filter(F.col("overall").isNotNull())
             .groupBy("prompt_id").agg(F.avg("overall").alias("human")))
    both = cards.join(human, "prompt_id")
    diff = F.col("total") - F.col("human")
    return both.groupBy("judge_model").agg(
        F.count(F.lit(1)).alias("prompts"), F.avg(F.abs(diff)).alias("mean_abs_diff"), F.avg(diff).alias("mean_diff"),
        F.avg((_band_by_floor(F.col("total")) == _band_by_floor(F.col("human"))).cast("double")).alias("same_grade"))


def scored_by(replies: DataFrame, model: str) -> DataFrame:
    """The ids of the prompts that ``model`` has scored. Each reply is parsed once."""
    return JG.latest_success(JG.parse_replies(replies.filter(F.col("judge_model") == model)), ["reply_id"]).select("prompt_id")


def judge_scoring_job(spark: SparkSession, base_dir: str, client_factory, out_dir: str | None = None,
                      model: str = JG.DEFAULT_JUDGE_MODEL, system: str = JG.DEFAULT_SYSTEM, **options) -> DataFrame:
    """Send each text that ``model`` has not scored yet to the judge, store the replies, parse them.

    Texts are matched by their hash, and equal ones are sent once. The replies are stored in waves (see
    :func:`judge_in_waves`, which also takes ``options``): after a stop, call the job again with the same
    ``out_dir``. Stored and new replies are then parsed together. A prompt's scorecard is the latest one of
    ``model``, or of any other judge if ``model`` has none. Returns the scorecards.
    """
    apply_runtime_conf(spark)
    root = out_dir or new_table_dir(spark, "judge_scoring")
    log = P.drop_blank(prompt_log(spark, base_dir).select("prompt_id", "text"))
    texts = spark.read.parquet(write_table(
        log.select("prompt_id", F.sha2("text", 256).alias("text_key")).distinct(), spark, "texts", f"{root}/texts"))
    stored = read_table(spark, base_dir, "judge_replies")
    scored = scored_by(stored, model)
    done = texts.join(scored, "prompt_id").select("text_key").distinct()
    pending = spark.read.parquet(write_table(
        texts.join(done, "text_key", "left_anti").groupBy("text_key").agg(F.min("prompt_id").alias("prompt_id")),
        spark, "pending", f"{root}/pending"))
    requests = JG.judge_requests(P.distinct_prompts(log.join(pending.select("prompt_id"), "prompt_id")), model, system)
    new = JG.with_reply_ids(JG.judge_in_waves(requests, client_factory, root, **options))
    fanned = new.join(pending, "prompt_id").drop("prompt_id").join(texts, "text_key")
    everything = stored.unionByName(fanned.select(*stored.columns))
    cards = _judge_scorecards(JG.scorecard_fields(JG.parse_replies(everything)), model)
    return spark.read.parquet(write_table(cards, spark, "judge_scorecards", f"{root}/scorecards"))


def judge_invoke_pending(spark: SparkSession, base_dir: str, client_factory, out_dir: str | None = None, **options) -> DataFrame:
    """Send every stored request that never succeeded to its judge once more.

    The body is built anew from the prompt's text. A request whose prompt is blank or missing is not
    sent and gets a row with an error. Replies are written before they are returned, so reading the
    result again sends nothing. After a stop, call the job again with the same ``out_dir``.
    """
    apply_runtime_conf(spark)
    root = out_dir or new_table_dir(spark, "judge_replies_again")
    last = read_table(spark, base_dir, "judge_replies").groupBy("request_key").agg(F.max("attempt").alias("last_attempt"))
    pending = judge_pending(spark, base_dir).select("request_key", "prompt_id", "judge_model").join(last, "request_key")
    texts = P.distinct_prompts(P.drop_blank(prompt_log(spark, base_dir).select("prompt_id", "text")))
    known = spark.read.parquet(write_table(pending.join(texts, "prompt_id", "left"), spark, "pending", f"{root}/pending"))
    body = JG.request_body(F.col("judge_model"), F.col("text"))
    sent = JG.judge_in_waves(known.filter("text is not null").withColumn("body", body), client_factory, root, max_attempts=1, **options)
    rows = sent.drop("attempt").join(known.select("request_key", "last_attempt"), "request_key").unionByName(
        known.filter("text is null").select("request_key", "prompt_id", "judge_model", "last_attempt",
                                            F.lit("the prompt is blank or missing").alias("error")), allowMissingColumns=True)
    return rows.select("request_key", "judge_model", "prompt_id", (F.col("last_attempt") + 1).alias("attempt"),
                       "status", "reply", "error")


def judge_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """The judge's own score and feedback on each dimension, from each prompt's winning scorecard."""
    feedback = {f"feedback_{d}": J.string(F.col("card"), f"$.dimensionFeedback.{d}") for d in catalog.DIMENSION_IDS}
    cards = JG.latest_success(parsed_replies(spark, base_dir).withColumns(feedback),
                              ["judge_model", *catalog.DIMENSION_IDS, *feedback])
    rows = F.array(*[F.struct(F.lit(d).alias("dimension"), F.lit(i).alias("position"), F.col("judge_model"),
                              F.col(d).alias("score"), F.col(f"feedback_{d}").alias("feedback"))
                     for i, d in enumerate(catalog.DIMENSION_IDS, start=1)])
    return cards.select("prompt_id", F.inline(rows))


def judge_cost_by_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """What scoring with the judge costs, per team that owns the prompts."""
    env = F.col("envelope")
    inp, out = J.number(env, "$.usage.input_tokens"), J.number(env, "$.usage.output_tokens")
    billed = JG.parse_replies(read_table(spark, base_dir, "judge_replies")).filter(inp.isNotNull() | out.isNotNull()).select(
        "prompt_id", "judge_model", "received_at", F.coalesce(inp, F.lit(0.0)).cast("long").alias("i"),
        F.coalesce(out, F.lit(0.0)).cast("long").alias("o"))
    teams = prompt_log(spark, base_dir).groupBy("prompt_id").agg(F.any_value("team").alias("team"))
    timeline = resolve_timeline(read_table(spark, base_dir, "judge_prices"), "judge_model",
                                ["input_per_million", "output_per_million"])
    priced = as_of_join(billed, timeline, "received_at", "judge_model", "judge_model").join(teams, "prompt_id", "left")
    units = (F.col("i").cast("decimal(20,0)") * F.col("input_per_million")
             + F.col("o").cast("decimal(20,0)") * F.col("output_per_million"))
    return priced.groupBy(F.coalesce(norm_team("team"), F.lit("unknown")).alias("team")).agg(
        F.count("*").alias("replies"), F.count(F.when(F.col("price_id").isNull(), 1)).alias("unpriced_replies"),
        F.sum("i").alias("input_tokens"), F.sum("o").alias("output_tokens"),
        dollars(F.coalesce(F.sum(units), F.lit(0)), 6, "decimal(30,10)").alias("cost_usd"))


def judge_rubric_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely the rubric scorer tracks the model judge, per judge model.

    For prompts with a winning judge scorecard and a non-null judge total: prompts, mean
    absolute and signed difference (judge - rubric), Pearson correlation of the totals,
    and the share landing in the same grade. Tells whether the cheap rubric can stand in
    for judge calls on a given model.
    """
    cards = judge_scorecards(spark, base_dir).filter(F.col("total").isNotNull()).select(
        "prompt_id", "judge_model", F.col("total").alias("judge_total"))
    rubric = report_scorecards(spark, base_dir).select("prompt_id", F.col("total").alias("rubric_total"))
    both = cards.join(rubric, "prompt_id")
    diff = F.col("judge_total") - F.col("rubric_total")
    same = grading.grade_of("judge_total").eqNullSafe(grading.grade_of("rubric_total")).cast("double")
    return both.groupBy("judge_model").agg(
        F.count(F.lit(1)).alias("prompts"), F.avg(F.abs(diff)).alias("mean_abs_diff"), F.avg(diff).alias("mean_diff"),
        F.corr("judge_total", "rubric_total").alias("correlation"), F.avg(same).alias("same_grade"))


def unified_scorecard_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current scorecard per prompt: the judge's where it sent a total, else the rubric's.

    The judge's values stay as it sent them. Readiness follows the total in both cases.
    """
    values = ["judge_model", *catalog.DIMENSION_IDS, "total", "grade", "grade_label"]
    judged = judge_scorecards(spark, base_dir).select("prompt_id", F.struct(*values).alias("judge"))
    rubric = report_scorecards(spark, base_dir).withColumn("judge_model", F.lit(None).cast("string")).select(
        "prompt_id", F.struct(*values).alias("rubric"))
    by_judge = F.col("judge.total").isNotNull()
    cards = rubric.join(judged, "prompt_id", "left").select(
        "prompt_id", F.when(by_judge, "judge").otherwise("rubric").alias("source"),
        *[F.when(by_judge, F.col(f"judge.{v}")).otherwise(F.col(f"rubric.{v}")).alias(v) for v in values])
    path = write_table(cards.withColumn("readiness", grading.readiness_of("total")), spark, "unified_scorecards", out_dir)
    return spark.read.parquet(path)


def judge_rewrite_uplift(spark: SparkSession, base_dir: str, target: int = catalog.READY_AT) -> DataFrame:
    """Rubric totals of the logged prompts and of the judge's own rewrites of them."""
    rewrites = judge_scorecards(spark, base_dir).select("prompt_id", "judge_model", "improved_prompt")
    both = P.drop_blank(prompt_log(spark, base_dir).select("prompt_id", "text")).join(
        P.drop_blank(rewrites, "improved_prompt"), "prompt_id")
    scored = R.total_only(R.total_only(both, "text", "before"), "improved_prompt", "after")
    return P.distinct_prompts(scored.select("prompt_id", "judge_model", "before", "after")).select(
        "*", (F.col("after") - F.col("before")).alias("delta"), (F.col("after") >= target).alias("met"))


def judge_repeatability(spark: SparkSession, base_dir: str, tolerance: int = 5) -> DataFrame:
    """Per judge model, how far its totals of one and the same text lie apart."""
    texts = parsed_replies(spark, base_dir).groupBy("judge_model", "request_key").agg(
        F.count("total").alias("replies"), (F.max("total") - F.min("total")).alias("range")).filter("replies >= 2")
    return texts.groupBy("judge_model").agg(
        F.count("*").alias("texts"), F.sum("replies").alias("replies"), F.avg("range").alias("mean_range"),
        F.max("range").alias("max_range"), F.avg((F.col("range") <= tolerance).cast("double")).alias("within_5"))


def judge_rewrite_export_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the judge's own rewrites beside the prompts as logged, with its reasons and its note on other models.

    Texts stay exactly as the judge sent them. A rerun replaces the export as a whole.
    """
    rewrites = JG.latest_success(parsed_replies(spark, base_dir), ["judge_model", "grade", "improved_prompt", "rationale",
                                                                   "variance_note"]).filter(F.length("improved_prompt") > 0)
    texts = prompt_log(spark, base_dir).select("prompt_id", "text").join(rewrites.select("prompt_id"), "prompt_id", "left_semi")
    rows = rewrites.join(P.distinct_prompts(texts), "prompt_id", "left").select(
        "prompt_id", "judge_model", "grade", "text", "improved_prompt", "rationale", "variance_note")
    return spark.read.parquet(write_table(rows, spark, "judge_rewrites", out_dir))


def judge_budget_job(spark: SparkSession, base_dir: str, model: str = JG.DEFAULT_JUDGE_MODEL, budget: Decimal = Decimal(25),
                     as_of: datetime.datetime = datetime.datetime(2026, 7, 1, tzinfo=datetime.timezone.utc)) -> DataFrame:
    """Which texts to send to ``model`` for ``budget`` dollars: those it has not scored, most used first.

    A text's cost is that of its tokens and of the longest reply allowed, at the price valid at ``as_of``.
    """
    prompts = P.drop_blank(prompt_log(spark, base_dir)).select(
        "prompt_id", F.sha2("text", 256).alias("text_key"), F.ceil(F.length("text") / 4).alias("tokens")).distinct()
    scored = JG.latest_success(parsed_replies(spark, base_dir).withColumn(
        "outcome", F.when(F.col("judge_model") == model, F.col("outcome"))), ["outcome"])
    texts = prompts.join(scored, "prompt_id", "left").groupBy("text_key").agg(
        F.min("prompt_id").alias("prompt_id"), F.count("*").alias("prompts"), F.max("tokens").alias("tokens"),
        F.count("outcome").alias("judged")).filter("judged = 0")
    timeline = resolve_timeline(read_table(spark, base_dir, "judge_prices"), "judge_model", ["input_per_million", "output_per_million"])
    priced = as_of_join(texts.select("prompt_id", "prompts", "tokens", F.lit(model).alias("judge_model"), F.lit(as_of).alias("at")),
                        timeline, "at", "judge_model", "judge_model")
    units = F.col("tokens").cast("decimal(20,0)") * F.col("input_per_million") + JG.DEFAULT_MAX_TOKENS * F.col("output_per_million")
    costs = priced.select("prompt_id", "prompts", dollars(units, 6, "decimal(30,10)").alias("cost_usd"))
    ranked = running_total(costs, [F.desc("prompts"), F.asc("prompt_id")], "cost_usd")
    running = F.when(F.col("cost_usd").isNotNull(), F.col("running")).cast("decimal(30,10)")
    return ranked.select("prompt_id", "prompts", "cost_usd", "position", running.alias("running_usd"),
                         F.coalesce(running <= F.lit(budget), F.lit(False)).alias("send"))
