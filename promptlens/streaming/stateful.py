"""Keyed-state streams: per-user history, per-variant library merge, per-conversation waste.

Each key's state is small and bounded by the key itself (15 history entries and the
latest clear per user; the last changes of one variant; the turns of one conversation),
and every update emits the key's full current snapshot with a version number. The latest
version per key is the live answer, so events that arrive late or out of order still
produce the batch result. Older snapshots are compacted away as the stream runs.

Ids that may be null travel to Python as strings: pandas would turn them into floats, which are
inexact above 2^53.
"""

from __future__ import annotations

import sys

import json
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from promptlens.functions.text import is_blank, norm_role, preview
from promptlens.session import new_table_dir
from promptlens.sources.tables import read_table, read_table_stream
from promptlens.streaming.runner import run


# Functions of this module run inside Python workers; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Batches between two compactions of the snapshots.
CYCLE = 10


def latest_snapshots(spark: SparkSession, path: str, key: str, leave_out: int | None = None) -> DataFrame:
    """Rows of the newest version of every key, wherever they are stored."""
    snapshots = spark.read.parquet(path)
    if leave_out is not None:
        snapshots = snapshots.filter(F.col("slot") != leave_out)
    snapshots = snapshots.drop("slot").distinct()
    newest = snapshots.groupBy(key).agg(F.max("version").alias("_v"))
    return snapshots.join(newest, key).filter(F.col("version") == F.col("_v")).drop("_v")


def write_snapshots(batch: DataFrame, path: str, batch_id: int, key: str, cycle: int = CYCLE) -> None:
    """Store a batch's snapshots in one of ``cycle`` slots, which later batches use again.

    The last batch of a cycle first saves the newest snapshot of every key, in one of two more slots in
    turn. So the table holds two snapshots per key and one cycle of batches, however long the stream runs.
    A batch that is repeated after a stop finds all it needs and writes the same slots.
    """
    batch.write.mode("overwrite").parquet(f"{path}/slot={batch_id % cycle}")
    if (batch_id + 1) % cycle == 0:
        saved = cycle + batch_id // cycle % 2
        latest_snapshots(batch.sparkSession, path, key, leave_out=saved).write.mode("overwrite").parquet(f"{path}/slot={saved}")


# --- History ------------------------------------------------------------------------

HISTORY_OUT = "user_id long, version long, rank int, prompt_id long, ts_us long, preview string"
HISTORY_STATE = "entries string, cleared_us long, version long"


def _history_update(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState,
                    n: int) -> Iterator[pd.DataFrame]:
    (user_id,) = key
    if state.exists:
        entries_json, cleared, version = state.get
        entries = {int(k): tuple(v) for k, v in json.loads(entries_json).items()}
    else:
        entries, cleared, version = {}, None, 0
    for pdf in pdfs:
        clears = pdf.loc[pdf["kind"] == "clear", "ts_us"]
        if len(clears):
            top = int(clears.max())
            cleared = top if cleared is None else max(cleared, top)
        prompts = pdf.loc[pdf["kind"] == "prompt", ["prompt_id", "ts_us", "preview"]].astype({"prompt_id": "int64"})
        # Only the chunk's own newest n can enter the top n, so a large batch of one user
        # never has to be held whole.
        prompts = prompts.sort_values(["ts_us", "prompt_id"], ascending=False).drop_duplicates("prompt_id").head(n)
        for rec in prompts.itertuples(index=False):
            entries[int(rec.prompt_id)] = (int(rec.ts_us), rec.preview)
        # A clear that hides a kept entry hides every older one too, so trimming to the
        # newest n after each chunk never drops an entry that could still be shown.
        if cleared is not None:
            entries = {k: v for k, v in entries.items() if v[0] > cleared}
        entries = dict(sorted(entries.items(), key=lambda kv: (kv[1][0], kv[0]), reverse=True)[:n])
    newest = sorted(entries.items(), key=lambda kv: (kv[1][0], kv[0]), reverse=True)
    version += 1
    state.update((json.dumps({str(k): list(v) for k, v in entries.items()}), cleared, version))
    rows = [(user_id, version, i + 1, pid, ts, pv) for i, (pid, (ts, pv)) in enumerate(newest)]
    if not rows:
        rows = [(user_id, version, None, 0, 0, None)]  # no rank: the history is empty
    yield pd.DataFrame(rows, columns=["user_id", "version", "rank", "prompt_id", "ts_us", "preview"])


def stream_history_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, n: int = 15,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's n newest non-blank prompts, live from the prompt and clear streams."""
    root = out_dir or new_table_dir(spark, "stream_history")
    snaps, ck = f"{root}/snapshots", f"{root}/_checkpoint"
    prompts = read_table_stream(spark, base_dir, "prompt_log", max_files_per_trigger).filter(~is_blank("text")).select(
        "user_id", F.lit("prompt").alias("kind"), F.col("prompt_id").cast("string").alias("prompt_id"),
        F.unix_micros("ts").alias("ts_us"), preview("text").alias("preview"))
    clears = read_table_stream(spark, base_dir, "history_clears", max_files_per_trigger).select(
        "user_id", F.lit("clear").alias("kind"), F.lit(None).cast("string").alias("prompt_id"),
        F.unix_micros("cleared_at").alias("ts_us"), F.lit(None).cast("string").alias("preview"))
    events = prompts.unionByName(clears)

    def update(key, pdfs, state):
        return _history_update(key, pdfs, state, n)

    out = events.groupBy("user_id").applyInPandasWithState(
        update, HISTORY_OUT, HISTORY_STATE, "update", GroupStateTimeout.NoTimeout)
    run(out.writeStream.outputMode("update").foreachBatch(lambda b, i: write_snapshots(b, snaps, i, "user_id")), ck)
    latest = latest_snapshots(spark, snaps, "user_id")
    return latest.filter(F.col("rank").isNotNull()).select(
        "user_id", "rank", "prompt_id", F.timestamp_micros("ts_us").alias("ts"), "preview")


# --- Library merge --------------------------------------------------------------------

LIB_OUT = ("variant_id long, version long, live boolean, prompt_key string, target_family string, tier int, "
           "status string, text string, updated_us long")
LIB_STATE = "known string, version long"
_CHANGE_FIELDS = ["change_id", "changed_us", "op", "prompt_key", "target_family", "tier", "status", "text"]


def _clean(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _place(change: dict) -> tuple[int, int]:
    return change["changed_us"], change["change_id"]


def note_change(known: dict, change: dict) -> None:
    """Keep of a change what can still matter: whether it is the last, the last delete or the last to set a tier."""
    deletes = change["op"] == "delete"
    for role, fits in (("last", True), ("deleted", deletes), ("tier", not deletes and change["tier"] is not None)):
        if fits and (known[role] is None or _place(change) > _place(known[role])):
            known[role] = change if role == "last" else {f: change[f] for f in ("changed_us", "change_id", "tier")}


def current_row(known: dict) -> dict | None:
    """The variant's live row: its last change, with the tier last set since it was last deleted."""
    last, deleted, tier, snapshot = (known[role] for role in ("last", "deleted", "tier", "snapshot"))
    if last is None or last["op"] == "delete":
        return None if last else snapshot
    if deleted and not (tier and _place(tier) > _place(deleted)):
        tier = None
    elif tier is None:
        tier = snapshot
    return {**last, "tier": tier["tier"] if tier else None, "updated_us": last["changed_us"]}


def _library_update(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (variant_id,) = key
    if state.exists:
        known_json, version = state.get
        known = json.loads(known_json)
    else:
        known, version = {"snapshot": None, "last": None, "deleted": None, "tier": None}, 0
    for pdf in pdfs:
        for rec in pdf.to_dict("records"):
            if known["snapshot"] is None and _clean(rec["s_updated_us"]) is not None:
                known["snapshot"] = {"prompt_key": _clean(rec["s_prompt_key"]), "target_family": rec["s_target_family"],
                                     "tier": _clean(rec["s_tier"]), "status": rec["s_status"], "text": rec["s_text"],
                                     "updated_us": _clean(rec["s_updated_us"])}
            if rec["op"] in ("insert", "update", "delete"):
                note_change(known, {f: _clean(rec[f]) for f in _CHANGE_FIELDS})
    cur = current_row(known)
    version += 1
    state.update((json.dumps(known), version))
    if cur is None:
        row = (variant_id, version, False, None, None, None, None, None, None)
    else:
        row = (variant_id, version, True, cur["prompt_key"], cur["target_family"], cur["tier"], cur["status"],
               cur["text"], cur["updated_us"])
    yield pd.DataFrame([row], columns=["variant_id", "version", "live", "prompt_key", "target_family", "tier",
                                       "status", "text", "updated_us"])


def stream_library_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the library change feed as a stream; the result equals the batch merge.

    Each change is joined to its variant's snapshot row (a stream-static join). A variant's
    state holds its last change, last delete and last tier in the feed's order, so its size does not
    depend on the number of changes, and repeated or late ones do not overwrite newer ones.
    """
    root = out_dir or new_table_dir(spark, "stream_library_merge")
    snaps, ck = f"{root}/snapshots", f"{root}/_checkpoint"
    snapshot = read_table(spark, base_dir, "prompt_library")
    key = F.col("prompt_key").cast("string")
    snap_cols = snapshot.select("variant_id", key.alias("s_prompt_key"),
                                *[F.col(c).alias(f"s_{c}") for c in ["target_family", "tier", "status", "text"]],
                                F.unix_micros("updated_at").alias("s_updated_us"))
    changes = read_table_stream(spark, base_dir, "library_changes", max_files_per_trigger).select(
        "variant_id", "change_id", F.unix_micros("changed_at").alias("changed_us"), "op",
        key.alias("prompt_key"), "target_family", "tier", "status", "text")
    events = changes.join(snap_cols, "variant_id", "left")
    out = events.groupBy("variant_id").applyInPandasWithState(
        _library_update, LIB_OUT, LIB_STATE, "update", GroupStateTimeout.NoTimeout)
    run(out.writeStream.outputMode("update").foreachBatch(lambda b, i: write_snapshots(b, snaps, i, "variant_id")), ck)
    touched = latest_snapshots(spark, snaps, "variant_id")
    live = touched.filter("live").select("variant_id", F.col("prompt_key").cast("long").alias("prompt_key"),
                                         "target_family", "tier", "status", "text",
                                         F.timestamp_micros("updated_us").alias("updated_at"))
    untouched = snapshot.join(touched.select("variant_id"), "variant_id", "left_anti").select(
        "variant_id", "prompt_key", "target_family", "tier", "status", "text", "updated_at")
    return live.unionByName(untouched)


# --- Chat retry waste -----------------------------------------------------------------

CHAT_OUT = ("conv_id long, version long, user_turns long, followups long, first_tokens long, later_tokens long, "
            "ratio double, unanswered boolean")
CHAT_STATE = "turns string, version long"


def conversation_waste(turns: dict[int, tuple[str, int]]) -> tuple:
    """Retry-waste measures of one conversation from {turn: (role, billed tokens)}."""
    exchange, user_turns, first, later, last_role = 0, 0, 0, 0, None
    for t in sorted(turns):
        role, tokens = turns[t]
        if role == "user":
            exchange += 1
            user_turns += 1
        if role == "assistant":
            if exchange <= 1:
                first += tokens
            else:
                later += tokens
        last_role = role
    ratio = (first + later) / first if first != 0 else None
    return user_turns, max(user_turns - 1, 0), first, later, ratio, last_role == "user"


def _chat_update(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (conv_id,) = key
    if state.exists:
        turns_json, version = state.get
        turns = {int(k): tuple(v) for k, v in json.loads(turns_json).items()}
    else:
        turns, version = {}, 0
    for pdf in pdfs:
        for rec in pdf.itertuples(index=False):
            turns[int(rec.turn)] = (rec.role, int(rec.tokens))
    version += 1
    state.update((json.dumps({str(k): list(v) for k, v in turns.items()}), version))
    yield pd.DataFrame([(conv_id, version, *conversation_waste(turns))],
                       columns=["conv_id", "version", "user_turns", "followups", "first_tokens", "later_tokens",
                                "ratio", "unanswered"])


def stream_chat_retry_waste(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-conversation retry waste kept live from the chat-turn stream."""
    root = out_dir or new_table_dir(spark, "stream_chat_retry_waste")
    snaps, ck = f"{root}/snapshots", f"{root}/_checkpoint"
    role = norm_role("role")
    tokens = F.when(role == "assistant", F.coalesce("input_tokens", F.lit(0)) + F.coalesce("output_tokens", F.lit(0))).otherwise(0)
    turns = read_table_stream(spark, base_dir, "chat_turns", max_files_per_trigger).select(
        "conv_id", "turn", role.alias("role"), tokens.cast("long").alias("tokens"))
    out = turns.groupBy("conv_id").applyInPandasWithState(
        _chat_update, CHAT_OUT, CHAT_STATE, "update", GroupStateTimeout.NoTimeout)
    run(out.writeStream.outputMode("update").foreachBatch(lambda b, i: write_snapshots(b, snaps, i, "conv_id")), ck)
    return latest_snapshots(spark, snaps, "conv_id").drop("version")

