"""Streams equal their batch answers across several micro-batches and a restart."""

import os
import shutil

import pandas as pd
import pytest

import compare
from promptlens.sources.tables import SCHEMAS
from promptlens.streaming import stateful as SS


def _split(pdf: pd.DataFrame, folder: str, parts: int) -> list[pd.DataFrame]:
    size = (len(pdf) + parts - 1) // parts
    chunks = [pdf.iloc[i * size:(i + 1) * size] for i in range(parts)]
    os.makedirs(folder, exist_ok=True)
    return chunks


def _write(chunk: pd.DataFrame, folder: str, i: int) -> None:
    chunk.to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False)


@pytest.fixture(scope="module")
def stream_base(sf001, tmp_path_factory):
    """Tables of sf0.01 as folders of files; the prompt log in ingestion order with repeats
    of early rows placed in the last file, other feeds shuffled."""
    base = str(tmp_path_factory.mktemp("stream-base"))
    log = pd.read_parquet(f"{sf001}/prompt_log.parquet", dtype_backend="pyarrow").sort_values("ingested_at", kind="stable")
    repeats = log.head(40)
    chunks = _split(log, f"{base}/prompt_log.parquet", 3)
    chunks[-1] = pd.concat([chunks[-1], repeats])
    changes = pd.read_parquet(f"{sf001}/library_changes.parquet", dtype_backend="pyarrow").sample(frac=1.0, random_state=3)
    changes = pd.concat([changes, changes.head(25)])
    turns = pd.read_parquet(f"{sf001}/chat_turns.parquet", dtype_backend="pyarrow").sample(frac=1.0, random_state=4)
    turns = pd.concat([turns, turns.head(25)])
    replies = pd.read_parquet(f"{sf001}/judge_replies.parquet", dtype_backend="pyarrow").sample(frac=1.0, random_state=5)
    clears = pd.read_parquet(f"{sf001}/history_clears.parquet", dtype_backend="pyarrow").sample(frac=1.0, random_state=6)
    feeds = {"prompt_log": chunks, "library_changes": _split(changes, f"{base}/library_changes.parquet", 3),
             "chat_turns": _split(turns, f"{base}/chat_turns.parquet", 3),
             "judge_replies": _split(replies, f"{base}/judge_replies.parquet", 3),
             "history_clears": _split(clears, f"{base}/history_clears.parquet", 3)}
    for name in ["prompt_library", "model_prices"]:
        shutil.copy(f"{sf001}/{name}.parquet", f"{base}/{name}.parquet")
    # The first two files of every feed arrive now; the last one after a restart.
    for name, parts in feeds.items():
        for i, chunk in enumerate(parts[:-1]):
            _write(chunk, f"{base}/{name}.parquet", i)
    return base, feeds


def _finish(base, feeds):
    for name, parts in feeds.items():
        _write(parts[-1], f"{base}/{name}.parquet", len(parts) - 1)


def _table(spark, base, name, rows):
    """Write ``rows`` (dictionaries; columns left out are null) as a table of one file."""
    columns = SCHEMAS[name].names
    filled = [tuple(row.get(c) for c in columns) for row in rows]
    spark.createDataFrame(filled, SCHEMAS[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")


def test_streams_keep_ids_above_2_to_53(spark, tmp_path):
    base, big = str(tmp_path), 2**53 + 1
    day = pd.Timestamp("2026-01-01", tz="UTC").to_pydatetime()
    later = day + pd.Timedelta(days=1)
    _table(spark, base, "prompt_log", [{"prompt_id": big, "user_id": 1, "ts": later, "text": "kept"},
                                       {"prompt_id": big + 2, "user_id": 2, "ts": day, "text": "cleared"}])
    _table(spark, base, "history_clears", [{"user_id": u, "cleared_at": day} for u in (1, 2)])
    got = SS.stream_history_job(spark, base, out_dir=f"{base}/history").collect()
    assert [(r["user_id"], r["rank"], r["prompt_id"]) for r in got] == [(1, 1, big)]

    _table(spark, base, "prompt_library", [{"variant_id": 1, "prompt_key": big, "updated_at": day}])
    _table(spark, base, "library_changes", [
        {"change_id": 1, "variant_id": 2, "prompt_key": big + 2, "op": "insert", "changed_at": day},
        {"change_id": 2, "variant_id": 1, "op": "delete", "changed_at": later}])
    got = SS.stream_library_merge(spark, base, out_dir=f"{base}/library").collect()
    assert [(r["variant_id"], r["prompt_key"]) for r in got] == [(2, big + 2)]
