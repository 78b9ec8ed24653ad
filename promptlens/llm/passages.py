"""Removing passages that occurred earlier in the corpus, by super-k-mer partitioning.

A window is ``WINDOW`` words in a row. Windows with equal words share their minimiser, the smallest
hash of ``GRAM`` neighbouring words in them, so they meet if dealt out by it. Neighbouring windows
mostly share a minimiser as well, and travel together: one packed string per run, with eight bytes
per window, instead of a row per window. In its bucket, a run's windows are sorted with all others
of that minimiser, and every window but the first in document order is a repetition.

A passage that many documents share gives its minimisers a great many windows, as each document has
its own words around it. Windows of such a frequent minimiser travel singly and are dealt out by
minimiser and window together. Equal ones still meet, and no task gets all windows of the minimiser.

Two windows count as equal if minimiser and window hash agree, 128 bits in all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlens.llm.tables import small_batches, stored, words

WINDOW, GRAM = 20, 4
# A minimiser with more windows than this is frequent. Remembering so many takes about 25 MB.
MOST_WINDOWS = 100_000
# No more minimisers than this are frequent, which bounds what every executor must know to 80 MB. Beyond
# about a trillion windows, a minimiser needs a larger number of them to be frequent.
MOST_FREQUENT = 10_000_000
WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")
_BASE = 0x9E3779B97F4A7C15


def _joined(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Hashes of longer runs of words from those of a run and of the ``width`` words after it."""
    return left * np.uint64(pow(_BASE, width, 1 << 64)) + right


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def _window_hashes(one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, minimiser) of the window that starts at each word of a row of word hashes."""
    two = _joined(one[:-1], one[1:], 1)
    four = _joined(two[:-2], two[2:], 2)
    eight = _joined(four[:-4], four[4:], 4)
    sixteen = _joined(eight[:-8], eight[8:], 8)
    whole = _joined(sixteen[:-4], four[16:], 4)
    least = _mixed(four)
    for step in (1, 2, 4, 8):
        least = np.minimum(least[:-step], least[step:])
    return whole, np.minimum(least[:-1], least[1:])


def _windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, minimiser, row, start) of every window in a batch of keys and word hashes."""
    lists = batch.column(1)
    sizes = np.diff(lists.offsets.to_numpy())
    hashes = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    if len(hashes) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    whole, least = _window_hashes(hashes)
    document = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    at = np.flatnonzero(document[:len(whole)] == document[WINDOW - 1:])  # windows within one document
    return whole[at], least[at], document[at], at - first[document[at]]


def _frequent(hashed: DataFrame, most_windows: int, most_frequent: int = MOST_FREQUENT) -> np.ndarray:
    """Minimisers with more than about ``most_windows`` windows, in order; at most ``most_frequent`` of them.

    They are estimated from a share of the documents in which such a minimiser has a thousand windows.
    An estimate will do: it decides which way windows travel, not which are equal.
    """
    share = max(1, most_windows // 1000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minimisers, n = np.unique(_windows(batch)[1].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(minimisers), pa.array(n.astype(np.int64))], ["minimiser", "n"])

    sample = hashed.filter(F.pmod(F.xxhash64("key"), F.lit(share)) == 0)
    counts = stored(small_batches(sample).mapInArrow(count, "minimiser long, n long").groupBy("minimiser").agg(
        F.sum("n").alias("n")).filter("n > 1"), "minimisers")
    # Fewer than most_frequent minimisers can each have more than this part of all windows.
    part = (counts.agg(F.sum("n")).first()[0] or 0) / most_frequent
    found = counts.filter((F.col("n") * share > most_windows) & (F.col("n") > part)).select("minimiser").toArrow()
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def _runs(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per run of windows: minimiser, key, start, n, and the packed windows.

    Each window of a frequent minimiser has a mix of minimiser and window for its minimiser.

    Of equal runs in one batch only the first travels with its windows; the others are known to
    repeat it. So a passage that a third of all documents share does not flood one bucket. Known
    neighbours are joined, and as they need not meet any other run, they are dealt out evenly.
    """
    for batch in batches:
        whole, least, document, place = _windows(batch)
        if not len(whole):
            continue
        if len(frequent):
            often = frequent[np.minimum(np.searchsorted(frequent, least), len(frequent) - 1)] == least
            least = np.where(often, _mixed(least + whole * np.uint64(_BASE)), least)
        begin = np.flatnonzero((np.diff(document, prepend=-1) != 0) | (np.diff(least.view(np.int64), prepend=0) != 0)
                               | (np.arange(len(whole)) == 0))
        count = np.diff(begin, append=len(whole))
        key = batch.column(0).to_numpy(zero_copy_only=False)[document[begin]]
        start = place[begin]
        within = np.arange(len(whole)) - np.repeat(begin, count)
        content = np.add.reduceat(_mixed(whole + within.astype(np.uint64) * np.uint64(_BASE)), begin)
        order = np.lexsort((start, key, count, content, least[begin]))
        same = np.zeros(len(begin), bool)
        same[1:] = np.all([np.diff(x[order].astype(np.uint64)) == 0 for x in (content, count, least[begin])], axis=0)
        leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(begin))))
        again = same & ((key[order] != key[order][leader]) | (start[order] != start[order][leader]))
        known = np.zeros(len(begin), bool)
        known[order] = again
        apart = np.ones(len(begin), bool)
        apart[1:] = ~(known[1:] & known[:-1]) | (np.diff(document[begin]) != 0)
        begin, key, start, known = begin[apart], key[apart], start[apart], known[apart]
        count = np.diff(begin, append=len(whole))
        dealt = np.where(known, _mixed(key.view(np.uint64) * np.uint64(_BASE) + start.astype(np.uint64)), least[begin])
        raw = whole.astype("<u8").tobytes()
        packed = [None if k else raw[8 * b:8 * (b + n)] for k, b, n in zip(known.tolist(), begin.tolist(), count.tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(dealt.view(np.int64)), pa.array(key), pa.array(start.astype(np.int32)),
             pa.array(count.astype(np.int32)), pa.array(packed, pa.binary())], ["minimiser", "key", "start", "n", "windows"])


def _repetitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of words that repeat earlier windows, from runs sorted by minimiser, key and start.

    Between batches, only the windows of the last minimiser are remembered.
    """
    open_minimiser, seen = None, {}
    for batch in batches:
        minimiser, key, start, n = (batch.column(i).to_numpy() for i in range(4))
        packed = batch.column(4).to_pylist()
        if not len(key):
            continue
        counted = np.array([p is not None for p in packed])
        runs = np.flatnonzero(counted)
        size = n[runs]
        run = np.repeat(runs, size)
        whole = np.frombuffer(b"".join([packed[i] for i in runs]), "<u8")
        own_start = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)
        own_key, own_minimiser = key[run], minimiser[run]
        order = np.lexsort((whole, own_minimiser))  # stable: equal windows stay in document order
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(whole[order].view(np.int64)) != 0) | (np.diff(own_minimiser[order]) != 0)
        leader = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        repeated = np.zeros(len(order), bool)
        repeated[order] = (own_key[order] != own_key[leader]) | (own_start[order] != own_start[leader])
        if open_minimiser is not None and minimiser[0] == open_minimiser:
            for i in range(int(np.searchsorted(own_minimiser, open_minimiser, side="right"))):
                before = seen.get(int(whole[i]))
                if before is not None and before != (own_key[i], own_start[i]):
                    repeated[i] = True
        if minimiser[-1] != open_minimiser:
            open_minimiser, seen = minimiser[-1], {}
        for i in range(int(np.searchsorted(own_minimiser, open_minimiser, side="left")), len(whole)):
            if not repeated[i]:
                seen.setdefault(int(whole[i]), (own_key[i], own_start[i]))
        at = np.flatnonzero(repeated)
        begin = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(run[at], prepend=-1) != 0))
        last = np.append(begin, len(at))[1:] - 1
        known = np.flatnonzero(~counted)
        keys = np.concatenate([own_key[at[begin]], key[known]])
        starts = np.concatenate([own_start[at[begin]], start[known]])
        ends = np.concatenate([own_start[at[last]], start[known] + n[known] - 1]) + WINDOW
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))],
                                         ["key", "start", "end"])


def window_runs(docs: DataFrame, text: str = "text", key: str = "doc_id", most_windows: int = MOST_WINDOWS) -> DataFrame:
    """(minimiser, key, start, n, windows): all runs of windows, to be compared within their minimiser.

    Frequent minimisers are looked up at once, in a share of ``docs``.
    """
    hashed = docs.filter(docs[key].isNotNull()).select(
        docs[key].cast("long").alias("key"), F.transform(words(docs[text]), lambda w: F.xxhash64(w)).alias("words"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(hashed, most_windows))
    return small_batches(hashed).mapInArrow(lambda batches: _runs(batches, frequent.value),
                                            "minimiser long, key long, start int, n int, windows binary")


def repeated_spans(docs: DataFrame, text: str = "text", key: str = "doc_id", most_windows: int = MOST_WINDOWS) -> DataFrame:
    """(key, start, end): words ``start`` to before ``end`` lie in windows that also start earlier.

    Earlier means in a document with a smaller key, or further up in the same one. Spans may overlap.
    Rows that repeat a key count as one document; rows without a key are neither compared nor cut.
    """
    runs = window_runs(docs, text, key, most_windows)
    dealt = runs.repartition("minimiser").sortWithinPartitions("minimiser", "key", "start")
    return dealt.mapInArrow(_repetitions, "key long, start int, end int")


def cut(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the words of ``spans`` and the white space before them; how many went."""
    kept, removed, at, spans = [], 0, 0, sorted(spans)
    for number, word in enumerate(WORD.finditer(text)):
        while at < len(spans) and spans[at][1] <= number:
            at += 1
        if at < len(spans) and spans[at][0] <= number:
            removed += 1
        else:
            kept.append(word[0])
    return "".join(kept), removed


def remove_repeated(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with repeated passages cut from the text, plus ``n_words`` (before) and ``n_removed``.

    Texts without repetitions, null texts included, stay as they are. Columns of ``docs`` with those
    two names are replaced.
    """
    others = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    spans = repeated_spans(docs, text, key).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    plain = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"),
                        F.struct(*[docs[c] for c in others]).alias("others"))
    joined = plain.join(spans, "key", "left").select("others", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, gone = [], [], []
            for value, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                total.append(len(value.encode().split()) if value else 0)  # bytes part at ASCII white space only
                value, removed = cut(value, [(s["start"], s["end"]) for s in own]) if own and value else (value, 0)
                texts.append(value)
                gone.append(removed)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(total, pa.int64()),
                                              pa.array(gone, pa.int64())], ["others", "text", "n_words", "n_removed"])

    schema = joined.select("others", "text").schema.add("n_words", "long").add("n_removed", "long")
    done = small_batches(joined).mapInArrow(run, schema)
    return done.select(*[F.col("text").alias(text) if c == text else F.col("others")[c].alias(c)
                         for c in docs.columns if c == text or c in others], "n_words", "n_removed")
