"""Removing byte strings that an earlier document already holds, by sorting suffixes in buckets.

Two suffixes tie if their first ``LENGTH`` bytes agree. Sorting every suffix of a corpus would move
eight bytes or more for each byte of text, so it is cut down in three steps:

1. Texts are cut into segments where the content says so. A segment that an earlier document has in
   full needs no sorting: all its suffixes tie with that document's.
2. A difference cover picks five of every 21 positions. However two equal strings lie, some place in
   them is picked in both. So the shorter strings at picked positions are sorted, and a suffix without
   one that recurs can tie with no other.
3. The suffixes that are left are sorted.

Texts are kept in blocks of neighbouring rows. A block sends each distinct string once, with the
smallest key that has it, so a string that a third of all documents share fills no bucket. A bucket
holds one range of hashes. It is sorted in memory, on its own, and answers each block with one bit
per string. Blocks are stored bucketed, so the texts themselves are written once and never shuffled.

Strings count as equal if 64-bit hashes agree.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlens.llm.tables import shared_folder, stored

LENGTH = 50
# A difference cover: every distance from 0 to PERIOD - 1 lies between two of these, modulo PERIOD.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
PICKED = LENGTH - PERIOD + 1  # bytes compared at a picked position
SEGMENT = 6  # a segment begins where this many bits of a hash are zero
BLOCK = 1 << 22  # bytes of text in a block, about
_LAST = np.iinfo(np.int64).max  # stands for a missing key
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SENT = "block long, bucket int, n long, hashes binary, keys binary"
_ANSWER = "block long, kind string, place long, n long, bits binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _ODD
    return x ^ (x >> np.uint64(32))


@dataclass
class Distinct:
    """The distinct hashes of a block in ascending order, with the smallest and largest key of each."""
    values: np.ndarray
    which: np.ndarray  # for each string, the place of its hash in ``values``
    lowest: np.ndarray
    highest: np.ndarray


def _distinct(hashes: np.ndarray, keys: np.ndarray) -> Distinct:
    order = np.argsort(hashes)
    ordered, own = hashes[order], keys[order]
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.flatnonzero(new)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    if not len(first):
        return Distinct(ordered, which, own, own)
    return Distinct(ordered[first], which, np.minimum.reduceat(own, first), np.maximum.reduceat(own, first))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all lowest bytes first, then all second lowest, and so on."""
    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(raw: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(raw, decompressed_size=8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(n)


def _to_buckets(block: int, found: Distinct, bits: int, buckets: int, with_keys: bool) -> pa.Table:
    """One row for each bucket that has hashes of this block. A bucket is a range of ``bits``-bit hashes."""
    edges = np.searchsorted(found.values, np.array([(k << bits) // buckets for k in range(1, buckets)], np.uint64))
    rows = []
    for bucket, (a, b) in enumerate(zip([0, *edges.tolist()], [*edges.tolist(), len(found.values)])):
        if a < b:
            steps = np.diff(found.values[a:b], prepend=np.uint64(0))
            keys = None
            if with_keys:  # the smallest key of a row goes first, the rest counts from there
                base = found.lowest[a:b].min()
                keys = int(base).to_bytes(8, "little", signed=True) + _packed((found.lowest[a:b] - base).view(np.uint64))
            rows.append((block, bucket, b - a, _packed(steps), keys))
    columns = list(zip(*rows)) or [[]] * 5
    types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["block", "bucket", "n", "hashes", "keys"])


def _compare(kind: str) -> Callable[[pa.Table], pa.Table]:
    """For one bucket: which strings of a block others have too or, if keys came along, have with a smaller key."""

    def run(rows: pa.Table) -> pa.Table:
        sizes = rows["n"].to_numpy()
        values = np.concatenate([np.cumsum(_unpacked(h, n), dtype=np.uint64) for h, n in zip(rows["hashes"].to_pylist(), sizes)])
        order = np.argsort(values)
        new = np.ones(len(order), bool)
        new[1:] = values[order][1:] != values[order][:-1]
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        found = np.empty(len(order), bool)
        if rows["keys"].null_count:
            found[order] = np.diff(first, append=len(order))[group] > 1
        else:
            keys = np.concatenate([_unpacked(k[8:], n).view(np.int64) + int.from_bytes(k[:8], "little", signed=True)
                                   for k, n in zip(rows["keys"].to_pylist(), sizes)])[order]
            found[order] = keys > np.minimum.reduceat(keys, first)[group]
        bits = [np.packbits(part).tobytes() for part in np.split(found, np.cumsum(sizes)[:-1])]
        return pa.table({"block": rows["block"], "kind": [kind] * len(bits), "place": rows["bucket"].cast(pa.int64()),
                         "n": rows["n"], "bits": pa.array(bits, pa.binary())})

    return run


def _answered(answers: pa.Table, kind: str) -> np.ndarray:
    """The bits that came back to a block, in the order of its distinct hashes."""
    rows = answers.filter(pc.equal(answers["kind"], kind)).sort_by("place")
    parts = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(rows["bits"].to_pylist(), rows["n"].to_pylist())]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)


class Block:
    """The texts of one block, those long enough to compare joined into one row of bytes."""

    def __init__(self, texts: pa.Table, answers: pa.Table, bits: int) -> None:
        texts = texts.sort_by([("place", "ascending"), ("digest", "ascending")])
        self.id, self.bits, self.answers = texts["block"][0].as_py(), bits, answers
        self.keys, self.place = texts["key"], texts["place"].to_numpy()
        self.sizes = pc.binary_length(texts["text"]).to_numpy().astype(np.int64)
        self.texts = texts["text"].combine_chunks()
        self.long = self.sizes >= LENGTH
        self.data = np.frombuffer(b"".join(self.texts.filter(pa.array(self.long)).to_pylist()) + bytes(8), np.uint8)
        self.total, self.ends = len(self.data) - 8, np.cumsum(self.sizes[self.long])
        # The hash of a string sums over its positions, each with its own power, so sums from the start will do.
        self.eights = _mixed(np.ndarray((self.total + 1,), "<u8", self.data, strides=(1,)))
        self.sums = np.zeros(self.total + 2, np.uint64)
        self.sums[1:] = np.cumsum(self.eights * self._powers(int(_ODD)))
        self.back = self._powers(pow(int(_ODD), -1, 1 << 64))

    def _powers(self, base: int) -> np.ndarray:
        powers = np.full(self.total + 1, base, np.uint64)
        powers[0] = 1
        return np.cumprod(powers)

    def hashes(self, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the strings from ``at`` to before ``ends``, eight bytes long at least."""
        return _mixed(_mixed((self.sums[ends - 7] - self.sums[at]) * self.back[at]) + (ends - at).astype(np.uint64))

    def key_at(self, at: np.ndarray) -> np.ndarray:
        return self.place[self.long][np.searchsorted(self.ends, at, side="right")]

    def segments(self) -> tuple[np.ndarray, Distinct]:
        """Where segments begin, and the distinct ones. A segment includes the last of its suffixes' strings."""
        begins = self.eights[:self.total] >> np.uint64(64 - SEGMENT) == 0
        for back in range(1, LENGTH):
            begins[self.ends - back] = False  # no string starts here
        begins[self.ends[:-1]] = True
        begins[:1] = True
        at = np.flatnonzero(begins)
        document_end = self.ends[np.searchsorted(self.ends, at, side="right")]
        ends = np.minimum(np.append(at[1:], self.total) + LENGTH - 1, document_end)
        return at, _distinct(self.hashes(at, ends), self.key_at(at))

    @cached_property
    def known(self) -> tuple[np.ndarray, np.ndarray]:
        """For each position: does a string start there that lies in a repeated segment; does any other?"""
        at, found = self.segments()
        repeated = self.earlier("segment", at, found)
        starts = np.ones(self.total, bool)
        for back in range(1, LENGTH):
            starts[self.ends - back] = False
        repeated = np.repeat(repeated, np.diff(at, append=self.total))
        return starts & repeated, starts & ~repeated

    def earlier(self, kind: str, at: np.ndarray, found: Distinct) -> np.ndarray:
        """Which of the strings at ``at`` a document with a smaller key has, in this block or another."""
        return _answered(self.answers, kind)[found.which] | (self.key_at(at) > found.lowest[found.which])

    def picked(self) -> tuple[np.ndarray, Distinct]:
        """Picked positions in strings still open, and what is there. A few bits of hash do, as this only rules out."""
        at = (np.arange(0, self.total, PERIOD)[:, None] + np.array(COVER)).ravel()
        at = at[at < self.total]
        at = at[at + PICKED <= self.ends[np.searchsorted(self.ends, at, side="right")]]
        before = np.concatenate([[0], np.cumsum(self.known[1])])
        at = at[before[at + 1] > before[np.maximum(at - PERIOD + 1, 0)]]
        return at, _distinct(self.hashes(at, at + PICKED) >> np.uint64(64 - self.bits), self.key_at(at))

    def windows(self) -> tuple[np.ndarray, Distinct]:
        """Suffixes that may still tie with one of another document, and their distinct beginnings."""
        at, found = self.picked()
        recurs = (found.lowest != found.highest) | _answered(self.answers, "picked")
        before = np.zeros(self.total + PERIOD + 1, np.int32)
        before[at[recurs[found.which]] + 1] = 1
        before = np.cumsum(before, dtype=np.int32)
        starts = np.flatnonzero(self.known[1] & (before[PERIOD:PERIOD + self.total] > before[:self.total]))
        return starts, _distinct(self.hashes(starts, starts + LENGTH), self.key_at(starts))

    def without_repeated(self) -> pa.Table:
        """Every text of the block without the bytes that an earlier document holds."""
        again = self.known[0].copy()
        starts, found = self.windows()
        again[starts[self.earlier("window", starts, found)]] = True
        change = np.zeros(self.total + LENGTH, np.int32)
        change[:self.total] += again
        change[LENGTH:] -= again
        gone = np.cumsum(change[:self.total]) > 0
        removed, spans, kept = np.zeros(len(self.sizes), np.int64), np.zeros(len(self.sizes), np.int64), [None] * len(self.sizes)
        for row, a, b in zip(np.flatnonzero(self.long), [0, *self.ends[:-1].tolist()], self.ends.tolist()):
            lost = gone[a:b]
            if lost.any():
                removed[row], spans[row] = lost.sum(), lost[0] + np.count_nonzero(lost[1:] & ~lost[:-1])
                kept[row] = self.data[a:b][~lost].tobytes()
        return pa.table({"key": self.keys, "kept": pc.coalesce(pa.array(kept, pa.binary()), self.texts),
                         "n_bytes": self.sizes, "n_removed": removed, "n_spans": spans})


def _in_blocks(docs: DataFrame, text: str, key: str, block: int, buckets: int) -> DataFrame:
    """(block, key, place, digest, text) of all documents, stored so that a block is read by one task.

    Neighbouring rows of an input task form a block. ``place`` is the key, or the highest number without one.
    """
    def number(batches):
        base, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ends = filled + np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(base + ends // block), *batch.columns], ["block", *batch.schema.names])
            filled = int(ends[-1]) if len(ends) else filled

    rows = docs.select(docs[key].cast("long").alias("key"), F.coalesce(docs[text], F.lit("")).cast("binary").alias("text"))
    numbered = rows.mapInArrow(number, "block long, key long, text binary").select(
        "block", "key", F.coalesce("key", F.lit(int(_LAST))).alias("place"), F.xxhash64("text").alias("digest"), "text")
    spark, name = docs.sparkSession, f"texts_{uuid.uuid4().hex}"
    numbered.write.bucketBy(buckets, "block").option("compression", "zstd").option(
        "path", shared_folder(spark, "text_blocks")).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its entry in the catalog; the files stay for the plan that reads them
    return table


def remove_repeated(docs: DataFrame, text: str = "text", key: str = "doc_id", block: int = BLOCK) -> DataFrame:
    """(key, kept, n_bytes, n_removed, n_spans) of every row of ``docs``.

    ``kept`` is the UTF-8 text without each byte that lies in a string of ``LENGTH`` bytes that also
    starts in a document with a smaller key. What is removed may begin or end inside a character.
    A null text is empty. Rows without a key come after all others. Rows that share a key count as
    one document, and so do all rows without one.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = min(10_000, max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // block + 1))
    bits = min(64, total.bit_length() + 6)
    texts = _in_blocks(docs, text, key, block, buckets)

    def each_block(answers: DataFrame, work: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        def run(rows: pa.Table, own: pa.Table) -> pa.Table:
            return work(Block(rows, own, bits))
        return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)

    answers = spark.createDataFrame([], _ANSWER)
    for kind, strings, width in (("segment", Block.segments, 64), ("picked", Block.picked, bits), ("window", Block.windows, 64)):
        def send(own: Block, strings=strings, width=width, with_keys=kind != "picked") -> pa.Table:
            return _to_buckets(own.id, strings(own)[1], width, buckets, with_keys)
        sent = each_block(answers, send, _SENT)
        answers = answers.unionByName(stored(sent.groupBy("bucket").applyInArrow(_compare(kind), _ANSWER), f"{kind}_strings"))
    return each_block(answers, Block.without_repeated, "key long, kept binary, n_bytes long, n_removed long, n_spans long")
