"""Token files: ids in document order, Huffman-coded in blocks that can be read on their own.

Ids of a corpus are far from equally frequent, so a code word of varying length takes a third less
than two bytes per id. The code is canonical (the length of each id's code word says it all), built
from counts over the whole corpus, and no code word is longer than ``LONGEST`` bits, so that one
table look-up decodes an id. Every ``STRIDE`` ids of a document, the block records its bit offset.
A reader starts at all of these checkpoints at once.

A token folder holds two Parquet datasets:

* ``codes``: id, bits (length of its code word);
* ``blocks``: file (files ascend with the key), start (ids in the file before this block), keys and
  counts of the block's documents, checkpoints (unsigned 64-bit bit offsets) and data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.llm import tokens
from promptlens.llm.tables import small_batches, stored

LONGEST = 20
STRIDE = 128
BLOCK_BYTES = 1 << 18


def code_lengths(counts: dict[int, int], longest: int = LONGEST) -> dict[int, int]:
    """Optimal code lengths of at most ``longest`` bits, by package-merge."""
    if len(counts) > 1 << longest:
        raise ValueError(f"{len(counts)} ids need code words of more than {longest} bits")
    if len(counts) == 1:
        return dict.fromkeys(counts, 1)
    ids = sorted(counts, key=lambda i: (counts[i], i))
    weights = np.array([counts[i] for i in ids], np.float64)
    levels, merged = [], weights
    for _ in range(longest - 1):
        even = len(merged) // 2 * 2
        pairs = merged[0:even:2] + merged[1:even:2]
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(ids))  # where single ids stand among the packages
        merged = both[order]
    lengths = np.zeros(len(ids), np.int64)
    take = 2 * len(ids) - 2
    for single in reversed(levels):
        n = int(single[:take].sum())
        lengths[:n] += 1
        take = 2 * (take - n)
    lengths[:take] += 1
    return dict(zip(ids, lengths.tolist()))


class Code:
    """The canonical code of given lengths: shorter code words first, ties by id."""

    def __init__(self, lengths: dict[int, int]):
        ids = sorted(lengths, key=lambda i: (lengths[i], i))
        size = np.array([lengths[i] for i in ids], np.int64)
        span = np.left_shift(1, LONGEST - size)  # table entries that begin with the code word
        first = np.concatenate([[0], np.cumsum(span)[:-1]])
        top = max(ids, default=0) + 1
        self.bits, self.words = np.zeros(top, np.uint64), np.zeros(top, np.uint64)
        self.bits[ids], self.words[ids] = size, first >> (LONGEST - size)
        self.table = np.repeat(np.array(ids, np.uint32), span)
        self.sizes = np.repeat(size.astype(np.uint8), span)

    def encode(self, documents: list[bytes]) -> list[tuple[bytes, bytes]]:
        """For each document's ids, the data (whole bytes) and the bit offset of every ``STRIDE``-th id."""
        counts = np.array([len(d) // 4 for d in documents], np.int64)
        ids = np.frombuffer(b"".join(documents), "<u4")
        bits = self.bits[ids]
        before = np.concatenate([[0], np.cumsum(bits, dtype=np.uint64)]).astype(np.int64)
        ends = np.cumsum(counts)
        starts = ends - counts
        size = -(-(before[ends] - before[starts]) // 32)  # each document begins at a 32-bit word
        at = np.concatenate([[0], np.cumsum(size)])
        place = before[:-1] + np.repeat(at[:-1] * 32 - before[starts], counts)
        word = place >> 5
        value = self.words[ids] << (np.uint64(64) - bits - (place & 31).astype(np.uint64))
        data = np.zeros(at[-1] + 1, np.uint32)
        if len(ids):
            new = np.flatnonzero(np.diff(word, prepend=-1))
            data[word[new]] |= np.bitwise_or.reduceat(value >> np.uint64(32), new).astype(np.uint32)
            data[word[new] + 1] |= np.bitwise_or.reduceat(value & np.uint64(0xFFFFFFFF), new).astype(np.uint32)
        raw = data.astype(">u4").tobytes()
        out = []
        for k in range(len(documents)):
            marks = place[starts[k]:ends[k]:STRIDE] - at[k] * 32
            out.append((raw[at[k] * 4:at[k + 1] * 4], marks.astype("<u8").tobytes()))
        return out

    def decode(self, data: bytes, checkpoints: bytes, counts: np.ndarray) -> np.ndarray:
        """Ids of a block's documents in a row, read from all checkpoints side by side."""
        place = np.frombuffer(checkpoints, "<u8").astype(np.int64)
        runs = -(-counts // STRIDE)
        left = np.full(len(place), STRIDE)
        last = np.cumsum(runs)[counts > 0] - 1
        left[last] = (counts - (runs - 1) * STRIDE)[counts > 0]
        out = np.empty(int(counts.sum()), np.uint32)
        at = np.cumsum(left) - left
        raw = np.frombuffer(data + bytes(4), np.uint8).astype(np.uint32)
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        order = np.argsort(-left, kind="stable")
        place, at, left = place[order], at[order], left[order]
        active = np.searchsorted(-left, -np.arange(STRIDE), side="left")  # runs longer than each step
        for step in range(STRIDE):
            n = active[step]
            if not n:
                break
            now = place[:n]
            key = (window[now >> 3] << (now & 7).astype(np.uint32)) >> np.uint32(32 - LONGEST)
            out[at[:n] + step] = self.table[key]
            now += self.sizes[key]
        return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4")
        own = np.bincount(ids, minlength=len(total))
        own[:len(total)] += total
        total = own
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids])], ["id", "n"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None, text: str = "text",
                      key: str = "doc_id") -> None:
    """Tokenize every text, append ``end_id`` and write a token folder, documents ascending by key.

    ``tokenizer`` is the definition (JSON text) of the tokenizers library. Null texts count as empty;
    null keys come first; repeated keys stay, in any order. An empty table gives an empty folder.
    """
    spark = docs.sparkSession
    ending = b"" if end_id is None else end_id.to_bytes(4, "little")
    definition = spark.sparkContext.broadcast(tokenizer)  # a vocabulary file of a few MB at most

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokens.loaded(definition.value)
        for batch in batches:
            ids = [i + ending for i in coder.encode(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["key", "ids"])

    plain = small_batches(docs).select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    encoded = stored(plain.mapInArrow(encode, "key long, ids binary"), "token_ids")
    counts = encoded.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    lengths = code_lengths({r["id"]: r["n"] for r in counts.collect()})  # as many rows as the vocabulary has ids
    spark.createDataFrame(sorted(lengths.items()), "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast(lengths)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(shared.value)
        for batch in batches:
            documents = batch.column(1).to_pylist()
            data, marks = zip(*code.encode(documents)) if documents else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(d) // 4 for d in documents], pa.int64()), pa.array(data, pa.binary()),
                 pa.array(marks, pa.binary())], ["key", "n", "data", "marks"])

    ordered = (encoded.mapInArrow(compress, "key long, n long, data binary, marks binary")
               .repartitionByRange("key").sortWithinPartitions("key"))
    ordered.mapInArrow(_blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


BLOCKS = "file int, start long, keys array<long>, counts array<long>, checkpoints binary, data binary"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join consecutive documents to blocks of about ``BLOCK_BYTES``."""
    file, start = TaskContext.get().partitionId(), 0
    keys, counts, marks, data, size = [], [], [], [], 0

    def block() -> pa.RecordBatch:
        arrays = [pa.array([file], pa.int32()), pa.array([start], pa.int64()), pa.array([keys], pa.list_(pa.int64())),
                  pa.array([counts], pa.list_(pa.int64())), pa.array([b"".join(marks)], pa.binary()),
                  pa.array([b"".join(data)], pa.binary())]
        return pa.RecordBatch.from_arrays(arrays, ["file", "start", "keys", "counts", "checkpoints", "data"])

    for batch in batches:
        for key, n, own, offsets in zip(*(batch.column(i).to_pylist() for i in range(4))):
            keys.append(key)
            counts.append(n)
            marks.append((np.frombuffer(offsets, "<u8") + np.uint64(8 * size)).astype("<u8").tobytes())
            data.append(own)
            size += len(own)
            if size >= BLOCK_BYTES:
                yield block()
                start += sum(counts)
                keys, counts, marks, data, size = [], [], [], [], 0
    if keys:
        yield block()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, ids) of every document in a token folder.

    ``start`` is the number of ids before it; ``ids`` are little-endian unsigned 32-bit integers.
    """
    lengths = {r["id"]: r["bits"] for r in spark.read.schema("id int, bits int").parquet(f"{path}/codes").collect()}
    shared = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    totals = (blocks.groupBy("file").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
              .orderBy("file").collect())  # one row per file
    file_starts, total = {}, 0
    for row in totals:
        file_starts[row["file"]] = total
        total += row["n"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(shared.value)
        for batch in batches:
            for row in range(batch.num_rows):
                file, start, keys, counts, marks, data = (batch.column(i)[row].as_py() for i in range(6))
                counts = np.array(counts, np.int64)
                ids = code.decode(data, marks, counts).astype("<u4").tobytes()
                ends = np.cumsum(counts)
                own = [ids[4 * a:4 * b] for a, b in zip((ends - counts).tolist(), ends.tolist())]
                starts = ends - counts + start + file_starts[file]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts), pa.array(own, pa.binary())],
                                                 ["key", "start", "ids"])

    return small_batches(blocks, 16).select("file", "start", "keys", "counts", "checkpoints", "data").mapInArrow(
        decode, "key long, start long, ids binary")
