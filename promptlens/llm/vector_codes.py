"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted by Lloyd's rounds over all vectors, with two trees. One tree lies over the parts
of the vectors in a block and is built once, the other over a codebook's entries. Both are walked down
together. Bounds on the distance between two nodes rule out most entries for a whole node of parts. If one
entry is left, the node is assigned at once through its stored sum. What stays uncertain down to the leaves
is decided by exact integer distances.

Components are integers, ``floor(1024 * x)``, so that sums and distances are exact and a rerun gives the
same codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlens.llm.tables import stored

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
LEAF = 16  # parts in a leaf, at most
# Squared distances between components below this fit into 64 bits, at up to 1,024 components a part.
LARGEST = 1 << 25


def _order(points: np.ndarray, leaf: int) -> np.ndarray:
    """An order of the points in which each node of a tree is a range: halves, parted along the widest component."""
    order = np.arange(len(points))

    def part(low: int, high: int) -> None:
        if high - low > leaf:
            own = points[order[low:high]]
            middle = (high - low) // 2
            widest = np.argmax(own.max(axis=0) - own.min(axis=0))
            order[low:high] = order[low:high][np.argpartition(own[:, widest], middle)]
            part(low, low + middle)
            part(low + middle, high)

    if points.shape[1]:
        part(0, len(points))
    return order


class Tree:
    """A tree over points that lie in the order of ``_order``: boxes and sums of its nodes, and their children."""

    def __init__(self, points: np.ndarray, leaf: int) -> None:
        self.points = points
        self.sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0)])
        low, high, left = [0], [len(points)], []
        at = 0
        while at < len(low):
            if high[at] - low[at] > leaf and points.shape[1]:
                middle = low[at] + (high[at] - low[at]) // 2
                left.append(len(low))
                low += [low[at], middle]
                high += [middle, high[at]]
            else:
                left.append(0)
            at += 1
        self.low, self.high, self.left = np.array(low), np.array(high), np.array(left)
        self.least, self.most = (np.array([f(points[a:b], axis=0) for a, b in zip(low, high)]) for f in (np.min, np.max))


def _nearest(parts: Tree, entries: Tree, number: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(low, high, entries) for ranges of the parts: one entry for all of them, or the nearest of each.

    ``number`` has the codebook's number of each entry in the tree's order. Of equally near ones the lowest wins.
    """
    a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)  # pairs of nodes, those of one node of parts side by side
    while len(a):
        gap = np.maximum(np.maximum(entries.least[b] - parts.most[a], parts.least[a] - entries.most[b]), 0)
        reach = np.maximum(np.abs(parts.most[a] - entries.least[b]), np.abs(entries.most[b] - parts.least[a]))
        nearest, farthest = (gap * gap).sum(axis=1), (reach * reach).sum(axis=1)
        first = np.flatnonzero(np.diff(a, prepend=-1))
        size = np.diff(first, append=len(a))
        keep = nearest <= np.repeat(np.minimum.reduceat(farthest, first), size)
        a, b = a[keep], b[keep]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        size = np.diff(first, append=len(a))
        single = entries.left[b] == 0
        settled = (size == 1) & single[first]
        for node, entry in zip(a[first[settled]].tolist(), number[entries.low[b[first[settled]]]].tolist()):
            yield int(parts.low[node]), int(parts.high[node]), np.array([entry])
        leaves = ~settled & (parts.left[a[first]] == 0) & np.logical_and.reduceat(single, first)
        for start, count in zip(first[leaves].tolist(), size[leaves].tolist()):
            low, high = int(parts.low[a[start]]), int(parts.high[a[start]])
            at = entries.low[b[start:start + count]]
            at = at[np.argsort(number[at])]
            own, others = parts.points[low:high], entries.points[at]
            distance = (others * others).sum(axis=1) - 2 * (own @ others.T)
            yield low, high, number[at][distance.argmin(axis=1)]
        rest = np.repeat(~settled & ~leaves, size)
        a, b = a[rest], b[rest]
        # Both nodes give way to their children, where they have any.
        for tree, mine in ((entries, "b"), (parts, "a")):
            node = a if mine == "a" else b
            left = tree.left[node]
            twice = np.repeat(np.arange(len(node)), np.where(left > 0, 2, 1))
            second = np.diff(twice, prepend=-1) == 0
            child = np.where(left[twice] > 0, left[twice] + second, node[twice])
            a, b = (child, b[twice]) if mine == "a" else (a[twice], child)
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]


def _trees(codebooks: np.ndarray) -> list[tuple[Tree, np.ndarray]]:
    orders = [_order(book, 1) for book in codebooks]
    return [(Tree(book[order], 1), order) for book, order in zip(codebooks, orders)]


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """(kept, n, orders, points): one row for each batch of vectors, its parts in the order of their trees."""
    for batch in batches:
        if batch.num_rows:
            values = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, parts, -1).transpose(1, 0, 2)
            orders = np.array([_order(own, LEAF) for own in values])
            points = np.array([own[order] for own, order in zip(values, orders)])
            kept = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [kept, pa.array([batch.num_rows], pa.int32()), pa.array([orders.astype("<i4").tobytes()]),
                 pa.array([points.astype("<i4").tobytes()])], ["kept", "n", "orders", "points"])


def _read(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    n, orders, points = (batch.column(c) for c in ("n", "orders", "points"))
    for row in range(batch.num_rows):
        size = n[row].as_py()
        yield (row, np.frombuffer(orders[row].as_py(), "<i4").reshape(parts, size),
               np.frombuffer(points[row].as_py(), "<i4").reshape(parts, size, -1).astype(np.int64))


def _sums(blocks: DataFrame, codebooks: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
    """For each part and entry, the summed components of the parts nearest to it, and last their number."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, found = _trees(codebooks), np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, _, points in _read(batch, parts):
                for part, (book, number) in enumerate(books):
                    tree = Tree(points[part], LEAF)
                    for low, high, nearest in _nearest(tree, book, number):
                        if len(nearest) == 1:
                            found[part, nearest[0], :-1] += tree.sums[high] - tree.sums[low]
                            found[part, nearest[0], -1] += high - low
                        else:
                            np.add.at(found[part, :, :-1], nearest, points[part, low:high])
                            found[part, :, -1] += np.bincount(nearest, minlength=entries)
        part, entry, place = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(place), pa.array(found[part, entry, place])],
                                         ["part", "entry", "place", "total"])

    rows = blocks.select("n", "orders", "points").mapInArrow(add, "part long, entry long, place long, total long")
    sums = np.zeros((parts, entries, width + 1), np.int64)  # one number for each component of the codebooks
    for part, entry, place, total in rows.groupBy("part", "entry", "place").agg(F.sum("total")).collect():
        sums[part, entry, place] = total
    return sums


def compress(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``codes`` (an entry for each part) and ``error`` (squared distance), and the codebooks.

    The codebooks start as the vectors with the smallest keys; with fewer vectors than ``entries``, they are
    smaller. An entry that no part is nearest to stays as it is. Vectors that are null or hold a null, NaN or
    infinite component are left out. All others must have the same length, a multiple of ``parts``, and
    components below 32,768 in size. Columns of ``vectors`` named ``codes`` or ``error`` are replaced.
    """
    others = [c for c in vectors.columns if c.lower() not in ("codes", "error")]
    finite = F.forall(vectors[vector], lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vectors[vector], lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("whole", lambda x: F.abs(x) < LARGEST) & (F.size("whole") % parts == 0)
    rows = vectors.filter(vectors[vector].isNotNull() & finite).select(
        F.struct(*[vectors[c] for c in others]).alias("kept"), whole.alias("whole")).select(
        "kept", F.when(fits, F.col("whole")).otherwise(F.raise_error(F.lit(
            f"vectors need a multiple of {parts} components, each below {LARGEST // SCALE:,} in size"))).alias("whole"))
    first = rows.orderBy(F.col("kept")[key].asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    schema = rows.select("kept").schema
    if not first:
        empty = rows.select("kept.*", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array([r["whole"] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    kept_type = schema["kept"].dataType.simpleString()
    blocks = stored(rows.mapInArrow(lambda batches: _blocks(batches, parts),
                                    f"kept array<{kept_type}>, n int, orders binary, points binary"), "vector_trees")
    for _ in range(rounds):
        sums = _sums(blocks, codebooks)
        used = sums[:, :, -1:] > 0
        codebooks = np.where(used, sums[:, :, :-1] // np.maximum(sums[:, :, -1:], 1), codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = _trees(codebooks)
        for batch in batches:
            for row, orders, points in _read(batch, parts):
                codes, error = np.zeros((points.shape[1], parts), np.int32), np.zeros(points.shape[1], np.int64)
                for part, (book, number) in enumerate(books):
                    nearest = np.zeros(points.shape[1], np.int64)
                    for low, high, found in _nearest(Tree(points[part], LEAF), book, number):
                        nearest[low:high] = found
                    codes[orders[part], part] = nearest
                    error[orders[part]] += ((points[part] - codebooks[part][nearest]) ** 2).sum(axis=1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, parts), pa.int32()), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("kept")[row].values, lists, pa.array(error)], ["kept", "codes", "error"])

    done = blocks.mapInArrow(assign, f"kept {kept_type}, codes array<int>, error long")
    return done.select("kept.*", "codes", "error"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
