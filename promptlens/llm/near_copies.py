"""Near copies by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit set where most shingle hashes of a text have it set, so texts with few
differences differ in few bits. To find all pairs within two bits without comparing everything,
each fingerprint is cut into segments, and for each segment the small Hamming ball around it (the
segment itself and every one-bit change) is looked up together with the other segments. Two
fingerprints within two bits of each other meet under such a key; the complete distance is then
verified. A key meets 65 fingerprints at most, however many near copies a text has, and each is
linked to the smallest of them only, so links never grow with the square of a group.

Linked fingerprints form components, found by contracting links towards the smallest member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptlens.llm.tables import small_batches, stored, unused_name

_LANES = np.uint64(0x0101010101010101)
_hash = xxhash.xxh64_intdigest


def simhash(text: str | None, width: int = 3, seed: int = 42) -> int:
    """The fingerprint of a text's ``width``-word shingles, repeats included; 0 without words.

    Only the letters A to Z are lower-cased. Fewer than ``width`` words make one shingle.
    """
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        return _hash(joined, seed)
    ends, at = [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *[e + 1 for e in ends]]
    hashes = np.array([_hash(joined[a:b], seed) for a, b in zip(starts, ends[width - 1:])], np.uint64)
    # Bits 0, 8, 16 ... of a hash are counted in the eight bytes of one number, 255 hashes at a time.
    counts = np.zeros(64, np.int64)
    blocks = np.arange(0, len(hashes), 255)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, blocks)
        counts[bit::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", keep: list[str] | None = None, width: int = 3) -> DataFrame:
    """The columns ``keep`` and ``fingerprint`` (64 bits as a signed long) of every row."""
    keep = keep if keep is not None else ["doc_id"]
    schema = docs.select(*[docs[c].alias(f"kept_{i}") for i, c in enumerate(keep)]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t, width) for t in batch.column(0).to_pylist()], np.uint64).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(prints)], [*batch.schema.names[1:], "fingerprint"])

    chosen = small_batches(docs).select(docs[text].alias("text"), *[docs[c].alias(f"kept_{i}") for i, c in enumerate(keep)])
    found = chosen.mapInArrow(run, schema.add("fingerprint", "long"))
    return found.select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], "fingerprint")


def links(prints: DataFrame, segments: int = 4) -> DataFrame:
    """(a, b), a < b: links that connect all distinct fingerprints within two bits of each other."""
    bits = 64 // segments
    distinct = prints.select("fingerprint").distinct()
    balls = [F.transform(F.sequence(F.lit(s * bits), F.lit((s + 1) * bits - 1)),
                         lambda i: F.col("fingerprint").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
             for s in range(segments)]
    keys = F.explode(F.concat(F.array("fingerprint"), *balls))
    table = distinct.select("fingerprint", keys.alias("key"))
    smallest = F.min("fingerprint").over(Window.partitionBy("key"))
    matches = table.select(smallest.alias("a"), F.col("fingerprint").alias("b"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return matches.filter((F.col("a") < F.col("b")) & (distance <= 2)).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(b, a): each linked node and the smallest node of its component, for links with a < b.

    Rounds of two steps: every node's larger neighbours, then its smaller ones, are linked to the
    smallest neighbour. Chains shrink by half or more a round; the end is a star per component.
    """
    edges, before = stored(edges, "links"), None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before:
            return edges.select("b", "a")
        before = size
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("root").alias("a"), "b").distinct()
        smallest = larger.groupBy("b").agg(F.min("a").alias("root"))
        smaller = larger.join(smallest, "b").select(F.col("root").alias("a"), F.when(
            F.col("a") == F.col("root"), F.col("b")).otherwise(F.col("a")).alias("b"))
        edges = stored(smaller.distinct(), "links")


def near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) for every row; the component is its smallest key.

    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows stay.
    """
    prints = stored(fingerprints(docs, text, [key], width).withColumnRenamed(key, "key"), "fingerprints")
    roots = components(links(prints)).select(F.col("b").alias("fingerprint"), F.col("a").alias("root"))
    least = prints.groupBy("fingerprint").agg(F.min("key").alias("least"))
    rooted = stored(least.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "roots")
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint").select(
        F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 3) -> DataFrame:
    """``docs`` with one row of each component: that of its smallest key.

    Of repeated rows with that key one stays, too. Null keys count as the largest.
    """
    row = unused_name(docs, "row_number_in_table")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    found = stored(near_copies(numbered, text, row, width).withColumnRenamed(row, "row"), "components")
    keys = numbered.select(F.col(row).alias("row"), F.col(key).alias("key"))
    order = F.struct(F.col("key").isNull(), "key", "row")
    chosen = found.join(keys, "row").groupBy("component_id").agg(F.min(order).alias("one")).select(
        F.col("one.row").alias(row))
    return numbered.join(chosen, row, "left_semi").drop(row)
