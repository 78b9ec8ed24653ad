"""Shards of equal size by k-d tree partitioning over document metadata.

The table is split in two at the weighted median of its widest metadata dimension, then each part
again, until there are as many parts as shards. Documents alike in metadata end up together, and
shards have nearly the same number of bytes. A median is found by three counts of bytes, each over
16 more bits of the position; only one row per part comes to the driver.

Everything here is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptlens.llm.tables import stored
from promptlens.operators.stats import running_total

_SCALE = 1 << 24


def _placed(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with a number in place of ``column``, in the order of its values, null first.

    Strings get their rank among all distinct values.
    """
    if rows.schema[column].dataType.simpleString() != "string":
        return rows.withColumn(column, F.coalesce(F.col(column).cast("double"), F.lit(-1.0)))
    values = running_total(rows.select(F.col(column).alias("value"), F.lit(1).alias("one")).distinct(), [F.asc("value")], "one")
    ranks = values.select("value", F.col("position").cast("double").alias("rank"))
    return rows.join(ranks, F.col(column).eqNullSafe(F.col("value"))).withColumn(column, F.col("rank")).drop("value", "rank")


def _cut(nodes: DataFrame, shares: dict[int, float]) -> dict[int, int]:
    """For each node, the position up to which its first part reaches: ``shares`` of its bytes.

    ``nodes`` has node, at (48 bits) and size.
    """
    prefix, before = dict.fromkeys(shares, 0), dict.fromkeys(shares, 0.0)
    totals = {r["node"]: r["size"] for r in nodes.groupBy("node").agg(F.sum("size").alias("size")).collect()}
    for shift in (32, 16, 0):
        known = F.lit(None).cast("long")
        for node, value in prefix.items():
            known = F.when(F.col("node") == node, F.lit(value)).otherwise(known)
        high = F.shiftright("at", shift)
        counted = (nodes.filter(F.shiftright(high, 16) == known).groupBy("node", high.alias("at"))
                   .agg(F.sum("size").alias("size")))  # 65,536 rows a node at most
        wanted = F.lit(None).cast("double")
        for node, share in shares.items():
            wanted = F.when(F.col("node") == node, F.lit(share * totals.get(node, 0) - before[node])).otherwise(wanted)
        upto = F.sum("size").over(Window.partitionBy("node").orderBy("at"))
        # The last round stops where the first part is nearest to its share.
        reached = upto >= wanted if shift else upto - F.col("size") / 2 >= wanted
        first = (counted.withColumn("upto", upto).withColumn("reached", reached).groupBy("node").agg(
            F.min(F.when(F.col("reached"), F.struct("at", (F.col("upto") - F.col("size")).alias("before")))).alias("cut"),
            F.max(F.struct("at", (F.col("upto") - F.col("size")).alias("before"))).alias("last")))
        for r in first.collect():
            found = r["cut"] or r["last"]
            prefix[r["node"]] = found["at"] if shift or r["cut"] is None else found["at"] - 1
            before[r["node"]] += found["before"]
    return prefix


def shard(docs: DataFrame, shards: int = 8, dimensions: tuple[str, ...] = ("lang", "source", "n_chars"), text: str = "text",
          key: str = "doc_id") -> DataFrame:
    """(key, size, text_crc32, shard, slot) for every row; ``shard`` counts from 0.

    ``size`` is the text's UTF-8 bytes plus 1; null texts count as empty. ``slot`` numbers the rows of
    a shard from 0 without gaps. Rows equal in every dimension may be parted, at a hash of key and
    text, so one frequent value does not unbalance the shards. Repeated rows stay.
    """
    value = F.coalesce(docs[text], F.lit(""))
    places = [docs[d].alias(f"place_{i}") for i, d in enumerate(dimensions)]
    rows = stored(docs.select(docs[key].alias("key"), (F.octet_length(value) + 1).cast("long").alias("size"),
                              F.crc32(value).alias("text_crc32"), *places), "sizes")
    for place in [c for c in rows.columns if c.startswith("place_")]:
        rows = _placed(rows, place)
    # Rows that repeat key and text are told apart by a number, so the same table always gives the same shards.
    same = Window.partitionBy("key", "text_crc32").orderBy("size", *[f"place_{i}" for i in range(len(dimensions))])
    rows = stored(rows.withColumn("row", F.xxhash64("key", "text_crc32", F.row_number().over(same))), "sizes")
    spans = [f(f"place_{i}").alias(f"{n}_{i}") for i in range(len(dimensions)) for n, f in (("low", F.min), ("high", F.max))]
    whole = rows.agg(*spans).first()
    tie = F.pmod("row", F.lit(_SCALE))
    scaled = {}
    for i in range(len(dimensions)):
        low, high = whole[f"low_{i}"] or 0.0, whole[f"high_{i}"] or 0.0
        share = (F.col(f"place_{i}") - low) / (high - low) if high > low else F.lit(0.0)
        scaled[i] = F.floor(share * (_SCALE - 1)).cast("long") * _SCALE + tie
    nodes, column = {0: shards}, F.lit(0)  # node: how many shards it will become
    while any(n > 1 for n in nodes.values()):
        placed = rows.withColumn("node", column)
        ranges = {r["node"]: r for r in placed.groupBy("node").agg(*spans).collect()}
        at, shares = F.lit(None).cast("long"), {}
        for node, count in nodes.items():
            if count > 1:
                shares[node] = (count // 2) / count
                own = ranges.get(node)
                width = [(own[f"high_{i}"] - own[f"low_{i}"]) / ((whole[f"high_{i}"] - whole[f"low_{i}"]) or 1.0) if own else 0.0
                         for i in range(len(dimensions))]
                at = F.when(column == node, scaled[width.index(max(width))]).otherwise(at)
        cuts = _cut(placed.select("node", at.alias("at"), "size").filter("at is not null"), shares)
        split, after = column * 2, {}
        for node, count in nodes.items():
            if count > 1:
                split = F.when((column == node) & (at > cuts[node]), F.lit(2 * node + 1)).otherwise(split)
                after |= {2 * node: count // 2, 2 * node + 1: count - count // 2}
            else:
                after[2 * node] = count
        nodes = after
        rows = stored(rows.select(*[c for c in rows.columns if c != "node"], split.cast("int").alias("node")), "sizes")
        column = F.col("node")
    number = {node: i for i, node in enumerate(sorted(nodes))}
    numbers = F.create_map(*[F.lit(x) for pair in number.items() for x in pair])
    numbered = rows.withColumn("shard", numbers[column.cast("int")])
    # Slots: rows are counted by chunk first, so no task orders a whole shard.
    chunks = max(1, rows.count() // (100_000 * shards))
    dealt = numbered.withColumn("chunk", F.pmod(F.xxhash64("row"), F.lit(chunks)))
    counts = dealt.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    first = counts.select("shard", "chunk", (F.sum("n").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n")).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("row", "key")) - 1
    return dealt.withColumn("place", place).join(F.broadcast(first) if chunks < 1000 else first, ["shard", "chunk"]).select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"))
