"""Packing documents into training sequences with a grouping genetic algorithm.

A sequence holds at most ``capacity`` tokens; the fewer sequences, the less padding. Documents of
one length are interchangeable, so a solution is a list of bins, each a list of lengths, and only
lengths take part in the search:

* pieces are dealt to islands of bounded size, and each island starts from several best-fit packings;
* crossover injects well-filled bins of one solution into another, removes the duplicates from its
  own bins, and places the displaced lengths where they fit best;
* after each round, an island's best bins migrate to the next island, where they are injected like
  those of a parent, as far as that island has pieces of such lengths; the island's own packing
  stays in its population, so no round makes it worse;
* pieces left in poorly filled bins of all islands meet again in fewer islands, until one is left.

An island that needs no more bins than its tokens fill at the least is done at once.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlens.llm import tokens
from promptlens.llm.tables import small_batches, stored

Bins = list[list[int]]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """(row, key, piece, start, length, ids_crc32): each document's tokens, cut only where over ``capacity``.

    ``row`` is a number of its own for every piece. Null texts count as empty: one token, the end id.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ending, width = end_id.to_bytes(4, "little"), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokens.loaded(definition.value)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            found = []
            for key_, ids in zip(batch.column(0).to_pylist(), coder.encode(batch.column(1).to_pylist())):
                ids += ending
                for piece, at in enumerate(range(0, len(ids), width)):
                    own = ids[at:at + width]
                    found.append((row, key_, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                    row += 1
            columns = zip(*found) if found else [()] * 6
            kinds = (pa.int64(), batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["row", "key", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return small_batches(docs).select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        run, f"row long, key {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("key", key)


def best_fit(bins: Bins, lengths: list[int], capacity: int) -> Bins:
    """Put each length into the fullest bin that has room, in place; open a bin where none has."""
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r: some bin has r tokens of room
    for i, own in enumerate(bins):
        room = capacity - sum(own)
        by_room[room].append(i)
        rooms |= 1 << room
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            i = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[i].append(length)
        else:
            room, i = capacity, len(bins)
            bins.append([length])
        by_room[room - length].append(i)
        rooms |= 1 << (room - length)
    return bins


def inject(bins: Bins, guests: Bins, lengths: Counter, capacity: int) -> Bins:
    """Crossover: ``guests`` enter whole, as far as there are such lengths; the rest makes way."""
    used: Counter = Counter()
    entered: Bins = []
    for guest in guests:
        need = Counter(guest)
        if all(used[n] + k <= lengths[n] for n, k in need.items()):
            used += need
            entered.append(list(guest))
    kept, displaced = [], []
    for own in bins:
        if any(used[n] for n in own):
            for n in own:
                if used[n]:
                    used[n] -= 1
                else:
                    displaced.append(n)
        else:
            kept.append(own)
    return best_fit(entered + [list(b) for b in kept], sorted(displaced, reverse=True), capacity)


def fitness(bins: Bins, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among equals, unevenly filled ones, as their gaps are of more use."""
    return -len(bins), sum((sum(b) / capacity) ** 2 for b in bins)


def evolve(lengths: list[int], migrants: Bins, capacity: int, seed: int, population: int = 4,
           generations: int = 20, earlier: Bins | None = None) -> Bins:
    """The best packing of ``lengths`` found, ``earlier`` included; deterministic for a seed."""
    chance, pool = random.Random(seed), Counter(lengths)
    least = -(-sum(lengths) // capacity)
    falling = sorted(lengths, reverse=True)
    best = best_fit([], falling, capacity)
    if migrants and len(best) > least:
        best = max(best, inject(best, migrants, pool, capacity), key=lambda b: fitness(b, capacity))
    people = [best, earlier] if earlier else [best]
    best = max(people, key=lambda b: fitness(b, capacity))
    if len(best) == least:
        return best
    for _ in range(population - len(people)):
        mixed = sorted(falling, key=lambda n: -n * chance.uniform(0.8, 1.2))
        people.append(best_fit([], mixed, capacity))
    for _ in range(generations):
        mother, father = chance.sample(people, 2)
        full = sorted(father, key=lambda b: -sum(b))[:max(1, len(father) // 2)]
        child = inject(mother, chance.sample(full, max(1, len(full) // 2)), pool, capacity)
        people.append(child)
        people.remove(min(people, key=lambda b: fitness(b, capacity)))
        if len(child) == least:
            break
    return max(people, key=lambda b: fitness(b, capacity))


def pack(pieces: DataFrame, capacity: int = 4096, island_rows: int = 20_000, rounds: int = 2,
         elites: int = 200) -> DataFrame:
    """(row, sequence_id, offset) for pieces with the columns ``row`` (unique) and ``length``.

    Offsets are gapless from 0 within a sequence. Lengths lie between 1 and ``capacity``. An empty
    table gives an empty result.
    """
    left, done, level, before = pieces.select("row", "length"), [], 0, None
    while True:
        islands = max(1, -(-left.count() // island_rows))
        packed = stored(_pack_islands(left, islands, level, capacity, rounds if islands > 1 else 1, elites), "packed")
        if before is not None and packed.select("sequence_id").distinct().count() >= before:
            done.append(poor)  # packing these pieces once more has saved no sequence
            break
        if islands == 1:
            done.append(packed)
            break
        # Poorly filled bins of many islands together fill few: their pieces are packed once more.
        done.append(packed.filter(F.col("filled") >= 0.995 * capacity))
        poor = packed.filter(F.col("filled") < 0.995 * capacity)
        left, level, before = poor.select("row", "length"), level + 1, poor.select("sequence_id").distinct().count()
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select("row", "sequence_id", "offset")


def _solver(capacity: int, round_: int):
    """A function that packs one island, given its earlier packing and the bins that migrated to it."""

    def solve(key: tuple, own: pd.DataFrame, guests: pd.DataFrame | None = None) -> pd.DataFrame:
        earlier, migrants = ([], []) if guests is None else (
            [list(map(int, b)) for bins in guests["bins"][guests["migrated"] == moved] for b in bins] for moved in (False, True))
        bins = evolve(own["length"].astype(int).tolist(), migrants, capacity, 1000 * round_ + int(key[0]), earlier=earlier)
        return pd.DataFrame({"island": [int(key[0])], "bins": [bins]})

    return solve


def _pack_islands(pieces: DataFrame, islands: int, level: int, capacity: int, rounds: int, elites: int) -> DataFrame:
    dealt = stored(pieces.withColumn("island", F.pmod(F.xxhash64("row", F.lit(level)), F.lit(islands)).cast("int")), "islands")
    kind = "island int, bins array<array<int>>"
    solver = _solver(capacity, 0)
    solved = stored(dealt.groupBy("island").applyInPandas(lambda key, own: solver(key, own), kind), "packings")
    for round_ in range(1, rounds):
        # The best bins of each island move on to the next.
        fullest = F.slice(F.sort_array(F.transform("bins", lambda b: F.struct(
            F.aggregate(b, F.lit(0), lambda x, y: x + y).alias("filled"), b.alias("bin"))), asc=False), 1, elites)
        guests = solved.select(F.pmod(F.col("island") + 1, F.lit(islands)).cast("int").alias("island"),
                               F.transform(fullest, lambda b: b["bin"]).alias("bins"), F.lit(True).alias("migrated"))
        guests = guests.unionByName(solved.withColumn("migrated", F.lit(False)))
        solved = stored(dealt.groupBy("island").cogroup(guests.groupBy("island")).applyInPandas(
            _solver(capacity, round_), kind), "packings")

    def assign(key: tuple, own: pd.DataFrame, solution: pd.DataFrame) -> pd.DataFrame:
        """Give the places of each length to the island's pieces of that length."""
        bins = [list(map(int, b)) for b in solution["bins"].iloc[0]]
        length = np.concatenate([np.array(b) for b in bins])
        offset = np.concatenate([np.cumsum(b) - b for b in map(np.array, bins)])
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        filled = np.repeat([sum(b) for b in bins], [len(b) for b in bins])
        order = np.argsort(length, kind="stable")
        own = own.sort_values(["length", "row"])
        sequence = (level << 56) | (int(key[0]) << 24) | number[order]
        return pd.DataFrame({"row": own["row"].to_numpy(), "length": own["length"].to_numpy(), "sequence_id": sequence,
                             "offset": offset[order], "filled": filled[order]})

    return dealt.groupBy("island").cogroup(solved.groupBy("island")).applyInPandas(
        assign, "row long, length long, sequence_id long, offset long, filled long")
