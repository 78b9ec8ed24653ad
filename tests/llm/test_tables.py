"""Operators that compare or arrange documents, held against brute force on small made-up tables."""

import collections
import os
import random
import subprocess
import sys

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from promptlens.llm import near_copies, packing, passages, shards, sketches, token_files
from promptlens.llm.tables import shared_folder, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, near copies, shared passages, nulls, empty and long texts; ``row`` is an extra column."""
    chance = random.Random(11)
    words = ["".join(chance.choices("abcdefgh", k=3)) for _ in range(300)]
    text = lambda n: " ".join(chance.choices(words, k=n))
    passage, base = text(60), text(200)
    rows = [text(chance.randint(1, 90)) for _ in range(60)] + [base] * 5 + [base + " " + w for w in words[:20]]
    rows += [f"{text(9)} {passage}\n{text(9)}" for _ in range(10)] + [None, "", " \n", "one", text(9000)]
    chance.shuffle(rows)
    table = [(i * 3, t, "en", f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(rows)]
    return spark.createDataFrame(table, SCHEMA).withColumn("row", F.lit("x")).repartition(3)


def test_near_copies(docs):
    got = {r["doc_id"]: r for r in near_copies.near_copies(docs).collect()}
    root = {i: i for i in got}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sorted(got):
        for b in got:
            if ((got[a]["fingerprint"] ^ got[b]["fingerprint"]) & (2**64 - 1)).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    assert {i: r["component_id"] for i, r in got.items()} == {i: find(i) for i in got}
    kept = near_copies.drop_near_copies(docs.unionByName(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({find(i) for i in got}) and kept.columns == docs.columns


def test_repeated_passages(docs):
    seen, want = set(), {}
    for r in docs.orderBy("doc_id").collect():
        own = (r["text"] or "").split()
        gone = [False] * len(own)
        for i in range(len(own) - 19):
            window = tuple(own[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        want[r["doc_id"]] = [w for w, g in zip(own, gone) if not g], len(own), sum(gone)
    got = passages.remove_repeated(docs.unionByName(docs)).distinct().collect()  # a repeated row is the same document
    assert {r["doc_id"]: ((r["text"] or "").split(), r["n_words"], r["n_removed"]) for r in got} == want
    assert sum(w[2] for w in want.values()) > 500


def test_nothing_repeated(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(50)))), (2, "a b")], "doc_id long, text string")
    assert passages.repeated_spans(docs).count() == 0
    assert sorted(map(tuple, passages.remove_repeated(docs).select("doc_id", "n_words", "n_removed").collect())) == [(1, 50, 0), (2, 2, 0)]


def test_passages_do_not_depend_on_partitions(docs):
    spans = lambda df: {(r["key"], i) for r in df.collect() for i in range(r["start"], r["end"])}
    assert spans(passages.repeated_spans(docs)) == spans(passages.repeated_spans(docs.repartition(7)))
    assert spans(passages.repeated_spans(docs)) == spans(passages.repeated_spans(docs, most_windows=20))


def test_a_passage_in_all_documents_does_not_fill_one_task(spark):
    """Around a shared passage, every document has windows of its own with the passage's minimisers."""
    chance = random.Random(5)
    text = lambda n: " ".join(str(chance.randrange(10**9)) for _ in range(n))
    passage = text(60)  # made up for this test, as are the texts around it
    docs = spark.createDataFrame([(i, f"{text(30)} {passage} {text(30)}") for i in range(400)], "doc_id long, text string")
    windows = collections.defaultdict(set)
    for r in passages.window_runs(docs, most_windows=100).filter("windows is not null").collect():
        windows[r["minimiser"]].update(r["windows"][i:i + 8] for i in range(0, len(r["windows"]), 8))
    assert max(map(len, windows.values())) <= 100
    covered = {(r["key"], i) for r in passages.repeated_spans(docs, most_windows=100).collect() for i in range(r["start"], r["end"])}
    assert covered == {(k, i) for k in range(1, 400) for i in range(30, 90)}


def test_the_list_of_frequent_minimisers_is_bounded(docs):
    hashed = docs.select(F.col("doc_id").alias("key"), F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    assert len(passages._frequent(hashed, 1)) > 5 > len(passages._frequent(hashed, 1, most_frequent=5))


def test_packing(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packing.token_pieces(docs, file.read(), end_id=1, capacity=1000)
    pieces = corpus_pipeline.stored(pieces, "pieces")
    got = pieces.join(packing.pack(pieces, capacity=1000, island_rows=30), "row").collect()
    bins = collections.defaultdict(list)
    for r in got:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in bins.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 1000
    assert len(got) == pieces.count() and len(bins) <= -(-sum(r["length"] for r in got) // 1000) * 1.15 + 1


def test_packing_as_the_first_python_step_of_a_session():
    program = """
import tempfile
from promptlens.llm import packing
from promptlens.session import build_session
spark = build_session(master="local[2]", shuffle_partitions=2, extra={"spark.ui.enabled": "false"})
spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="packing-"))
pieces = spark.range(300).selectExpr("id as row", "id % 90 + 10 as length")
print("sequences", packing.pack(pieces, capacity=100, island_rows=40).select("sequence_id").distinct().count())
"""
    done = subprocess.run([sys.executable, "-c", program], capture_output=True, text=True, timeout=300)
    total = sum(i % 90 + 10 for i in range(300))
    assert done.returncode == 0, done.stderr[-2000:]
    assert total / 100 <= int(done.stdout.split("sequences ")[1]) <= 200


def test_crossover_keeps_every_length():
    chance = random.Random(2)
    lengths = [chance.randint(1, 700) for _ in range(300)]
    first, second = packing.best_fit([], lengths, 1000), packing.best_fit([], lengths[::-1], 1000)
    child = packing.inject(first, second[:40], collections.Counter(lengths), 1000)
    assert sorted(n for b in child for n in b) == sorted(lengths) and max(map(sum, child)) <= 1000


def test_more_rounds_never_need_more_sequences():
    """Triples that fill a sequence exactly are hard to find, so a fresh start often ends up worse."""
    chance = random.Random(4)
    for seed in range(10):
        pairs = [(chance.randint(260, 370), chance.randint(260, 370)) for _ in range(30)]
        triples = [[a, b, 1000 - a - b] for a, b in pairs]
        lengths = [n for t in triples for n in t]
        assert len(packing.evolve(lengths, [], 1000, seed)) > 30
        assert len(packing.evolve(lengths, [], 1000, seed, earlier=triples)) == 30
        guests = pd.DataFrame({"bins": [triples, [[999]]], "migrated": [False, True]})
        packed = packing._solver(1000, 1)((seed,), pd.DataFrame({"length": lengths}), guests)["bins"][0]
        assert len(packed) == 30 and sorted(n for b in packed for n in b) == sorted(lengths)


def test_shards(docs):
    got = shards.shard(docs, shards=5).collect()
    size, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(got) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.shard(docs.limit(0)).count() == 0
    plain = shards.shard(docs.filter("n_chars < 1000"), shards=4).groupBy("shard").agg(F.sum("size").alias("n")).collect()
    assert max(r["n"] for r in plain) - min(r["n"] for r in plain) < 1500


def test_shards_part_long_names_and_ignore_partitions(spark):
    rows = [(i, "x" * (i % 50), "en", f"https://site/{i % 8}") for i in range(800)] + [(5, "x" * 5, "en", "https://site/5"), (None, None, "en", "https://site/0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.lit(0).cast("long"))
    found = [sorted(map(tuple, shards.shard(docs.repartition(n)).select("doc_id", "shard", "slot").collect()), key=str) for n in (2, 7)]
    assert found[0] == found[1]
    sources = collections.defaultdict(set)
    for doc_id, shard, _ in found[0]:
        if doc_id is not None:
            sources[shard].add(doc_id % 8)
    assert max(map(len, sources.values())) <= 3  # a shard holds neighbouring sources, not all eight


def test_token_files(docs, spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = token_files.tokens.Tokenizer.from_str(definition)
    path = shared_folder(spark, "token_test")
    token_files.write_token_files(docs, path, definition, end_id=2)
    got, start = {r["key"]: r for r in token_files.read_token_files(spark, path).collect()}, 0
    for r in docs.orderBy("doc_id").collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        assert (got[r["doc_id"]]["start"], list(memoryview(bytes(got[r["doc_id"]]["ids"])).cast("I"))) == (start, ids)
        start += len(ids)


def test_code_lengths_are_limited_and_complete():
    counts = {i: 2**i for i in range(30)}
    lengths = token_files.code_lengths(counts, longest=8)
    assert max(lengths.values()) <= 8 and sum(2.0**-n for n in lengths.values()) == 1.0
    assert token_files.code_lengths({"a": 1, "b": 1, "c": 2, "d": 4}, 8) == {"a": 3, "b": 3, "c": 2, "d": 1}


def test_sketches(spark):
    whole = " ".join(f"w{i}" for i in range(4000))
    rows = [(whole, " ".join(f"w{i}" for i in range(1000, 1500))), ("a b", "a b"), (None, ""), ("a", None), ("a b c", "x y z")]
    df = spark.createDataFrame(rows, "a string, b string")
    a, b = sketches.sketch(df.a), sketches.sketch(df.b)
    near = [r[0] for r in df.select(sketches.containment(a, b)).collect()]
    assert near[0] > 0.9 and near[1:] == [1.0, 1.0, 0.0, 0.0]
    both = sketches.merged(a, b)
    assert df.filter("a is not null").select(F.min(sketches.containment(both, a))).first()[0] == 1.0


def test_pipeline_stages_keep_columns(docs, spark):
    folder = shared_folder(spark, "corpus")
    docs.drop("row").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (3, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, table, folder)
            if name != "packing":
                assert result.columns == docs.columns, name
            result.count()
