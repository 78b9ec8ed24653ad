"""Source divergence, vector codes and removal of repeated strings, against brute force on small made-up tables."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from promptlens.llm import divergence, suffixes, vector_codes

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


# --- Source divergence ------------------------------------------------------------------

def plain_divergence(rows, top=200, min_docs=3):
    """The same report from (lang, source, text) with every share of every source written out."""
    counts, docs, found = {}, {}, set()
    for lang, source, text in [tuple(v or "" for v in row) for row in rows]:
        own = Counter(TERM.findall(text.translate(LOWER)))
        counts.setdefault((lang, source), Counter()).update(own)
        docs.setdefault(lang, Counter()).update(own.keys())
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = [s for g, s in counts if g == lang]

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 1) // (total + len(kept)) for t in kept}

        share = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum((share[s][t] - share[o][t]) ** 2 // share[o][t] for t in kept)) for o in sources if o != s]
            words = [(t, (share[s][t] - usual[t]) ** 2 // usual[t]) for t in kept if counts[lang, s][t] and share[s][t] > usual[t]]
            for part, items, most in (("pair", pairs, None), ("term", words, top)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                found |= {(lang, s, part, name, value, n) for n, (name, value) in enumerate(items[:most], 1)}
    return found


def divergence_rows(spark, rows, **options):
    docs = spark.createDataFrame([(i, *row, 7) for i, row in enumerate(rows)], "doc_id long, lang string, source string, text string, n long")
    return {tuple(r) for r in divergence.source_divergence(docs, **options).collect()}


def test_divergence_equals_brute_force(spark):
    pick = random.Random(5)
    words = ["Apfel", "apfel", "Öl", "oil", "x1y", "naïve", "the", "THE", "b-c", "日本"]
    rows = [(pick.choice(["en", "de", None]), pick.choice(["a", "b", "c", "", None]),
             " ".join(pick.choices(words, k=pick.randint(0, 12)))) for _ in range(150)]
    rows += [("en", "a", "one copy everywhere the oil")] * 40 + [("en", "b", "one copy everywhere the oil")] * 3
    rows += [("fr", "a", None), ("fr", "b", "seul"), ("en", "silent", None)]  # a language without kept terms; a source without any
    assert divergence_rows(spark, rows) == plain_divergence(rows)
    assert divergence_rows(spark, rows, top_terms=2, min_docs=1) == plain_divergence(rows, 2, 1)


def test_divergence_of_an_empty_table(spark):
    assert divergence_rows(spark, []) == set()


# --- Vector codes -----------------------------------------------------------------------

def plain_codes(vectors, parts, entries, rounds):
    whole = np.floor(np.array(vectors, np.float64) * 1024).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].copy()
    for done in range(rounds + 1):
        distance = ((whole[:, None] - books[None]) ** 2).sum(axis=3)
        codes = distance.argmin(axis=1)
        for part in range(parts if done < rounds else 0):
            for entry in range(len(books)):
                own = whole[codes[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(axis=0) // len(own)
    return codes.tolist(), distance.min(axis=1).sum(axis=1).tolist(), books.transpose(1, 0, 2)


@pytest.mark.parametrize("entries", [8, 500])
def test_codes_equal_brute_force(spark, entries):
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 2, (6, 8))
    vectors = [(centres[i % 6] + draw.normal(0, 0.05, 8)).astype(np.float32).tolist() for i in range(300)]
    vectors += [vectors[0]] * 40 + [[0.0] * 8] * 5  # repeated rows and ties
    rows = [(i, v, i % 3, "kept") for i, v in enumerate(vectors)]
    odd = [(1000, None, 1, None), (1001, [None] + [0.0] * 7, 1, ""), (1002, [float("nan")] * 8, 1, ""), (-1, [float("inf")] * 8, 1, "")]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, error string").repartition(3)
    found, books = vector_codes.compress(table, entries=entries)
    codes, errors, plain_books = plain_codes(vectors, 4, entries, 4)
    got = {r.vec_id: (r.codes, r.error) for r in found.collect()}
    assert got == {i: (codes[i], errors[i]) for i in range(len(vectors))}
    assert (books == plain_books).all() and found.columns == ["vec_id", "embedding", "label", "codes", "error"]
    assert vector_codes.codebook_digest(books) == hashlib.sha256(",".join(map(str, plain_books.ravel())).encode()).hexdigest()


def test_codes_of_an_empty_table(spark):
    found, books = vector_codes.compress(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.collect() == [] and books.size == 0


def test_codes_refuse_what_integers_cannot_hold(spark):
    table = spark.createDataFrame([(1, [1e30] * 4)], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="multiple of 4 components"):
        vector_codes.compress(table)


# --- Repeated strings -------------------------------------------------------------------

def plain_removal(rows):
    """{(key, text): (kept, n_bytes, n_removed, n_spans)} by looking up every string of 50 bytes."""
    last, first = 1 << 63, {}
    texts = [(last if key is None else key, (text or "").encode()) for key, text in rows]
    for key, text in texts:
        for i in range(len(text) - 49):
            first[text[i:i + 50]] = min(key, first.get(text[i:i + 50], last))
    found = Counter()
    for (key, text), (own, _) in zip(texts, rows):
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < key:
                gone[i:i + 50] = b"x" * 50
        kept = bytes(byte for byte, lost in zip(text, gone) if not lost)
        found[own, kept, len(text), sum(map(bool, gone)), len(re.findall(b"x+", bytes(gone)))] += 1
    return found


def test_every_distance_is_covered():
    assert {(a - b) % suffixes.PERIOD for a in suffixes.COVER for b in suffixes.COVER} == set(range(suffixes.PERIOD))


@pytest.mark.parametrize("block", [300, 1 << 22])
def test_removal_equals_brute_force(spark, block):
    pick = random.Random(9)

    def prose(n):
        return "".join(pick.choices("abcdefgh äö\n", k=n))

    shared = [prose(n) for n in (49, 50, 51, 80, 400)]
    rows = [(i, prose(pick.randint(0, 90)) + pick.choice(shared) + prose(pick.randint(0, 60)) + pick.choice(shared)) for i in range(60)]
    rows += [(i, rows[i % 7][1]) for i in range(60, 90)]  # copies
    rows += [(90, None), (91, ""), (92, "short"), (93, "a" * 700), (94, "a" * 60), (95, "ab" * 300), (96, "a" * 49)]
    rows += [(5, rows[5][1]), (None, shared[4] + "tail"), (None, shared[4] + "tail"), (-3, shared[3])]
    pick.shuffle(rows)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, kept int").repartition(4)
    got = Counter((r.key, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in suffixes.remove_repeated(docs, block=block).collect())
    assert got == plain_removal(rows)


def test_removal_from_an_empty_table(spark):
    assert suffixes.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).collect() == []
