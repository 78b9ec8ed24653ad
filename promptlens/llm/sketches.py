"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range. So it grows with
its document, the fingerprint of several documents together is the union of theirs, and a page can
be found inside a book: the share of its kept hashes that the book has, too, estimates how much of
it the book contains. A short text may have no hash below the threshold; at least the ``FLOOR``
smallest are kept, and the threshold up to which its fingerprint is complete is kept with them.

Everything here is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promptlens.llm.tables import let, words

SHINGLE, FRACTION, FLOOR = 5, 16, 16
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_BELOW = _LOWEST + (1 << 64) // FRACTION


def sketch(text: Column) -> Column:
    """Struct of ``below`` (complete up to this hash) and ``hashes`` (ascending) of a text.

    Shingles are runs of five words, and the beginnings of the text of one to four words, so that
    every text with a word has some. Null texts and texts without words have none.
    """

    def hashes(tokens: Column) -> Column:
        return F.transform(tokens, lambda _, i: F.xxhash64(
            F.slice(tokens, F.greatest(i - (SHINGLE - 2), F.lit(1)), F.least(i + 1, F.lit(SHINGLE)))))

    def kept(every: Column) -> Column:
        low = F.array_sort(F.array_distinct(F.filter(every, lambda h: h < _BELOW)))
        return let(low, lambda few: F.when(F.size(few) >= FLOOR, F.struct(F.lit(_BELOW - 1).alias("below"), few.alias("hashes")))
                   .otherwise(let(F.array_sort(F.array_distinct(every)), smallest)))

    def smallest(ordered: Column) -> Column:
        return F.struct(F.when(F.size(ordered) <= FLOOR, F.lit(_HIGHEST)).otherwise(F.get(ordered, F.lit(FLOOR - 1))).alias("below"),
                        F.slice(ordered, 1, FLOOR).alias("hashes"))

    return let(words(text), lambda tokens: let(hashes(tokens), kept))


def _common(a: Column, b: Column, measure) -> Column:
    """``measure`` of both hash lists, as far as both fingerprints are complete."""
    below = F.least(a["below"], b["below"])
    return let(F.struct(F.filter(a["hashes"], lambda h: h <= below).alias("a"), F.filter(b["hashes"], lambda h: h <= below).alias("b")),
               lambda s: measure(s["a"], s["b"]))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shorter document's shingles that the longer one has, from 0 to 1.

    Two texts without words contain each other; a text with words and one without do not. Null if the two
    fingerprints have nothing to compare: a long text keeps one shingle in ``FRACTION``, so a short excerpt
    may have none of those. An excerpt of 80 words has some in 99 of 100 cases.
    """
    wordless = (F.size(a["hashes"]) == 0).cast("int") + (F.size(b["hashes"]) == 0).cast("int")
    return _common(a, b, lambda x, y: F.when(wordless == 2, 1.0).when(wordless == 1, 0.0).otherwise(
        F.size(F.array_intersect(x, y)) / F.nullif(F.least(F.size(x), F.size(y)), F.lit(0))))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two documents together."""
    return let(F.least(a["below"], b["below"]), lambda below: F.struct(below.alias("below"), F.filter(
        F.array_sort(F.array_union(a["hashes"], b["hashes"])), lambda h: h <= below).alias("hashes")))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal numbers: its limit, then its hashes."""
    return F.concat_ws(",", F.hex(a["below"]), F.transform(a["hashes"], lambda h: F.hex(h)))
