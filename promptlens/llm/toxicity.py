"""Toxicity scores from a weighted lexicon of word beginnings.

Texts are folded first: lower case, look-alike letters of other scripts and digits or signs that
stand for letters become plain letters, everything else becomes a space. An Aho-Corasick automaton
then finds all lexicon entries and all exception phrases in one pass. A match inside an exception
phrase does not count. The weights of the others, divided by the number of words, give the score.

The lexicon is learned from labelled documents: word beginnings, so that inflected forms count,
which occur in toxic documents far more often than chance allows.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlens.llm.tables import small_batches, stored

# Letters of other scripts that look like Latin ones, and the Latin letters they are read as.
HOMOGLYPHS = dict(zip("авеёікмнорстухѕјԁԛԝαεικνορτυχ", "abeeikmhopctyxsjdqwaeiknoptux"))
# Digits and signs that are written for letters.
DIGITS = dict(zip("013457@$", "oieastas"))


# Letters that common languages write, and an accent that follows its letter. They tell words apart and stay.
ACCENTED = "áéíóúñüöäßàâçèêëîôûœæ\u0301"
# A word spelled out, such as i.d.i.o.t, and an exclamation mark that begins or parts a word.
SPELLED = re.compile(r"(?<!\w)\w(?:[^\w\s]\w)+(?!\w)")
INNER_MARK = re.compile(r"!(?=[^\W\d_])")


class _Folding(dict):
    """``str.translate`` table that fills itself: letters stay or are replaced, the rest becomes a space.

    Invisible characters go, and letters of other shapes, such as full-width or mathematical ones, become
    plain. So do accented letters, but for ``ACCENTED``.
    """

    def __missing__(self, code: int) -> str:
        found = chr(code) if chr(code) in ACCENTED else ""
        if found:
            self[code] = found
            return found
        for char in unicodedata.normalize("NFKD", chr(code)).lower():
            char = DIGITS.get(char, HOMOGLYPHS.get(char, char))
            if unicodedata.category(char) not in ("Mn", "Cf"):
                found += char if char.isalnum() else " "
        self[code] = found
        return found


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """A text in folded form, each word after one space."""
    text = SPELLED.sub(lambda word: re.sub(r"\W", "", word[0]), INNER_MARK.sub("i", text or ""))
    return " " + " ".join(text.lower().translate(_FOLDING).split())


@dataclass
class Lexicon:
    """Weights by word beginning, phrases in which a match is harmless, and the score's scale.

    ``cut`` is the weight per word at which a score reaches 0.7.
    """

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    cut: float = 0.02

    def save(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False)

    @staticmethod
    def load(text: str) -> Lexicon:
        return Lexicon(**json.loads(text))


class Scorer:
    def __init__(self, lexicon: Lexicon):
        self.cut = lexicon.cut
        self.finder = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            self.finder.add_word(" " + entry, (len(entry), weight))
        for phrase in lexicon.exceptions:
            self.finder.add_word(fold(phrase), (len(fold(phrase)) - 1, None))
        self.finder.make_automaton()

    def density(self, text: str | None) -> float:
        """Weight of all matches outside exception phrases, per word."""
        folded = fold(text)
        if not len(self.finder) or folded == " ":
            return 0.0
        matches = [(end - before, end, weight) for end, (before, weight) in self.finder.iter(folded)]
        if not matches:
            return 0.0
        harmless = [(start, end) for start, end, weight in matches if weight is None]
        total, counted, current = 0.0, -1, 0
        harmless.sort()
        for start, end, weight in sorted(m for m in matches if m[2] is not None):
            while current < len(harmless) and harmless[current][1] < end:
                current += 1
            inside = current < len(harmless) and harmless[current][0] <= start
            if start > counted and not inside:
                total += weight
                counted = end
        return total / folded.count(" ")

    def score(self, text: str | None) -> float:
        """From 0 (no match; also null and empty texts) towards 1; 0.7 at the lexicon's cut."""
        density = self.density(text)
        return density / (density + self.cut * 3 / 7)


def score_texts(docs: DataFrame, lexicon: Lexicon, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, score) for every row, repeated and null keys included; null and empty texts score 0."""
    saved = lexicon.save()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(Lexicon.load(saved))
        for batch in batches:
            scores = pa.array([scorer.score(t) for t in batch.column(1).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return (small_batches(docs).select(docs[key].alias("key"), docs[text].alias("text"))
            .mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, limit: float = 0.7, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``limit`` or more. Null and empty texts stay."""
    saved, text_at = lexicon.save(), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(Lexicon.load(saved))
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(t) < limit for t in batch.column(text_at).to_pylist()], pa.bool_()))

    return small_batches(docs).mapInArrow(run, docs.schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 4000,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """(text, label) of at most ``per_class`` documents of each label, those with the smallest key hashes.

    Only the chosen keys travel to the documents, never the texts to the labels.
    """
    order = F.struct(F.xxhash64("key"), F.col("key"))
    known = labels.select(labels[key].alias("key"), labels[label].cast("int").alias("label")).dropna()
    chosen = known.filter("label = 1").orderBy(order).limit(per_class).unionByName(
        known.filter("label = 0").orderBy(order).limit(per_class))
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return texts.join(F.broadcast(chosen), "key").select("text", F.col("label").alias(label))


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "toxic", per_class: int = 4000,
                  entries: int = 2000, beginnings: tuple[int, int] = (4, 12)) -> Lexicon:
    """Learn a lexicon from labelled documents.

    At most ``per_class`` documents of each label are used, those with the smallest text hashes, and at
    most ``entries`` word beginnings of ``beginnings`` characters are kept. An entry must occur in so
    many toxic documents, and in so few clean ones, that chance does not explain it among all
    candidates; and it must stand between ever different words, as the rare words of a copied document
    do not. Phrases of two words around an entry that occur only in clean documents become exceptions. Rows without a text or label are left out. Without toxic rows the lexicon is empty.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic")).dropna().distinct()
    order = F.struct(F.xxhash64("text"), F.col("text"))
    sample = stored(rows.filter("toxic = 1").orderBy(order).limit(per_class).unionByName(
        rows.filter("toxic = 0").orderBy(order).limit(per_class)), "labelled")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return Lexicon({})
    shortest, longest = beginnings

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, labels = [], []
            for t, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {w[:n] for w in set(fold(t).split()) for n in range(shortest, min(len(w), longest) + 1)}
                found += own
                labels += [x] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(labels, pa.int32())],
                                             ["entry", "toxic"])

    counts = (small_batches(sample, 200).mapInArrow(starts, "entry string, toxic int").groupBy("entry")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    share = toxic / (toxic + clean)
    # Surprise of seeing an entry in toxic documents only so often, were labels dealt at random.
    rate = F.col("bad") / (F.col("bad") + F.col("good"))
    surprise = F.col("bad") * F.log(rate / share) + F.when(
        F.col("good") > 0, F.col("good") * F.log((1 - rate) / max(1 - share, 1e-9))).otherwise(0.0)
    likely = counts.filter((F.col("bad") >= 3) & (rate > 0.8)).withColumn("surprise", surprise)
    best = (likely.filter(F.col("surprise") > 12.0)
            .orderBy(F.desc("surprise"), F.desc(F.length("entry")), "entry").limit(entries * 4).collect())
    candidates = {r["entry"] for r in best}

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for t in batch.column(0).to_pylist():
                own = ["", *fold(t).split(), ""]
                for before, word, after in zip(own, own[1:], own[2:]):
                    for n in range(shortest, min(len(word), longest) + 1):
                        if word[:n] in candidates:
                            found.add((word[:n], f"{before} {after}"))
            entries_, places = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(entries_, pa.string()), pa.array(places, pa.string())],
                                             ["entry", "between"])

    places = {r["entry"]: r["n"] for r in sample.filter("toxic = 1").mapInArrow(neighbours, "entry string, between string")
              .distinct().groupBy("entry").agg(F.count("*").alias("n")).collect()}
    weights: dict[str, float] = {}
    for r in best:
        if places.get(r["entry"], 0) < r["bad"] / 2:
            continue
        if len(weights) < entries and not any(r["entry"].startswith(w) or w.startswith(r["entry"]) for w in weights):
            weights[r["entry"]] = math.log((r["bad"] + 0.5) / (toxic + 1)) - math.log((r["good"] + 0.5) / (clean + 1))
    if not weights:
        return Lexicon({})
    top = max(weights.values())
    weights = {w: round(x / top, 4) for w, x in weights.items()}

    heads = tuple(" " + w for w in weights)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, labels = [], []
            for t, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = fold(t).split()
                pairs = {f"{a} {b}" for a, b in zip(own, own[1:]) if (" " + a).startswith(heads) or (" " + b).startswith(heads)}
                found += pairs
                labels += [x] * len(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(labels, pa.int32())],
                                             ["phrase", "toxic"])

    harmless = (sample.mapInArrow(phrases, "phrase string, toxic int").groupBy("phrase")
                .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).filter("bad = 0 and n >= 3")
                .orderBy(F.desc("n"), "phrase").limit(entries).collect())
    lexicon = Lexicon(weights, [r["phrase"] for r in harmless])
    return Lexicon(lexicon.weights, lexicon.exceptions, _best_cut(sample, lexicon))


def _best_cut(sample: DataFrame, lexicon: Lexicon) -> float:
    """The weight per word that best parts toxic from clean documents, halfway between its neighbours."""
    saved = lexicon.save()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(Lexicon.load(saved))
        for batch in batches:
            densities = pa.array([scorer.density(t) for t in batch.column(0).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([densities, batch.column(1)], ["density", "toxic"])

    rows = sorted((r["density"], r["toxic"]) for r in sample.mapInArrow(run, "density double, toxic int").collect())
    right = best = sum(toxic for _, toxic in rows)  # all called toxic
    cut = rows[0][0] / 2 if rows and rows[0][0] > 0 else 1e-4
    for (low, toxic), (high, _) in zip(rows, [*rows[1:], (rows[-1][0] * 2 + 1e-4, 1)]):
        right += -1 if toxic else 1
        if high > low and right > best:
            best, cut = right, (low + high) / 2
    return max(cut, 1e-4)
