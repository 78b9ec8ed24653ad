"""Quality rules whose thresholds follow the data.

Every document gets a few measures. Fixed rules reject what no corpus wants: very short texts and
texts that repeat themselves. All other limits follow the data: for each language and source, a
quantile sketch of each measure gives the middle half of its documents. A document is rejected if it
lies further outside than several times the width of that half and the chance variation of a text of
its length. So a long text may stray less than a short one.

Sketches merge. The quartiles of a source lean on those of its language, and these on those of all
documents, the more so the fewer documents there are.

Everything here is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlens.llm.tables import let, stored, unused_name, words

SYMBOLS = "#*$%&|<>"

# What is measured of each word on average, and the count that it comes from.
MEASURES = {
    "symbols_per_word": "n_symbols",
    "word_length": "word_chars",
    "repeated_lines_per_word": "n_dup_lines",
    "echoes_per_word": "n_echoes",
}


def repeated_words(tokens: Column, width: int = 8) -> Column:
    """How many words lie in runs of ``width`` words that occur at least twice in ``tokens``."""
    starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - (width - 1), F.lit(0)))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.lit(width), F.coalesce(F.get(places, k + 1) - p, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(runs: Column) -> Column:
        """First word of each run that has an equal; equal runs are neighbours once sorted."""
        return F.transform(F.filter(runs, lambda r, k: (r["hash"] == F.get(runs, k - 1)["hash"])
                                    | (r["hash"] == F.get(runs, k + 1)["hash"])), lambda r: r["place"])

    def count(hashes: Column) -> Column:
        runs = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(runs, lambda r: let(F.array_sort(repeated(r)), covered)))

    return let(F.transform(starts, lambda _, k: F.xxhash64(F.slice(tokens, k + 1, width))), count).cast("long")


def measure(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` and the measures of every text; null texts count as empty."""
    value = F.coalesce(docs[text], F.lit(""))
    blank = r"[\x20\x09-\x0D]"
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(parts: Column) -> Column:
        return F.struct(
            F.size(parts["words"]).cast("long").alias("n_words"),
            F.length(F.regexp_replace(parts["text"], blank + "+", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(parts["text"], "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size(parts["lines"]) - F.size(F.array_distinct(parts["lines"]))).cast("long").alias("n_dup_lines"),
            repeated_words(parts["words"]).alias("n_repeat_words"),
            F.size(F.filter(parts["words"], lambda w, k: w == F.get(parts["words"], k - 1))).cast("long").alias("n_echoes"))

    parts = F.struct(value.alias("text"), words(value).alias("words"), lines.alias("lines"))
    kept = [docs[c].alias(f"kept_{i}") for i, c in enumerate(keep or [])]
    measured = docs.select(*kept, let(parts, counts).alias("m"))
    return measured.select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep or [])], "m.*")


def _length() -> Column:
    return F.greatest(F.col("n_words"), F.lit(1))


def usual_halves(measured: DataFrame, borrowed_rows: int = 50) -> DataFrame:
    """(lang, source, usual): for each measure the quartiles ``low`` and ``high`` of a source's documents.

    The quartiles of the language count as much as ``borrowed_rows`` documents of the source, and those
    of all documents as much as so many of the language.
    """
    by_source = measured.groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *[F.kll_sketch_agg_double(F.col(n) / _length()).alias(m) for m, n in MEASURES.items()])
    groups = stored(by_source, "quality_sketches")
    merged = [F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]

    def quartiles(df: DataFrame, alias: str) -> DataFrame:
        # No quantile is asked of the sketch of an empty table.
        halves = [F.struct(*[F.when(F.col("rows") > 0, F.kll_sketch_get_quantile_double(m, F.lit(q))).alias(end)
                             for end, q in (("low", 0.25), ("high", 0.75))]).alias(m) for m in MEASURES]
        return df.select(*[c for c in ("lang", "source") if c in df.columns], F.struct("rows", *halves).alias(alias))

    lang = quartiles(groups.groupBy("lang").agg(*merged), "by_lang").withColumnRenamed("lang", "same")
    overall = quartiles(groups.groupBy().agg(*merged), "overall").first()["overall"]  # eight numbers

    def leaning(part: str, name: str, end: str, on: Column) -> Column:
        rows = F.col(f"{part}.rows")
        return (F.col(part)[name][end] * rows + on * borrowed_rows) / (rows + borrowed_rows)

    def usual(name: str, end: str) -> Column:
        of_all = F.lit(overall[name][end]).cast("double")
        return leaning("own", name, end, leaning("by_lang", name, end, of_all))

    return quartiles(groups, "own").join(lang, F.col("lang").eqNullSafe(F.col("same"))).select(
        "lang", "source", F.struct(*[F.struct(usual(m, "low").alias("low"), usual(m, "high").alias("high")).alias(m)
                                     for m in MEASURES]).alias("usual"))


def is_usual(reach: float = 5.0) -> Column:
    """Whether every measure lies within ``reach`` deviations of the half ``usual``.

    A deviation joins the width of the half with the chance variation of a count: its square root.
    """
    inside = F.lit(True)
    for name, count in MEASURES.items():
        low, high = F.col("usual")[name]["low"], F.col("usual")[name]["high"]

        def far(end: Column) -> Column:
            return reach * F.sqrt(F.pow(high - low, 2) + (end * _length() + 1) / F.pow(_length(), 2))

        inside &= (F.col(count) / _length()).between(low - far(low), high + far(high))
    return inside


def judge(docs: DataFrame, text: str = "text", keep: list[str] | None = None, lang: str = "lang",
          source: str = "source", least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """The columns ``keep``, all measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``base_failed``: fewer than ``least_words`` words, or over ``most_repeated`` per cent of them in
    repeated runs; so null and empty texts fail. ``kept``: passed, and no measure is outside the
    usual range of its language and source. Null languages and sources are groups of their own.
    Ranges come from the documents that pass the fixed rules. Repeated rows stay repeated.
    """
    keep = keep if keep is not None else ["doc_id"]
    names = [f"kept_{i}" for i in range(len(keep))]
    plain = docs.select(docs[text].alias("text"), docs[lang].alias("lang"), docs[source].alias("source"),
                        *[docs[c].alias(n) for c, n in zip(keep, names)])
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = stored(measure(plain, keep=["lang", "source", *names]).withColumn("base_failed", failed), "quality")
    usual = usual_halves(measured.filter(~F.col("base_failed"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "usual")
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    judged = measured.join(usual, same, "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(is_usual(), F.lit(True)))
    return judged.select(*[F.col(n).alias(c) for n, c in zip(names, keep)], "n_words", "word_chars", "n_symbols",
                         "n_dup_lines", "n_repeat_words", "n_echoes", "base_failed", "kept")


def drop_poor(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that ``judge`` rejects. Columns ``lang`` and ``source`` are needed."""
    row = unused_name(docs, "whole_row")
    rows = docs.select(text, "lang", "source", F.struct(*docs.columns).alias(row))
    return judge(rows, text, [row]).filter("kept").select(f"{row}.*")
