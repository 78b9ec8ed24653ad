"""How far the sources of each language differ in their words.

Identical texts are collapsed first: each distinct text of a language is split into terms once, and its
counts are weighted by how often each source has it. Every source then gives each term of its language
a share, in parts of ``SCALE``, with one count added so that no share is zero. Two sources are compared
by the sum of (p - q)^2 / q over all terms of the language, p and q being their shares.

Most terms are missing from most sources, and all missing terms of a source have the same share. So a
pair's sum starts as if both sources lacked every term. The terms of either source correct it through a
histogram of that source's shares, and only terms that both have are looked at together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptlens.llm.tables import stored

SCALE = 1_000_000_000
# Terms are runs of letters: A to Z, lower-cased, and everything beyond ASCII. Other bytes part them.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    return text.encode().translate(_LETTERS).split(b" ")


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal rows of a batch as one, with their number, so that a text copied everywhere travels once a batch."""
    for batch in batches:
        grouped = pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([([], "count_all")])
        yield from grouped.rename_columns([*batch.schema.names, "copies"]).to_batches()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, term, source, n, docs): counts of a batch of distinct texts, weighted by the copies in each source."""
    for batch in batches:
        found, times, sizes = [], [], []
        for text in batch.column(1).to_pylist():
            own = Counter(terms(text))
            del own[b""]
            found.extend(own)
            times.extend(own.values())
            sizes.append(len(own))
        row = np.repeat(np.arange(len(sizes)), sizes)
        sources = batch.column(2)
        start, end = sources.offsets.to_numpy()[:-1], sources.offsets.to_numpy()[1:]
        each = np.repeat(np.arange(len(row)), (end - start)[row])  # one row for each term and source of a text
        first = np.cumsum((end - start)[row]) - (end - start)[row]
        at = start[row[each]] + np.arange(len(each)) - first[each]
        copies = sources.values.field("copies").to_numpy()[at]
        table = pa.table({"lang": batch.column(0).take(pa.array(row[each])), "term": pa.array(found, pa.binary()).take(pa.array(each)),
                          "source": sources.values.field("source").take(pa.array(at)),
                          "n": np.array(times, np.int64)[each] * copies, "docs": copies})
        summed = table.group_by(["lang", "term", "source"]).aggregate([("n", "sum"), ("docs", "sum")])
        yield from summed.rename_columns(["lang", "term", "source", "n", "docs"]).cast(
            pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.string()), ("n", pa.int64()),
                       ("docs", pa.int64())])).to_batches()


def term_counts(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """(lang, term, source, n, lang_n) of the terms that at least ``min_docs`` documents of their language have."""
    plain = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "text", "source")])
    texts = plain.mapInArrow(_combined, "lang string, text string, source string, copies long").repartition("lang", "text")
    copies = texts.groupBy("lang", "text", "source").agg(F.sum("copies").alias("copies"))
    distinct = copies.groupBy("lang", "text").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    counted = distinct.mapInArrow(_counted, "lang string, term string, source string, n long, docs long")
    sums = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    whole = Window.partitionBy("lang", "term")
    return sums.select("lang", "term", "source", "n", F.sum("n").over(whole).alias("lang_n"),
                       F.sum("docs").over(whole).alias("lang_docs")).filter(F.col("lang_docs") >= min_docs).drop("lang_docs")


def _share(n: Column | int, total: str, size: str) -> Column:
    """What a source gives a term with ``n`` counts, of ``total`` in all and ``size`` terms; null without terms."""
    n = F.lit(n) if isinstance(n, int) else n
    wide = (n + 1).cast("decimal(20,0)") * SCALE
    return (1 + F.floor(wide / F.nullif(F.col(total) + F.col(size), F.lit(0)).cast("decimal(20,0)"))).cast("long")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, other, value): what terms that two sources share add to the sum made without looking at both."""
    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // q

    for batch in batches:
        lists = batch.column(1)
        start, own = lists.offsets.to_numpy()[:-1], lists.values
        size = np.diff(lists.offsets.to_numpy())
        share, none = own.field("share").to_numpy(), own.field("none").to_numpy()
        lang = batch.column(0).dictionary_encode()
        source = own.field("source").dictionary_encode()
        codes, names = source.indices.to_numpy().astype(np.int64), len(source.dictionary)
        value = {}
        for step in range(1, int(size.max(initial=1))):  # each source of a term with the one ``step`` further on, in a circle
            rows = np.flatnonzero(size > step)
            count = size[rows]
            row = np.repeat(rows, count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            a, b = start[row] + place, start[row] + (place + step) % size[row]
            extra = (distance(share[a], share[b]) - distance(share[a], none[b]) - distance(none[a], share[b]) + distance(none[a], none[b]))
            pair = (lang.indices.to_numpy().astype(np.int64)[row] * names + codes[a]) * names + codes[b]
            order = np.argsort(pair, kind="stable")
            first = np.flatnonzero(np.diff(pair[order], prepend=-1))
            for key, total in zip(pair[order][first].tolist(), np.add.reduceat(extra[order], first).tolist() if len(first) else []):
                value[key] = value.get(key, 0) + total
        keys = np.array(list(value), np.int64)
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(keys // names // names)), source.dictionary.take(pa.array(keys // names % names)),
             source.dictionary.take(pa.array(keys % names)), pa.array(list(value.values()), pa.int64())],
            ["lang", "source", "other", "value"])


def source_divergence(docs: DataFrame, top_terms: int = 200, min_docs: int = 3) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others of its language.

    Part ``pair`` ranks all other sources by their distance. Part ``term`` ranks the terms that the source
    uses more than its language does, the ``top_terms`` first. Ties go by the item's bytes. A null text,
    language or source counts as an empty one. A source without terms still has its pairs.
    """
    counts = stored(term_counts(docs, min_docs), "term_counts")
    groups = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    sizes = counts.groupBy("lang").agg(F.countDistinct("term").alias("size"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(groups.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0).withColumn(
        "none", _share(0, "total", "size")), "source_totals")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), "total", "size"))

    lang_share = _share(F.col("lang_n"), "lang_total", "size")
    more = shares.select("lang", "source", F.col("term").alias("item"), "share", lang_share.alias("usual")).filter("share > usual")
    used = more.select("lang", "source", F.lit("term").alias("part"), "item", _distance("share", "usual").alias("value"))

    one, two = groups.select("lang", "source", "size", F.col("none").alias("p")), groups.select(
        "lang", F.col("source").alias("other"), F.col("none").alias("q"))
    pairs = one.join(two, "lang").filter("source != other")
    histogram = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("terms"))
    from_source = pairs.join(histogram, ["lang", "source"]).select(
        "lang", "source", "other", (F.col("terms") * (_distance("share", "q") - _distance("p", "q"))).alias("value"))
    from_other = pairs.join(histogram.withColumnRenamed("source", "other"), ["lang", "other"]).select(
        "lang", "source", "other", (F.col("terms") * (_distance("p", "share") - _distance("p", "q"))).alias("value"))
    together = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "none")).alias("sources")).filter(
        F.size("sources") > 1).select("lang", "sources").mapInArrow(_common, "lang string, source string, other string, value long")
    base = pairs.select("lang", "source", "other", F.coalesce(F.col("size") * _distance("p", "q"), F.lit(0)).alias("value"))
    distances = base.unionByName(from_source).unionByName(from_other).unionByName(together).groupBy("lang", "source", "other").agg(
        F.sum("value").alias("value"))
    others = distances.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)) for rows in (others, used)]
    return ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top_terms))
