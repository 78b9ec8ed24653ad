"""Training corpus pipeline: from raw documents to packed sequences.

Each stage is a function of (spark, docs, base_dir). It works on all rows that the stage before kept
and returns them with the columns of ``documents``; the last returns packed pieces. ``run`` writes
each stage's table and reads it back, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.llm import near_copies, packing, passages, quality, toxicity
from promptlens.llm.tables import read, stored, unused_name


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents scoring under 0.7 for toxicity, by a lexicon learned from ``labels``."""
    lexicon = toxicity.learn_lexicon(toxicity.labelled_sample(read(spark, base_dir, "documents"), read(spark, base_dir, "labels")))
    return toxicity.drop_toxic(docs, lexicon)


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.drop_poor(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return near_copies.drop_near_copies(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with passages that occurred earlier cut from the text."""
    cut = passages.remove_repeated(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token pieces with their place in sequences of 4,096 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        found = stored(packing.token_pieces(docs, file.read(), end_id=1), "pieces")
    return found.join(packing.pack(found), "row").drop("row")


STAGES = [
    ("toxicity", without_toxic),
    ("quality", good_quality),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
