"""The operators of this package applied to the tables of a folder: functions of (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptlens.llm import (divergence, near_copies, packing, page_text, passages, pieces, quality, shards, sketches,
                            suffixes, token_files, toxicity, vector_codes)
from promptlens.llm.tables import read, shared_folder, stored, words


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with a SentencePiece vocabulary and decode it again; digests of both."""
    with open(_tokenizer_file("piece_bpe_32k.model", tokenizer_dir), "rb") as file:
        model = file.read()
    decoded = pieces.decode_ids(pieces.encode_texts(read(spark, base_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def _held_out(key: Column) -> Column:
    """A third of the documents, by a checksum of their id, is never learned from."""
    return F.crc32(key.cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labels that are not held out."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    sample = toxicity.labelled_sample(docs, labels.filter(~_held_out(F.col("doc_id"))))
    scored = toxicity.score_texts(docs, toxicity.learn_lexicon(sample))
    return scored.select("doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge(read(spark, base_dir, "documents"))


def _with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id, n_chars): the document that follows each in ascending doc_id; the last wraps.

    Only ids travel. They are ordered in ranges; what follows the last id of a range is the first id
    of the next one, a list with one entry per range.
    """
    ids = stored(docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars")).repartitionByRange("doc_id")
                 .withColumn("part", F.spark_partition_id()), "ids")
    firsts = ids.groupBy("part").agg(F.min("doc_id").alias("first")).orderBy("part").collect()
    after = [(r["part"], n["first"]) for r, n in zip(firsts, firsts[1:] + firsts[:1])]
    ranges = docs.sparkSession.createDataFrame(after, "part int, after long")
    following = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ids.withColumn("following", following).join(F.broadcast(ranges), "part").select(
        "doc_id", F.coalesce("following", "after").alias("next_id"), "n_chars")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness.

    The edited copy has its last quarter replaced by the beginning of the next document. Fingerprints that
    cannot be compared count as unlike. ``doc_id`` must be unique.
    """
    docs = read(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = _with_next(docs)
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    heads = docs.join(order.select(F.col("doc_id").alias("own_id"), F.col("next_id").alias("doc_id"), "n_chars"), "doc_id").select(
        F.col("own_id").alias("doc_id"), "n_chars", F.substring("text", F.lit(1), quarter).alias("head"),
        sketches.sketch(F.col("text")).alias("next"))
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - quarter), "head")
    both = docs.join(heads, "doc_id").select("doc_id", "n_chars", "next", "text", edited.alias("edited"))
    prints = both.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                         "next", sketches.sketch(F.col("text")).alias("own"), sketches.sketch(F.col("edited")).alias("changed"))
    return prints.select("doc_id", "n_chars", "edited_sha256", sketches.as_text(F.col("own")).alias("fingerprint"),
                         sketches.as_text(F.col("changed")).alias("edited_fingerprint"),
                         F.coalesce(sketches.containment(F.col("own"), F.col("changed")), F.lit(0.0)).alias("near_edited"),
                         F.coalesce(sketches.containment(F.col("own"), F.col("next")), F.lit(0.0)).alias("near_next"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, tokenized and packed into as few sequences of 4,096 tokens as possible."""
    with open(_tokenizer_file("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as file:
        tokenizer = file.read()
    found = stored(packing.token_pieces(read(spark, base_dir, "documents"), tokenizer, end_id=1), "pieces")
    return found.join(packing.pack(found), "row").drop("row")


def near_copy_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = near_copies.near_copies(read(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that occurred earlier: counts and a digest of what is kept."""
    cut = passages.remove_repeated(read(spark, base_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.array_join(words(F.col("text")), " "), 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shards.shard(read(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_file_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a token folder and read it back: where each lies, and a checksum."""
    with open(_tokenizer_file("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as file:
        tokenizer = file.read()
    path = shared_folder(spark, "token_files")
    token_files.write_token_files(read(spark, base_dir, "documents"), path, tokenizer, end_id=2)
    return token_files.read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract(read(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ from each other, and by which words from their language."""
    return divergence.source_divergence(read(spark, base_dir, "documents"))


def vector_codes_of_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """A four-byte code for every embedding, with what it loses by itself and over all vectors of its label."""
    found, codebooks = vector_codes.compress(read(spark, base_dir, "embeddings"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    codes = stored(found.select("vec_id", "label", code.alias("code"), "error"), "vector_codes")
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the strings of 50 bytes that an earlier one holds: counts and a digest of what is kept."""
    return suffixes.remove_repeated(read(spark, base_dir, "documents")).select(
        F.col("key").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
