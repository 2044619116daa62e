"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns a
table of the same columns; the last returns packed sequences. ``run`` writes
what each stage returns to shared storage, so that no stage runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.contamination import benchmark_passages
from bandwise.llm.language import UNKNOWN, identify_language, learn_languages
from bandwise.llm.near_copies import near_copies
from bandwise.llm.packing import default_tokenizer, pack_documents
from bandwise.llm.personal_data import masked, personal_spans
from bandwise.llm.tables import read_table, saved
from bandwise.operators.sizing import broadcast_if_small
from bandwise.session import fresh_shared_path

#: Words in a row that a document may not share with a benchmark.
PASSAGE = 10
#: Words whose token ids a Python worker keeps: few, as the workers of the other stages live on beside it.
REMEMBERED = 150_000
#: A word as benchmark passages count them: ASCII letters, digits and any character beyond ASCII.
WORD = r"[0-9A-Za-z[^\x00-\x7F]]+"
#: Most spans of personal data that are sent to every executor.
BROADCAST_SPANS = 500_000


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing languages."""
    found = saved(identify_language(docs, learn_languages(docs)))
    known = docs.where("lang is not null").select("doc_id").distinct()
    changes = found.where(F.col("lang_pred") == UNKNOWN).unionByName(
        found.where(F.col("lang_pred") != UNKNOWN).join(known, "doc_id", "left_anti")).select(
            "doc_id", "lang_pred").distinct()
    return docs.join(broadcast_if_small(changes), "doc_id", "left") \
        .where(F.coalesce("lang_pred", F.lit("")) != UNKNOWN) \
        .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_row_each(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``: of repeated ones the first in the order of all columns."""
    repeated = saved(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    if repeated.isEmpty():
        return docs
    repeated = broadcast_if_small(repeated)
    first = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id") \
        .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return saved(docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(first))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, once."""
    docs = one_row_each(docs)
    extra = saved(near_copies(docs).where("not kept").select("doc_id"))
    return docs.join(broadcast_if_small(extra), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ``PASSAGE`` words of a benchmark.

    Shorter items are left out: an answer of one word is in many clean documents.
    """
    long = F.regexp_count("text", F.lit(WORD)) >= PASSAGE
    passages = benchmark_passages(docs, read_table(spark, data_dir, "benchmark").where(long), PASSAGE)
    leaks = saved(passages.where(F.size("spans") > 0).select("doc_id"))
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, in documents without an id too: spans are found again by their text."""
    digest = F.sha1("text")
    found = personal_spans(docs.select(digest.alias("digest"), "text"), id_column="digest")
    spans = saved(found.where(F.size("spans") > 0).select(F.col("doc_id").alias("_digest"), F.col("spans").alias("_spans"))
                  .dropDuplicates(["_digest"]))
    if (spans.agg(F.sum(F.size("_spans"))).first()[0] or 0) <= BROADCAST_SPANS:
        spans = F.broadcast(spans)
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("_spans")))
    return docs.join(spans, digest == F.col("_digest"), "left").withColumn("text", text) \
        .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack what is left."""
    return pack_documents(docs, default_tokenizer(), remembered=REMEMBERED)


STAGES = [
    ("language", identify_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    folder = fresh_shared_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
