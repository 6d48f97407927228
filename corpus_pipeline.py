"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept and the
folder of the source tables, and returns the documents that it keeps, with the
same columns.  The last stage returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.llm.batches import small_batches
from walletlake.llm.decontamination import find_benchmark_text
from walletlake.llm.language_id import UNKNOWN, identify_language
from walletlake.llm.packing import pack_documents
from walletlake.llm.personal_data import find_personal_data
from walletlake.llm.queries import table
from walletlake.llm.simhash import near_duplicates
from walletlake.llm.tokens import default_tokenizer
from walletlake.session import new_run_folder


def written(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` as a table in the shared work folder, so that Spark knows its size before it joins it."""
    folder = new_run_folder(rows.sparkSession, job)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def set_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Correct ``lang`` where the evidence speaks against it; drop documents without any letters.

    Documents in a language that can't be judged keep what they declare, or get ``und``.
    """
    small_batches(spark)
    # Ids may repeat or lack; rows that agree in all that is judged get the same decision.
    keyed = docs.withColumn("key", F.xxhash64("text", "lang", "source"))
    rows = keyed.select("key", "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit("").alias("suffix"))
    found = identify_language(rows).where("confidence > 0 OR language = 'und'")
    wrong = written(found.join(keyed.select("key", "lang").distinct(), "key").where(
        ~F.col("language").eqNullSafe(F.col("lang"))).groupBy("key").agg(F.min("language").alias("language")), "language-changes")
    judged = keyed.join(wrong, "key", "left").where(
        (F.coalesce("language", F.lit("")) != UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    return judged.withColumn("lang", F.coalesce(F.when(F.col("language") != UNKNOWN, F.col("language")), "lang", F.lit(UNKNOWN))).select(
        docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of those that share it."""
    small_batches(spark)
    # Ids may repeat or lack, so each row gets a number, which is stored before anything depends on it.
    folder = new_run_folder(spark, "numbered-documents")
    docs.withColumn("row_number", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = near_duplicates(numbered.select(F.col("row_number").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_number"), "component_id")
    groups = written(groups.join(numbered.select("row_number", "doc_id"), "row_number"), "near-duplicate-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_number"))["row_number"]
    kept = written(groups.groupBy("component_id").agg(first.alias("kept"), F.count("*").alias("n")).where("n > 1"), "kept-documents")
    extra = written(groups.join(kept, "component_id").where("row_number <> kept").select("row_number"), "near-duplicates")
    return numbered.join(extra, "row_number", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    small_batches(spark)
    return find_benchmark_text(docs, table(spark, sf_dir, "benchmark")).where(F.size("hits") == 0).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    small_batches(spark)
    found = find_personal_data(docs).withColumn("text", F.col("masked_text"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    small_batches(spark)
    return pack_documents(docs, default_tokenizer("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", set_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
