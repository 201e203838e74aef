"""Prepare a corpus for training: filter, deduplicate, mask and pack its documents.

Every stage takes the documents that the one before it kept and is written as
Parquet, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.disclosure import find_personal_data, masked
from lakemart.llm.line_templates import drop_recurring_lines
from lakemart.llm.near_duplicates import near_duplicates
from lakemart.llm.packing import pack_documents
from lakemart.llm.repetition import repetition_rules
from lakemart.llm.storage import saved

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _as_documents(df: DataFrame) -> DataFrame:
    """The columns of documents, with ``n_chars`` true to the text."""
    return df.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def fit_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    return repetition_rules(docs).where("kept").select(*COLUMNS)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return _as_documents(drop_recurring_lines(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    wording = F.xxhash64("text")
    kept = near_duplicates(docs.select("doc_id", "text", wording.alias("wording"))).where(
        "kept").select(F.col("doc_id").alias("kept_id"), "wording")
    # Ids may be null or repeated, so the text counts as well.
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (wording == F.col("wording"))
    return docs.join(kept, same, "left_semi").select(*COLUMNS)


def personal_data_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data, and terms that disclose it, masked."""
    return _as_documents(find_personal_data(docs, keep_text=True).withColumn(
        "text", masked(F.col("text"), F.col("spans"))))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of mixed sources, one row for each piece of a document."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", fit_documents),
    ("line dedup", without_recurring_lines),
    ("near-duplicates", one_of_each_group),
    ("personal data", personal_data_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
