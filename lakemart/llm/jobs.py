"""Corpus jobs: each applies one operator to a whole table of a source folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.byte_pairs import decode_ids, encode_texts
from lakemart.llm.disclosure import KINDS, find_personal_data
from lakemart.llm.jaccard_join import jaccard_groups
from lakemart.llm.line_templates import drop_recurring_lines
from lakemart.llm.main_text import extract_main_text
from lakemart.llm.near_duplicates import near_duplicates
from lakemart.llm.neighbours import nearest_neighbours
from lakemart.llm.packing import pack_documents
from lakemart.llm.ranked_search import ranked_search
from lakemart.llm.repetition import repetition_rules
from lakemart.llm.storage import saved
from lakemart.llm.token_index import read_documents, write_token_index
from lakemart.llm.vector_codes import compress_vectors


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans to mask.

    ``spans`` also has the terms that disclose a protected value nearby, while
    ``base_sha256`` fingerprints the personal data alone.
    """
    docs = _documents(spark, root).select("doc_id", "text")
    found = find_personal_data(docs)
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id",
        *(F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == kind), False))
          .cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_span_text(base), 256).alias("base_sha256"),
        _span_text(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    docs = _documents(spark, root).select("doc_id", "text")
    return near_duplicates(docs, shingle_words=4)


def repetition_report(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of every document, and whether it is fit to train on."""
    docs = _documents(spark, root).select("doc_id", "text")
    return repetition_rules(docs, carry_text=False)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of mixed sources, near-duplicates apart.

    A group of near-duplicates goes by the least fingerprint of its texts. Documents with
    that fingerprint need no look-up, so copies add nothing to the table of names. Kept
    small, it can be sent to the texts, which are then not moved.
    """
    docs = _documents(spark, root)
    row, wording = F.xxhash64("doc_id", "text"), F.xxhash64(F.lower("text"))
    near = saved(near_duplicates(docs.select(
        "doc_id", "text", row.alias("row"), wording.alias("wording"))).where("n_shingles > 0").select(
        "row", "wording", "component_id"), "near")
    groups = near.groupBy("component_id").agg(
        F.min("wording").alias("name"), F.max("wording").alias("last")).where("name < last")
    names = saved(near.join(groups, "component_id").where("wording != name").select(
        F.col("row").alias("named_row"), "name").distinct(), "names")
    return pack_documents(
        docs.select("doc_id", "text", "source").join(names, row == F.col("named_row"), "left"),
        cluster=F.coalesce("name", wording))


def recurring_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that recur across documents."""
    return drop_recurring_lines(_documents(spark, root))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents, written as searchable files and read back."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return read_documents(write_token_index(
        _documents(spark, root), tokenizer, end_id=1, vocabulary=49_408))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def byte_pair_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Byte-pair tokens of all documents, decoded again, as counts and fingerprints."""
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    docs = _documents(spark, root).select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error of each vector and of each label."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    coded, books = compress_vectors(vectors.select("vec_id", "embedding", "label"))
    coded = saved(coded, "codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "").alias("code"),
        "error", "label_error", F.sha2(F.lit(books.text()), 256).alias("codebooks_sha256"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    items = spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text")
    docs = _documents(spark, root).select("doc_id", "text")
    return ranked_search(items, docs).select("item_id", "rank", "doc_id", "score")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document by exact overlap of five-word n-grams."""
    return jaccard_groups(_documents(spark, root).select("doc_id", "text"))
