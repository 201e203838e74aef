"""Dropping lines that recur across documents, found with a log-template tree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.storage import saved
from lakemart.llm.texts import without

# A whole word with a digit in it: a number, date, version, id or address.
VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
WILDCARD = "<*>"


def _general(line: Column) -> Column:
    """The words of a line, with wildcards for variable ones if they are no more than half."""
    uneven = reduce(Column.__or__, (line.contains(x) for x in ("  ", "\t", "\r", "\v", "\f")))
    plain = F.trim(F.when(uneven, F.regexp_replace(line, r"\s+", " ")).otherwise(line))
    general = F.regexp_replace(plain, VARIABLE, WILDCARD)
    wildcards = (F.length(general) - F.length(F.replace(general, F.lit(WILDCARD)))) / len(WILDCARD)
    # Nested, so that lines without digits never reach the pattern.
    chosen = F.when(2 * wildcards <= _n_words(plain), general).otherwise(plain)
    return F.when(line.rlike("[0-9]"), chosen).otherwise(plain)


def _n_words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1


def _lines(docs: DataFrame, leading: int) -> DataFrame:
    """Each line with words: its document, number, wording and leaf of the tree."""
    lines = docs.select("row", "id", "copy", F.posexplode(F.split("text", "\n")).alias("line", "body"))
    lines = lines.where(F.col("body").rlike(r"\S")).select(
        "row", "id", "copy", "line", _general(F.col("body")).alias("words"))
    n_words, start = _n_words(F.col("words")), F.substring_index("words", " ", leading)
    return lines.select("row", "id", "copy", "line", "words", n_words.alias("n_words"),
                        F.xxhash64("words").alias("wording"), F.xxhash64(n_words, start).alias("leaf"))


def _recurring(rows: DataFrame, key: str, enough: Column) -> DataFrame:
    """Keys found in enough documents, with the first of these.

    ``enough`` may refer to the number of ``documents``, to whether their texts are
    ``unlike`` and to ``n_words``.
    """
    per_document = rows.groupBy(key, "row").agg(
        *(F.min(x).alias(x) for x in ("id", "copy", "n_words")))
    return per_document.groupBy(key).agg(
        F.count("*").alias("documents"), (F.min("copy") != F.max("copy")).alias("unlike"),
        F.min("n_words").alias("n_words"), F.min(F.struct("id", "row")).alias("first")
    ).where(enough).select(key, F.col("first.row").alias("first"))


def _templates(lines: DataFrame, leading: int, similarity: float) -> DataFrame:
    """The template (another wording of its leaf) of each wording that has one.

    Wordings are compared on the words after the leading ones. These are cut into
    one block more than may differ, so two wordings that are similar enough share
    a block. In each block the most common wording is a template for those that
    agree with it. A wording takes the template that most lines agree with.
    """
    wordings = saved(lines.groupBy("leaf", "wording").agg(
        F.any_value("words").alias("words"), F.count("*").alias("n")), "wordings")
    tail = F.slice(F.split("words", " "), leading + 1, F.greatest(_n_words(F.col("words")), F.lit(1)))
    tails = wordings.select("leaf", "wording", "n", tail.alias("tail"))
    size = F.size("tail")
    blocks = (size - F.ceil(similarity * size) + 1).cast("int")

    def cut(i: Column) -> Column:
        return F.floor(i * size / blocks).cast("int")

    shared = tails.select("wording", "n", F.explode(F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda i: F.xxhash64("leaf", i, F.slice("tail", cut(i) + 1, cut(i + 1) - cut(i))))).alias("block"))
    leaders = shared.groupBy("block").agg(
        F.max(F.struct("n", "wording")).alias("top"), F.min("wording").alias("least"),
        F.max("wording").alias("most")).where("least != most").select(
        "block", F.col("top.wording").alias("template"))
    pairs = shared.join(leaders, "block").select("wording", "n", "template").distinct()
    agreeing = F.size(F.filter(F.zip_with("tail", "template_tail", lambda a, b: a == b), lambda x: x))
    fitting = saved(pairs.join(tails.select("wording", "tail"), "wording").join(tails.select(
        F.col("wording").alias("template"), F.col("tail").alias("template_tail")), "template").where(
        agreeing >= similarity * size).select("wording", "n", "template"), "fitting")
    common = fitting.groupBy("template").agg(F.sum("n").alias("lines"))
    return fitting.join(common, "template").groupBy("wording").agg(
        F.max(F.struct("lines", "template")).alias("best")).select(
        "wording", F.col("best.template").alias("template"))


def drop_recurring_lines(
    docs: DataFrame, id: str = "doc_id", text: str = "text", leading: int = 3,
    min_words: int = 3, min_documents: int = 5, similarity: float = 0.7,
) -> DataFrame:
    """Remove lines that recur across documents, word for word or as a template.

    Words with digits are wildcards unless most words of the line have digits. A
    line of ``min_words`` words or more recurs if two documents with different texts
    have it. Shorter lines, and lines that only copies of one text share, recur from
    ``min_documents`` documents on.

    Lines with other variable words are parsed into a tree of fixed depth: by their
    number of words, then by their ``leading`` words. A leaf has several templates.
    A line belongs to one if it agrees with it at ``similarity`` or more of the
    positions after the leading words. Templates recur from ``min_documents``
    documents on. A recurring line or template stays in its first document (the
    least id) and is dropped from all others, so no content is lost and one of many
    copies of a document stays whole.

    Returns the documents with their own columns, the text without the dropped
    lines, and ``n_lines`` and ``n_dropped`` (input columns with these names are
    replaced). Lines without words stay. Null texts stay null and have no lines.
    Rows that repeat with the same id and text count as one document and are
    treated alike.
    """
    row = F.xxhash64(F.col(id), F.col(text))
    texts = docs.select(row.alias("row"), F.col(id).alias("id"), F.xxhash64(text).alias("copy"),
                        F.col(text).alias("text"))
    # With fewer words after the leading ones, similar enough means equal.
    long = F.col("n_words") - leading - 1 >= similarity * (F.col("n_words") - leading)
    # Only the search for templates reads the words, and only those of long lines.
    lines = saved(_lines(texts, leading).withColumn("words", F.when(long, F.col("words"))), "lines", "zstd")
    many = F.col("documents") >= min_documents
    repeated = _recurring(lines, "wording", many | F.col("unlike") & (F.col("n_words") >= min_words))

    leaves = saved(_recurring(lines.where(long), "leaf", many).select("leaf"), "leaves")
    worded = lines.where(long).join(leaves, "leaf", "left_semi")
    templated = lines.where(long).join(_templates(worded, leading, similarity), "wording")
    dropped = lines.join(repeated, "wording").select("row", "line", "first").union(
        templated.join(_recurring(templated, "template", many), "template").select(
            "row", "line", "first")).where("row != first").groupBy("row").agg(
        F.collect_set("line").alias("dropped"))

    rest = without(docs, ["n_lines", "n_dropped"])
    parts = F.split(F.col(text), "\n")
    numbers = F.sequence(F.lit(0), F.size(parts) - 1)
    left = F.transform(F.array_except(numbers, "dropped"), lambda i: F.get(parts, i))
    joined = rest.withColumn("_row", row).join(
        dropped.withColumnRenamed("row", "_row"), "_row", "left")
    return joined.select(
        *(F.when(F.col("dropped").isNull(), F.col(text)).otherwise(
            F.array_join(left, "\n")).alias(text) if c == text else rest[f"`{c}`"]
          for c in rest.columns),
        F.when(F.col(text).isNull(), 0).otherwise(F.size(parts)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
