"""Small tables with odd rows, all made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WORDS = "river stone lamp orchard window copper signal garden paper ladder valley engine".split()


def sentence(seed: int, n: int) -> str:
    """``n`` words in an order that depends on the seed."""
    out, x = [], seed * 7919 + 13
    for _ in range(n):
        x = (x * 1103515245 + 12345) % 2**31
        out.append(WORDS[x >> 8 & 7] + chr(97 + (x >> 16 & 15)) + chr(97 + (x >> 20 & 15)))
    return " ".join(out)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents numbered from 0, with columns whose names clash with those that operators add."""
    rows = [(i, x, "s%d" % (i % 3), -1, "x") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept int, spans string")


ODD_TEXTS = [
    None, "", " \n\t ", "one", "\n\n", "ünïcödé 𝒳 words\x0bhere", sentence(1, 3000),
    sentence(2, 40), sentence(2, 40), sentence(2, 40).upper(), "a b c",
]
