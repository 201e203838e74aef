"""Cleaning landed text, and setting records aside that contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def clean_text(df: DataFrame) -> DataFrame:
    """Every text column trimmed of spaces and upper-cased, empty text as NULL;
    rows that are then equal in all columns count once."""
    return df.select(*(
        F.nullif(F.upper(F.trim(F.col(f.name))), F.lit("")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields)).distinct()


def split_conflicts(records: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Distinct records with one record for their key, and those that share a key.

    Records without a key contradict nothing and stay with the first.
    """
    disputed = (records.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select(key))
    return records.join(disputed, key, "left_anti"), records.join(disputed, key, "left_semi")
