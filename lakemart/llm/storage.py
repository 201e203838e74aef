"""Written intermediate tables, which cut lineage and survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lakemart.plans.session import scratch_root


def saved(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared checkpoint folder and return it read back.

    Later steps read the files instead of repeating the work, and the planner
    knows the table's size, so it broadcasts a join side only when that is small.
    Tables with much text take less disk with ``zstd``.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
