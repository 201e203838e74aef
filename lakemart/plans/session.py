"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written state.

    Jobs that cut lineage or keep streaming state write there, so the data
    survives the loss of any executor. The setting must be made by whoever
    starts the session; there is no machine-local fallback.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def literal_rows(spark: SparkSession, columns: list[tuple[str, str]], rows: list[tuple]) -> DataFrame:
    """A small DataFrame of literal rows, built in the JVM.

    For status records and fixed lookups only: the values are written into the
    plan as literals, so no Python worker starts and nothing is shipped from
    the driver but the plan itself.
    """
    structs = [
        F.struct(*(F.lit(v).cast(t).alias(name) for v, (name, t) in zip(row, columns)))
        for row in rows
    ]
    if not structs:
        empty = F.struct(*(F.lit(None).cast(t).alias(name) for name, t in columns))
        return spark.range(0, 1, 1, 1).select(F.inline(F.array(empty))).limit(0)
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def ship_code(spark: SparkSession) -> None:
    """Send this package's source to the executors, once per Spark application.

    Functions that run in Python workers import it there, so jobs also run from a
    notebook whose cluster has no copy of the package.
    """
    context, package = spark.sparkContext, Path(__file__).resolve().parents[1]
    name = f"{package.name}-source.zip"
    if any(x.endswith(name) for x in context._python_includes):
        return
    archive = Path(tempfile.mkdtemp(prefix=f"{package.name}-")) / name
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(str(archive))
