"""The mart kept current while order lines keep landing.

Order lines are read as a Structured Streaming file source in landing order;
customers and products are static lookups joined to every micro-batch. Every
query keeps its progress in a checkpoint folder, so a restart resumes from
the last committed batch without losing or repeating rows:

* detail rows go to a Parquet file sink, whose commit log makes each
  batch's files visible exactly once;
* the summary and the current order lines are kept by merging each batch into
  saved parts (see :mod:`lakemart.streaming.upserts`);
* daily figures close each day to lines landed within 72 hours; later lines
  go to a side table instead of changing a closed day;
* ingestion appends typed lines and quarantines lines whose present values
  cannot be typed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions.parsing import as_date, as_quantity
from lakemart.operators.mart import sales_detail
from lakemart.operators.profiles import LATE_AFTER_HOURS
from lakemart.plans.tables import TableStore
from lakemart.sources.load import Sources, type_orders

# The orders table and its numbered landings, each a file or a folder of part files.
ORDERS_GLOB = "retail_orders{.parquet,_[0-9]*.parquet}"
STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Spark's built-in state store providers: heap-resident, and RocksDB on local disk.
IN_MEMORY_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
RAW_ORDER_COLUMNS = ("order_id", "order_date", "customer_id", "product_id", "quantity",
                     "status", "ingested_at")


def use_disk_state(spark: SparkSession) -> str:
    """Keep streaming state in RocksDB unless the session chose a provider.

    The default provider holds every key of a streaming aggregation in
    executor heap; RocksDB keeps them on local disk with a
    bounded memory footprint and commits changelogs to the checkpoint folder.
    A provider other than the default is left as it is. Returns the provider
    in use. It must be set before a query's first run, since the checkpoint
    records it.
    """
    current = spark.conf.get(STATE_PROVIDER_SETTING, IN_MEMORY_STATE)
    if current == IN_MEMORY_STATE:
        spark.conf.set(STATE_PROVIDER_SETTING, ROCKSDB_STATE)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                       "true")
        return ROCKSDB_STATE
    return current


def read_landing(spark: SparkSession, folder: str, file_glob: str = ORDERS_GLOB,
                 schema=None, max_files_per_trigger: int | None = None,
                 columns: Iterable[str] = RAW_ORDER_COLUMNS[:-1]) -> DataFrame:
    """Order-line files landing in ``folder`` as a stream of raw text rows.

    ``file_glob`` matches files, or folders of part files, directly in ``folder``.

    The schema is taken from the files already there unless given, so the
    stream never infers types.
    """
    path = f"{folder}/{file_glob}"
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(
        *columns,
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
    )


def detail_stream(raw_orders: DataFrame, customers: DataFrame, products: DataFrame,
                  countries: Iterable[str] | None = ("France",),
                  carry: Iterable[str] = ()) -> DataFrame:
    """Detail rows for each landed line, exactly as the batch detail defines them."""
    orders = type_orders(raw_orders, carry=tuple(carry))
    return sales_detail(Sources(customers=customers, products=products, orders=orders),
                        countries, carry=carry)


def triggered(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def append_detail(detail: DataFrame, store: TableStore, name: str,
                  available_now: bool = True, processing_time: str | None = None
                  ) -> StreamingQuery:
    """Append detail rows to an append-only table through the file sink."""
    writer = (detail.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", store.state_path(f"{name}-append")))
    return triggered(writer, available_now, processing_time).start(store.stream_path(name))


def keep_table(store: TableStore, name: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that replaces table ``name`` with the batch's rows."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, name, replace_schema=True)
        store.drop_superseded(name)
    return handle


def maintain_table(result: DataFrame, store: TableStore, name: str,
                   available_now: bool = True, processing_time: str | None = None
                   ) -> StreamingQuery:
    """Keep table ``name`` equal to a streaming aggregate's complete result.

    The aggregate is small (one row per group), so each batch writes a whole
    new version; a replayed batch writes the same rows again.
    """
    writer = (result.writeStream.outputMode("complete")
              .option("checkpointLocation", store.state_path(f"{name}-complete"))
              .foreachBatch(keep_table(store, name)))
    return triggered(writer, available_now, processing_time).start()


def late_flag(hours: int = LATE_AFTER_HOURS):
    """True when a line landed more than ``hours`` after its order day began."""
    deadline = (F.col("order_date").cast("timestamp_ntz")
                + F.make_dt_interval(hours=F.lit(hours)))
    return F.col("ingested_at") > deadline


def daily_streams(detail: DataFrame, hours: int = LATE_AFTER_HOURS) -> tuple[DataFrame, DataFrame]:
    """Split a detail stream (carrying ``ingested_at``) into on-time daily figures
    and late rows. Lines with no order date are left out of both."""
    dated = detail.filter(F.col("order_date").isNotNull())
    late = late_flag(hours)
    daily = dated.filter(~late).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("detail_rows"),
        F.sum("sales_amount").alias("sales_amount"),
    )
    return daily, dated.filter(late)


def quarantine_reason():
    """'order_date', 'quantity' or both, for present values that cannot be typed."""
    bad_date = F.col("order_date").isNotNull() & as_date("order_date").isNull()
    bad_qty = F.col("quantity").isNotNull() & as_quantity("quantity").isNull()
    return (F.when(bad_date & bad_qty, "order_date,quantity")
            .when(bad_date, "order_date").when(bad_qty, "quantity"))


def ingest_streams(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed lines (landing time kept) and quarantined raw lines with a reason."""
    typed = type_orders(raw_orders, carry=("ingested_at",))
    quarantined = raw_orders.withColumn("reason", quarantine_reason()).filter(
        F.col("reason").isNotNull())
    return typed, quarantined


def append_rows(rows: DataFrame, store: TableStore, name: str,
                available_now: bool = True, processing_time: str | None = None
                ) -> StreamingQuery:
    """Append a stream's rows to table ``name`` through the file sink."""
    return append_detail(rows, store, name, available_now, processing_time)
