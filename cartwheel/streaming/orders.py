"""Streaming the raw order extract: exactly-once ingestion and live counts.

Extract files land in a folder as CSV with a header and are read as a file
stream with a declared all-text schema. Progress (files seen, aggregation
state) lives in the query's checkpoint folder, so a restarted query resumes
where it stopped.

Ingestion keeps, per order id, the set of distinct raw versions in streaming
state and runs in update mode: each micro-batch writes decisions only for the
order ids whose versions changed, into its own ``changes/batch_id=N`` folder.
A replayed batch overwrites its own folder with the same rows, so every
decision is recorded exactly once; readers take each order id's latest
decision. The per-day counts are small (one row per date and status), so that
query writes its complete result each batch.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators.extracts import ORDER_NAMES, known_keys
from cartwheel.sources import schemas
from cartwheel.sources.feeds import PARSES, RAW, typed_orders


def read_order_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The extract folder as a stream of text rows, columns checked against
    the header by name."""
    reader = (spark.readStream.schema(schemas.ORDER_FEED).option("header", True)
              .option("enforceSchema", False).option("escape", '"').option("multiLine", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(source_dir)


def _replace(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def order_versions(stream: DataFrame) -> DataFrame:
    """Per parsed order_id, the distinct raw versions seen so far (exact
    repeats collapse). A row whose order_id does not parse has a key of its
    own, so that bad rows don't pile up in one state row."""
    return typed_orders(stream).groupBy("order_id", _bad_row()).agg(F.collect_set(RAW).alias("versions"))


def _bad_row() -> Column:
    """The raw fields of a row without an order_id, else NULL."""
    return F.when(F.col("order_id").isNull(), F.col(RAW)).alias("bad_row")


def decide_orders(versions: DataFrame, customers: DataFrame, stored_orders: DataFrame, mark) -> DataFrame:
    """Turn the version sets into one row per raw version with ``reason``
    (NULL when the order is appended, 'at_or_below_mark' when dropped)."""
    exploded = versions.select(F.size("versions").alias("_n"), F.explode("versions").alias("_v"))
    raw = exploded.select("_n", *[F.col("_v")[i].alias(n) for i, n in enumerate(ORDER_NAMES)])
    typed = typed_orders(raw, keep=["_n"])
    typed = known_keys(typed, "customer_id", customers, "customer_id", "_cust")
    typed = known_keys(typed, "order_id", stored_orders, "order_id", "_stored")
    reason = (F.when(~F.col(PARSES), "unparseable")
              .when(F.col("order_id").isNull() | F.col("customer_id").isNull() | F.col("order_date").isNull(),
                    "missing_value")
              .when(~F.col("_cust"), "unknown_customer")
              .when(F.col("_stored"), "order_already_stored")
              .when(F.col("_n") > 1, "conflicting_versions"))
    if mark is not None:
        reason = reason.when(F.col("order_date") <= F.lit(mark), "at_or_below_mark")
    return typed.withColumn("reason", reason).drop("_cust", "_stored", "_n")


def _first_mark(stored_orders: DataFrame, path: str) -> date | None:
    """The largest stored order date when this was first asked for ``path``."""
    spark = stored_orders.sparkSession
    try:
        marks = spark.read.schema("mark date").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        marks = stored_orders.agg(F.max("order_date").alias("mark"))
        marks.coalesce(1).write.parquet(path)
        marks = spark.read.schema("mark date").parquet(path)
    return marks.first()[0]


def start_order_ingest(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                       stored_orders: DataFrame, customers: DataFrame, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start ingesting the extract folder; read the result with
    ``ingested_orders`` (one row per appended order, typed as stored orders)
    and ``ingest_quarantine`` (failing rows with their reason).

    Quarantined: rows that fail parsing, lack customer_id or order_date, name
    an unknown customer, carry an order_id already stored, or share an
    order_id with a different row of the extract (all versions). Rows dated on
    or before the stored orders' largest date at the first start are dropped;
    a restart keeps to that date, whatever has been stored since.
    """
    mark = _first_mark(stored_orders, f"{output_dir}/mark")
    versions = order_versions(read_order_stream(spark, source_dir, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decided = decide_orders(batch, customers, stored_orders, mark)
        _replace(decided.select(*ORDER_NAMES, RAW, "reason"), f"{output_dir}/changes/batch_id={batch_id}")

    writer = versions.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir) \
        .foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_decisions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Each order id's latest decision rows (one per raw version)."""
    changes = spark.read.parquet(f"{output_dir}/changes")
    changes = changes.withColumn("bad_row", _bad_row())
    latest = changes.groupBy("order_id", "bad_row").agg(F.max("batch_id").alias("_latest"))
    joined = changes.join(latest, changes["order_id"].eqNullSafe(latest["order_id"])
                          & changes["bad_row"].eqNullSafe(latest["bad_row"]), "inner")
    return joined.filter(F.col("batch_id") == F.col("_latest")).select(changes["*"]).drop("batch_id", "bad_row")


def ingested_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Orders appended by the ingest, typed as stored orders."""
    decided = ingest_decisions(spark, output_dir)
    return decided.filter(F.col("reason").isNull()).select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.ORDERS])


def ingest_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Extract rows the ingest refused, with the reason (rows dropped by the
    date mark are not quarantined)."""
    decided = ingest_decisions(spark, output_dir)
    return decided.filter(F.col("reason").isNotNull() & (F.col("reason") != "at_or_below_mark")) \
        .select(F.lit("order_feed").alias("source"), F.col(RAW).alias("fields"), "reason")


def start_orders_per_day(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a live count of distinct orders and customers per order date and
    status (as given) over rows that parse and carry a date.

    Ids are deduplicated per (date, status) in streaming state, so exact
    repeats and replays count once; a late row updates its date's counts. A date
    and status whose rows have no id counts 0.
    """
    typed = typed_orders(read_order_stream(spark, source_dir, max_files_per_trigger)) \
        .filter(F.col(PARSES) & F.col("order_date").isNotNull())
    ids = typed.select("order_date", "order_status", F.lit("order").alias("kind"),
                       F.col("order_id").alias("id"))
    custs = typed.select("order_date", "order_status", F.lit("customer").alias("kind"),
                         F.col("customer_id").alias("id"))
    distinct_ids = ids.unionByName(custs).dropDuplicates(["order_date", "order_status", "kind", "id"])
    counts = distinct_ids.groupBy("order_date", "order_status").agg(
        F.count_if((F.col("kind") == "order") & F.col("id").isNotNull()).alias("orders"),
        F.count_if((F.col("kind") == "customer") & F.col("id").isNotNull()).alias("customers"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _replace(batch, output_dir)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir) \
        .foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
