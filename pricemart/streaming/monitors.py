"""Streaming monitors of the landed feed: unknown SKUs per day and hourly landing counts.

Both keep exact distinct counts, which streaming aggregation does not offer directly, by
counting each micro-batch's rows per (group, sku) and summing those counts afterwards. Each
micro-batch writes them into its own ``load_batch`` partition (dynamic overwrite), so a replayed
one replaces its earlier attempt. The streams hold no state and need no watermark: a row counts
however late it lands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from pricemart.functions.calendar import utc_date
from pricemart.schemas import PRICE_SNAPSHOTS


_BATCH = StructField("load_batch", LongType())
UNKNOWN_COUNTS = StructType(
    [
        StructField("date_id", DateType()),
        StructField("sku", StringType()),
        StructField("n", LongType()),
        _BATCH,
    ]
)
HOURLY_COUNTS = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("sku", StringType()),
        StructField("n", LongType()),
        StructField("n_late", LongType()),
        _BATCH,
    ]
)


def _sink(path: str, counts: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            counts(batch)
            .withColumn("load_batch", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_batch")
            .parquet(path)
        )

    return write


def _stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(PRICE_SNAPSHOTS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_path)
    )


def start_unknown_sku_monitor(
    spark: SparkSession,
    landing_path: str,
    products: DataFrame,
    out_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1,
):
    """Per-(day, sku) counts of rows whose SKU is not catalogued (late rows included).

    Each micro-batch is counted first, and then joined against the products.
    """

    def unknown(rows: DataFrame) -> DataFrame:
        counts = rows.groupBy("date_id", "sku").agg(F.count("*").alias("n"))
        return counts.join(products.select("sku"), "sku", "left_anti").select("date_id", "sku", "n")

    return (
        _stream(spark, landing_path, max_files_per_trigger)
        .writeStream.foreachBatch(_sink(out_path, unknown))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def unknown_sku_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """date_id, n_skipped, n_skus from the monitor's output."""
    table = spark.read.schema(UNKNOWN_COUNTS).parquet(out_path)
    rows = table.groupBy("date_id", "sku").agg(F.sum("n").alias("n"))
    return rows.groupBy("date_id").agg(
        F.sum("n").cast("bigint").alias("n_skipped"), F.count("*").cast("bigint").alias("n_skus")
    )


def start_hourly_landing_monitor(
    spark: SparkSession,
    landing_path: str,
    out_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1,
    min_lag_days: int = 2,
):
    """Per one-hour tumbling window of ``landed_at`` and SKU: rows and late rows."""

    def hourly(rows: DataFrame) -> DataFrame:
        late = F.datediff(utc_date("landed_at"), F.col("date_id")) >= min_lag_days
        counts = rows.groupBy(F.window("landed_at", "1 hour").alias("window"), "sku").agg(
            F.count("*").alias("n"), F.count_if(late).alias("n_late")
        )
        return counts.select(F.col("window.start").alias("window_start"), "sku", "n", "n_late")

    return (
        _stream(spark, landing_path, max_files_per_trigger)
        .writeStream.foreachBatch(_sink(out_path, hourly))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def hourly_landing_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """window_start, n_rows, n_skus, n_late from the monitor's output."""
    rows = spark.read.schema(HOURLY_COUNTS).parquet(out_path).groupBy("window_start", "sku").agg(
        F.sum("n").alias("n"), F.sum("n_late").alias("n_late")
    )
    return rows.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count("*").cast("bigint").alias("n_skus"),
        F.sum("n_late").cast("bigint").alias("n_late"),
    )
