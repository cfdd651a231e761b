"""CSV exports of the wide table and the four BI reports.

Each export overwrites its target. Small reports (one row per pair, brand or day) are written
as one sorted file each. The report per SKU grows with the catalog and has ordered part files;
the wide table, which grows with the history, is written by many tasks. Flags are exported as 0/1, text untrimmed, embedded quotes doubled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from pricemart.operators import reports
from pricemart.operators.star import StarModel
from pricemart.sources.catalog_csv import CSV_WRITE_OPTIONS

EXPORT_FILES = [
    "powerbi_export.csv",
    "volatility.csv",
    "promo_by_category.csv",
    "stockout_by_brand.csv",
    "price_trend.csv",
]


def _flags_as_ints(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.col(f.name).cast("int").alias(f.name) if isinstance(f.dataType, BooleanType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str, single_file: bool) -> int:
    """Write ``df`` with a header, over what was there; the number of rows, counted on the way."""
    written = Observation()
    out = _flags_as_ints(df).observe(written, F.count("*").alias("n_rows"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return written.get["n_rows"]


@dataclass
class ExportResult:
    files: DataFrame  # file_name, n_rows, header
    summary: DataFrame  # history_summary
    highlights: DataFrame  # report_highlights


def export_reports(spark: SparkSession, model: StarModel, out_dir: str) -> ExportResult:
    """Write the five exports under ``out_dir`` and describe what was written."""
    out_dir = out_dir.rstrip("/")
    outputs = {
        "powerbi_export.csv": (reports.price_wide(model), False),
        "volatility.csv": (reports.price_volatility(model), False),
        "promo_by_category.csv": (reports.promo_intensity(model), True),
        "stockout_by_brand.csv": (reports.stockout_by_brand(model), True),
        "price_trend.csv": (reports.price_trend(model), True),
    }
    counts = []
    for name in EXPORT_FILES:
        df, single = outputs[name]
        path = f"{out_dir}/{name}"
        counts.append((name, write_csv(df, path, single), ",".join(df.columns)))
    files = spark.createDataFrame(counts, "file_name string, n_rows long, header string")
    return ExportResult(
        files=files,
        summary=reports.history_summary(model),
        highlights=reports.report_highlights(model),
    )
