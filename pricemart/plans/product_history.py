"""Every catalogued version of each product, with the time it was in force.

The product dimension keeps a SKU's first line; this table keeps the later ones, too. It is
only appended to: a load writes the versions that its lines start, and once more, with its
end, each version that one of them replaces. Readers take a version's row with an end where
there is one. Loads are committed as those of the warehouse are.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.operators.dimensions import TEXT_COLUMNS, accepted_catalog_lines
from pricemart.plans.warehouse import Warehouse
from pricemart.session import materialise

TABLE = "product_history"
FIELDS = [*TEXT_COLUMNS, "list_price"]
STORED = (
    "sku string, version int, product_name string, brand string, category string, subcategory string, "
    "list_price decimal(10,2), valid_from timestamp, valid_to timestamp, first_line_seq long, load_id string"
)


def _versions(warehouse: Warehouse) -> DataFrame:
    commits = warehouse.commits()
    warehouse.spark.createDataFrame([], STORED).write.mode("ignore").parquet(warehouse.path(TABLE))
    rows = warehouse.spark.read.schema(STORED).parquet(warehouse.path(TABLE))
    rows = rows.join(commits.select("load_id"), "load_id", "left_semi")
    return rows.groupBy("sku", "version", *FIELDS, "valid_from", "first_line_seq").agg(F.max("valid_to").alias("valid_to"))


def product_versions(warehouse: Warehouse) -> DataFrame:
    """sku, version (from 1), its fields, valid_from, valid_to and is_current."""
    current = F.col("valid_to").isNull().alias("is_current")
    return _versions(warehouse).select("sku", "version", *FIELDS, "valid_from", "valid_to", current)


def started_versions(lines: DataFrame, current: DataFrame) -> DataFrame:
    """The versions that ``lines`` start or end, on top of each product's current version.

    A line starts a version if any field differs from the product's previous line. Lines up to
    the one that started the current version are known and left out.
    """
    accepted = accepted_catalog_lines(lines).select("line_seq", "sku", *FIELDS)
    new = accepted.join(lines.select("line_seq", F.col("landed_at").alias("valid_from")), "line_seq")
    known = current.select(F.col("first_line_seq").alias("line_seq"), "sku", *FIELDS, "valid_from", F.col("version").alias("stored"))
    new = new.join(known.select("sku", F.col("line_seq").alias("_known")), "sku", "left")
    new = new.where("_known is null or line_seq > _known").drop("_known")
    touched = known.join(new.select("sku").distinct(), "sku", "left_semi")
    in_order = Window.partitionBy("sku").orderBy("line_seq")
    differs = reduce(or_, [~F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in FIELDS])
    rows = new.withColumn("stored", F.lit(None).cast("int")).unionByName(touched)
    rows = rows.withColumn("starts", differs | F.lag("line_seq").over(in_order).isNull()).where("starts")
    before = F.coalesce(F.first("stored").over(in_order), F.lit(1)) - 1
    rows = rows.withColumns({"version": before + F.row_number().over(in_order), "valid_to": F.lead("valid_from").over(in_order)})
    return rows.where("stored is null or valid_to is not null").withColumnRenamed("line_seq", "first_line_seq")


def load_product_history(warehouse: Warehouse, lines: DataFrame) -> None:
    """Add the versions of catalog lines that arrived after those loaded before."""
    load_id = uuid.uuid4().hex
    rows = materialise(started_versions(lines, _versions(warehouse).where("valid_to is null")))
    names = [column.split()[0] for column in STORED.replace("(10,2)", "").split(", ")]
    rows.withColumn("load_id", F.lit(load_id)).select(*names).write.mode("append").parquet(warehouse.path(TABLE))
    warehouse.commit(load_id)
