"""Merge the small files that many loads leave in the fact table, while others read it.

Facts of the days that have too many files are written anew, into folders of their own. One
commit then shows these and hides the folders they replace, so a reader finds every fact once:
in the old files before the commit, in the new ones after it. A run that breaks off earlier
leaves the table as it was. Readers that started before the commit go on with the old files
until those are removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.plans.warehouse import FACTS, PARTITIONS, Warehouse
from pricemart.schemas import STAR_TABLES
from pricemart.session import materialise

TARGET_BYTES = 128 << 20


def fact_files(warehouse: Warehouse) -> DataFrame:
    """The data files that hold the visible facts: date_id, load_id, file_path, n_bytes, n_facts.

    Reads no columns of the facts, only how many each file has.
    """
    commits = warehouse.commits()
    rows = warehouse.stored_rows(FACTS).select("date_id", "load_id", "_metadata.file_path", "_metadata.file_size")
    files = rows.groupBy("date_id", "load_id", "file_path").agg(
        F.max("file_size").alias("n_bytes"), F.count("*").alias("n_facts")
    )
    return warehouse.visible(FACTS, files, commits)


class Compaction:
    """One compaction, step by step; readers notice nothing before ``commit``, nor after it."""

    def __init__(self, warehouse: Warehouse, target_bytes: int = TARGET_BYTES):
        self.warehouse = warehouse
        self.load_id = uuid.uuid4().hex
        days = fact_files(warehouse).groupBy("date_id").agg(
            F.count("*").alias("n_files"),
            F.ceil(F.sum("n_bytes") / target_bytes).alias("needed"),
            F.collect_set("load_id").alias("load_ids"),
        )
        allowed = F.when(F.col("needed") > 1, 2 * F.col("needed")).otherwise(1)
        self.days = materialise(days.where(F.col("n_files") > allowed))
        rows = self.days.select("date_id", F.explode("load_ids").alias("load_id")).collect()
        self.replaced = [(row["date_id"], row["load_id"]) for row in rows]

    def write(self) -> None:
        """Write the days' facts anew, each day to as few files as its size needs."""
        self.warehouse.own_loads.add(self.load_id)
        days = sorted({day for day, _ in self.replaced})
        facts = self.warehouse.table(FACTS, days).join(self.days.select("date_id", "needed"), "date_id")
        share = F.pmod(F.xxhash64("product_id"), F.col("needed"))
        facts = facts.repartition("date_id", share).select(*STAR_TABLES[FACTS].fieldNames())
        facts = facts.withColumn("load_id", F.lit(self.load_id))
        facts.write.mode("append").partitionBy(*PARTITIONS[FACTS]).parquet(self.warehouse.path(FACTS))

    def commit(self) -> None:
        self.warehouse.commit(self.load_id, replaced=self.replaced)

    def remove_replaced(self) -> int:
        """Remove the replaced folders that this ``Warehouse`` object wrote; returns how many.

        Folders of earlier runs stay on disk, unseen. Call it when no reader needs them.
        """
        own = [(day, load_id) for day, load_id in self.replaced if load_id in self.warehouse.own_loads]
        context = self.warehouse.spark.sparkContext
        for day, load_id in own:
            folder = context._jvm.org.apache.hadoop.fs.Path(f"{self.warehouse.path(FACTS)}/date_id={day}/load_id={load_id}")
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        return len(own)


def compact_facts(warehouse: Warehouse, target_bytes: int = TARGET_BYTES) -> int:
    """Merge small files of the fact table; returns the number of days written anew.

    Afterwards a day's facts lie in one file or, if they take more than ``target_bytes``, in at
    most twice the files that this size requires. Days that do already are left alone.
    """
    compaction = Compaction(warehouse, target_bytes)
    if compaction.replaced:
        compaction.write()
        compaction.commit()
        compaction.remove_replaced()
    return len({day for day, _ in compaction.replaced})
