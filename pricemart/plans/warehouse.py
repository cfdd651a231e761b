"""The star schema on disk: five path-based Parquet tables under one warehouse folder.

``Warehouse`` creates the tables if absent (never migrating an existing one), loads catalog
lines insert-only into the dimensions, and loads observations day by day into the date
dimension and the fact table, which has a folder per day and load.

Atomicity: a load tags its date rows and facts with its own id, stores its counts, and last
writes its id to ``commits``, as one row in one file. Readers see only rows of committed loads,
so a load that breaks off midway leaves nothing visible and a rerun completes it. A commit may
also name folders of facts that it replaces (see ``pricemart.plans.compaction``). What a load
writes is materialised first, so that rows and counts come from one evaluation. One writer at
a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StringType, StructType

from pricemart.session import materialise
from pricemart.operators.dimensions import CatalogDimensions
from pricemart.operators.facts import DayLoad, date_rows, load_days
from pricemart.operators.quality import ConstraintViolation
from pricemart.schemas import REPORT_TOTALS, STAR_TABLES

FACTS = "fact_price_history"
TOTALS = "report_totals"
#: Tables with a folder per day and load.
PARTITIONS = {FACTS: ["date_id", "load_id"], TOTALS: ["date_id", "load_id"]}
TABLES = {**STAR_TABLES, TOTALS: REPORT_TOTALS}
#: Tables whose rows show once their load is committed.
LOADED = ("dim_date", FACTS, TOTALS)
LOAD_ID = StructType().add("load_id", StringType())
_FOLDER = StructType().add("date_id", DateType()).add("load_id", StringType())
COMMITS = StructType().add("load_id", StringType()).add("batch", StringType()).add("replaced", ArrayType(_FOLDER))
LOAD_COUNTS = (
    "load_id string, date_id date, inserted long, skipped long, duplicates long, rejected boolean, "
    "n_null_price long, sum_cents long, n_on_sale long"
)


class ObservationLoad:
    """One load of observations, step by step; nothing of it is visible before ``commit``."""

    def __init__(self, warehouse: Warehouse, days: DayLoad, run_dates: DataFrame | None, batch: str | None = None):
        self.warehouse = warehouse
        self.days = days
        self.run_dates = run_dates
        self.batch = batch
        self.load_id = uuid.uuid4().hex

    @cached_property
    def metrics(self) -> DataFrame:
        """Per day of the batch: inserted, skipped, duplicates and whether it is rejected."""
        return materialise(self.days.metrics)

    def require_prices(self) -> None:
        """Raise ``ConstraintViolation`` if any day of the batch is rejected."""
        days = [str(row[0]) for row in self.metrics.where("rejected").select("date_id").orderBy("date_id").collect()]
        if days:
            raise ConstraintViolation(f"catalogued SKUs without a price on {', '.join(days)}")

    def write_dates(self) -> None:
        days = self.metrics.where(~F.col("rejected")).select("date_id")
        if self.run_dates is not None:
            rejected = self.metrics.where(F.col("rejected")).select("date_id")
            days = days.unionByName(self.run_dates.select("date_id").join(rejected, "date_id", "left_anti"))
        self.warehouse._append("dim_date", date_rows(days, self.warehouse.table("dim_date")), self.load_id)

    def write_facts(self) -> None:
        self.warehouse._append(FACTS, self.days.facts, self.load_id)

    def commit(self) -> DataFrame:
        """Store the counts, make the load visible, and return the counts."""
        counts = self.metrics.withColumn("load_id", F.lit(self.load_id))
        counts.coalesce(1).write.mode("append").parquet(self.warehouse.path("load_counts"))
        self.warehouse.commit(self.load_id, batch=self.batch)
        return self.metrics


class Warehouse:
    """Path-based star-schema tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Loads that this object wrote facts for.
        self.own_loads: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- tables --------------------------------------------------------------------------

    def create_tables(self) -> None:
        """Create each star table with its declared schema if it does not exist yet.

        ``mode('ignore')`` leaves an existing table exactly as it is.
        """
        for name, schema in {**TABLES, "commits": COMMITS}.items():
            empty = self.spark.createDataFrame([], schema)
            if name in LOADED:
                empty = empty.withColumn("load_id", F.lit(""))
            writer = empty.write.mode("ignore")
            if name in PARTITIONS:
                writer = writer.partitionBy(*PARTITIONS[name])
            writer.parquet(self.path(name))

    def table(self, name: str, days: list[dt.date] | None = None) -> DataFrame:
        """A star table read back by its declared schema, without rows of unfinished loads.

        With ``days``, only the folders of these days are listed and read (tables by day only).
        """
        schema = TABLES[name]
        if name not in LOADED:
            return self.spark.read.schema(schema).parquet(self.path(name))
        # Commits are listed first: what is committed later stays out of sight as a whole.
        commits = self.commits()
        return self.visible(name, self.stored_rows(name, days), commits).select(*schema.fieldNames())

    def commits(self) -> DataFrame:
        return self.spark.read.schema(COMMITS).parquet(self.path("commits"))

    def stored_rows(self, name: str, days: list[dt.date] | None = None) -> DataFrame:
        """All rows of a loaded table with their ``load_id``, unfinished loads included."""
        reader = self.spark.read.schema(StructType([*TABLES[name].fields, *LOAD_ID.fields]))
        if days is None:
            return reader.parquet(self.path(name))
        folders = ",".join(f"date_id={day}" for day in sorted(days))
        try:
            return reader.option("basePath", self.path(name)).parquet(f"{self.path(name)}/{{{folders}}}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return reader.parquet(self.path(name)).where(F.lit(False))

    @staticmethod
    def visible(name: str, rows: DataFrame, commits: DataFrame) -> DataFrame:
        """The rows of committed loads, without those that a later commit replaced."""
        rows = rows.join(commits.select("load_id"), "load_id", "left_semi")
        if name in PARTITIONS:
            rows = rows.join(commits.select(F.inline("replaced")), ["date_id", "load_id"], "left_anti")
        return rows

    def load_counts(self) -> DataFrame:
        """What every committed load reported: per load and day, its counts and its rejection."""
        commits = self.commits()
        counts = self.spark.read.schema(LOAD_COUNTS).parquet(self.path("load_counts"))
        return counts.join(commits.select("load_id", "batch"), "load_id")

    def commit(self, load_id: str, batch: str | None = None, replaced: list[tuple[dt.date, str]] | None = None) -> None:
        """Make a load visible, and the folders of facts that it replaces invisible, in one step."""
        row = self.spark.createDataFrame([(load_id, batch, replaced or [])], COMMITS)
        row.coalesce(1).write.mode("append").parquet(self.path("commits"))

    def _append(self, name: str, rows: DataFrame, load_id: str | None = None) -> None:
        rows = rows.select(*STAR_TABLES[name].fieldNames())
        if name in LOADED:
            self.own_loads.add(load_id)
            rows = rows.withColumn("load_id", F.lit(load_id))
        writer = rows.write.mode("append")
        if name in PARTITIONS:
            # Rebalance lets adaptive execution split a heavy day over several writers and
            # pack light days together, instead of one task per day.
            rows = rows.hint("rebalance", "date_id")
            writer = rows.write.mode("append").partitionBy(*PARTITIONS[name])
        writer.parquet(self.path(name))

    def row_counts(self) -> DataFrame:
        """(table_name, n_rows) of the five tables, read back from disk."""
        parts = [
            self.table(name).agg(F.count("*").cast("bigint").alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows"
            )
            for name in STAR_TABLES
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    # -- catalog -------------------------------------------------------------------------

    def load_catalog(self, lines: DataFrame, rejects_path: str | None = None) -> CatalogDimensions:
        """Insert unseen brands, category pairs and SKUs of ``lines``; never update.

        Returns the dimensions as they stand after the load. Lines with an unreadable list
        price are appended to ``rejects_path`` when given.
        """
        dims = CatalogDimensions(
            lines,
            existing_brands=self.table("dim_brand"),
            existing_categories=self.table("dim_category"),
            existing_products=self.table("dim_product"),
        )
        new_brands = materialise(dims.new_brands)
        new_categories = materialise(dims.new_categories)
        new_products = materialise(dims.new_products)
        if rejects_path:
            dims.rejected.write.mode("append").parquet(rejects_path)
        self._append("dim_brand", new_brands)
        self._append("dim_category", new_categories)
        self._append("dim_product", new_products)
        return CatalogDimensions(
            lines,
            existing_brands=self.table("dim_brand"),
            existing_categories=self.table("dim_category"),
            existing_products=self.table("dim_product"),
        )

    # -- observations --------------------------------------------------------------------

    def load_observations(
        self,
        observations: DataFrame,
        run_dates: DataFrame | None = None,
        batch: str | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Load observations one batch per day; returns per-day counts.

        Existing facts count as duplicates, so a rerun inserts nothing. ``run_dates``
        (column ``date_id``) adds date rows for requested days without observations. A load
        named by ``batch`` happens once: if that name is committed, its counts are returned.
        With ``strict``, a day that would be rejected raises ``ConstraintViolation`` before
        anything is written.
        """
        if batch is not None:
            done = self.commits().where(F.col("batch") == batch).select("load_id").first()
            if done:
                return self.load_counts().where(F.col("load_id") == done[0]).drop("load_id", "batch")
        load = self.begin_load(observations, run_dates, batch)
        if strict:
            load.require_prices()
        load.write_dates()
        load.write_facts()
        return load.commit()

    def begin_load(
        self, observations: DataFrame, run_dates: DataFrame | None = None, batch: str | None = None
    ) -> ObservationLoad:
        """Decide what a load of ``observations`` adds, and write nothing yet.

        Earlier facts are read from the folders of the batch's own days; a calendar bounds
        their number. The tagged digest is checkpointed after the lookup of existing facts, so
        facts and counts are cheap reads of one evaluation.
        """
        days = [row[0] for row in observations.select("date_id").distinct().collect()]
        products, facts = self.table("dim_product"), self.table(FACTS, days)
        return ObservationLoad(self, load_days(observations, products, facts, materialise_digest=True), run_dates, batch)

    def add_dates(self, days: DataFrame) -> DataFrame:
        """Append calendar rows for the distinct ``date_id`` of ``days`` not yet present.

        Returns the rows that were added.
        """
        new_dates = materialise(date_rows(days, self.table("dim_date")))
        load_id = uuid.uuid4().hex
        self._append("dim_date", new_dates, load_id)
        self.commit(load_id)
        return new_dates

    def append_loaded(self, facts: DataFrame, dates: DataFrame) -> None:
        """Append already-validated fact and date rows as one load."""
        load_id = uuid.uuid4().hex
        self._append("dim_date", date_rows(dates, self.table("dim_date")), load_id)
        self._append(FACTS, facts, load_id)
        self.commit(load_id)

    def facts_with_sku(self) -> DataFrame:
        """The fact table with each fact's SKU."""
        return self.table(FACTS).join(
            self.table("dim_product").select("product_id", "sku"), "product_id"
        )
