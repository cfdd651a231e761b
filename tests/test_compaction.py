"""Compaction of the fact table: broken-off runs, readers in between, reruns and later loads."""

import tempfile

import pytest
from pyspark.sql import functions as F

from pricemart.operators.quality import ConstraintViolation
from pricemart.plans.compaction import Compaction, compact_facts, fact_files
from pricemart.plans.warehouse import FACTS, Warehouse
from tests import fixtures


@pytest.fixture
def loaded(spark):
    """Three loads that leave up to three files for a day."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pricemart-compaction-"))
    wh.create_tables()
    wh.load_catalog(fixtures.catalog_lines(spark))
    for rest in range(3):
        wh.load_observations(fixtures.observations(spark).where(F.col("seq") % 3 == rest))
    return wh


def facts(wh):
    return sorted(wh.table(FACTS).collect())


def files(wh):
    return {str(r.date_id): r.n for r in fact_files(wh).groupBy("date_id").agg(F.count("*").alias("n")).collect()}


def test_compaction_changes_no_fact(loaded):
    before = facts(loaded)
    assert max(files(loaded).values()) == 3
    assert compact_facts(loaded) == 3
    assert facts(loaded) == before
    assert set(files(loaded).values()) == {1}
    on_disk = loaded.spark.read.parquet(loaded.path(FACTS)).select("_metadata.file_path").distinct().count()
    assert on_disk == 3
    assert compact_facts(loaded) == 0  # nothing is left to rewrite
    again = loaded.load_observations(fixtures.observations(loaded.spark)).collect()
    assert sum(r.inserted for r in again) == 0 and facts(loaded) == before


def test_breaking_off_before_and_after_the_swap(loaded):
    before = facts(loaded)
    early_reader = loaded.table(FACTS)
    first = Compaction(loaded)
    first.write()  # breaks off here
    assert facts(loaded) == before and max(files(loaded).values()) == 3
    second = Compaction(loaded)
    second.write()
    second.commit()  # breaks off before the old files are removed
    assert sorted(early_reader.collect()) == before
    assert facts(loaded) == before and set(files(loaded).values()) == {1}
    assert compact_facts(loaded) == 0


def test_large_days_keep_several_files(loaded):
    before = facts(loaded)
    size = fact_files(loaded).groupBy("date_id").agg(F.sum("n_bytes").alias("n")).agg(F.max("n")).first()[0]
    compact_facts(loaded, target_bytes=size // 2)
    assert facts(loaded) == before and max(files(loaded).values()) <= 6


def test_loads_list_the_folders_of_their_days_only(loaded):
    day = fixtures.observations(loaded.spark).where("seq = 7").first()["date_id"]
    listed = loaded.stored_rows(FACTS, [day]).inputFiles()
    assert listed and all(f"date_id={day}" in file for file in listed)
    assert loaded.table(FACTS, [day.replace(year=1999)]).count() == 0


def test_a_strict_load_raises_before_it_writes(loaded):
    stored = [loaded.spark.read.parquet(loaded.path(name)).count() for name in (FACTS, "dim_date", "load_counts", "commits")]
    bad = fixtures.observations(
        loaded.spark, [(20, "KET1", "2024-04-02", None, True, False), (21, "KET2", "2024-04-03", "5.00", True, False)]
    )
    with pytest.raises(ConstraintViolation, match="2024-04-02"):
        loaded.load_observations(bad, strict=True)
    assert stored == [loaded.spark.read.parquet(loaded.path(name)).count() for name in (FACTS, "dim_date", "load_counts", "commits")]
