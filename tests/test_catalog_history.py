"""Product versions, category prediction and SKU repair on rows made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricemart import jobs
from pricemart.operators.category_model import predict_categories
from pricemart.operators.sku_repair import repairable_observations
from pricemart.plans.product_history import load_product_history, product_versions
from pricemart.plans.warehouse import Warehouse
from pricemart.schemas import CATALOG_FEED
from pricemart.sources import payloads
from tests import fixtures

VERSIONS = [
    (1, "KET1", "Kettle", "Acme", "Kitchen", None, "10.00"),
    (2, "LMP1", "Lamp", "Bolt", "Home", "Lamps", "n/a"),  # unreadable price: no version
    (3, "KET1", "Kettle", "Acme", "Kitchen", "", " 10 "),  # the same values
    (4, "KET1", "Kettle ", "Acme", "Kitchen", "", "10.00"),
    (5, "KET1", "Kettle", "Acme", "Kitchen", "", "10.00"),  # back to the first values
    (6, "KET1", "Kettle", "Acme", "Kitchen", "", ""),
    (7, "LMP1", "Lamp", "Bolt", "Home", "Lamps", None),
]


def lines(spark):
    rows = [(seq, "f.csv", *row, "2024-04-01", dt.datetime(2024, 4, seq)) for seq, *row in VERSIONS]
    return spark.createDataFrame(rows, CATALOG_FEED)


def versions(spark, *loads):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pricemart-history-"))
    wh.create_tables()
    for load in loads:
        load_product_history(wh, load)
    return sorted(tuple(row) for row in product_versions(wh).collect())


def test_versions_do_not_depend_on_how_lines_are_loaded(spark):
    feed = lines(spark)
    once = versions(spark, feed)
    days = [(row[0], row[1], row[2], row[7].day, row[8] and row[8].day, row[9]) for row in once]
    assert days == [
        ("KET1", 1, "Kettle", 1, 4, False), ("KET1", 2, "Kettle ", 4, 5, False), ("KET1", 3, "Kettle", 5, 6, False),
        ("KET1", 4, "Kettle", 6, None, True), ("LMP1", 1, "Lamp", 7, None, True),
    ]
    for cut in (3, 5):
        assert versions(spark, feed.where(F.col("line_seq") <= cut), feed.where(F.col("line_seq") > cut), feed) == once


HITS = "sku string, name string, manufacturer string, term string, category_names array<string>"


def test_a_hits_own_path_never_counts(spark):
    hits = [(f"C{i}", f"Acme club {i}", "Acme", "golf", ["Sports", "Clubs", "Irons"]) for i in range(5)]
    hits += [(f"B{i}", f"Bolt ball {i}", "Bolt", "golf", ["Sports", "Balls"]) for i in range(4)]
    hits += [("X", "Bolt ball", "Bolt", "golf", None), ("Y", None, None, "golf", ["", None])]

    def predicted(path):
        rows = [(*row[:4], path) if row[0] == "B0" else row for row in hits]
        return {r.sku: (r.labelled, r.category, r.subcategory) for r in predict_categories(spark.createDataFrame(rows, HITS)).collect()}

    first = predicted(["Sports", "Balls"])
    assert len(first) == len(hits)
    assert first["X"] == (False, "Balls", "Balls") and first["C1"] == (True, "Clubs", "Irons")
    for path in (["Sports", "Clubs", "Irons"], ["Toys"], None):
        assert predicted(path)["B0"][1:] == first["B0"][1:] == ("Balls", "Balls")
    assert predict_categories(spark.createDataFrame(hits[:1] + hits[-2:], HITS)).where("labelled").count() == 0
    assert predict_categories(spark.createDataFrame(hits[-2:], HITS)).count() == 0


def test_most_categories_are_predicted_right(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    true = {r.sku: (r.category, r.subcategory) for r in jobs.catalog_hierarchy(spark, root).collect()}
    found = [r for r in jobs.category_prediction(spark, root).collect() if r.labelled]
    assert sum(true[r.sku] == (r.category, r.subcategory) for r in found) >= 0.75 * len(found) > 0


def test_sku_repair(spark):
    """KET1 has a twin but for case, so only LMP1 can be told."""
    rows = [*fixtures.CATALOG, (9, "ket1", "Twin", "Acme", "Kitchen", "Kettles", "1.00")]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pricemart-repair-"))
    wh.create_tables()
    wh.load_catalog(fixtures.catalog_lines(spark, rows))
    wh.load_observations(fixtures.observations(spark))
    sent = [
        (20, " KET1", "2024-04-05", "1.00", True, False), (21, "lmp1\t", "2024-04-05", "2.00", None, False),
        (22, "\nLmp1", "2024-04-05", "3.00", True, False), (23, "lmp1", "2024-03-30", "4.00", True, False),
        (24, "ZZ", "2024-04-05", "5.00", True, False), (25, "LMP1", "2024-04-05", "6.00", True, False),
    ]
    found = repairable_observations(fixtures.observations(spark, sent), wh.table("dim_product"))
    assert sorted((r.seq, r.sku, r.sent_sku) for r in found.collect()) == [(21, "LMP1", "lmp1\t"), (22, "LMP1", "\nLmp1"), (23, "LMP1", "lmp1")]
    before = set(wh.table("fact_price_history").collect())
    for _ in range(2):
        wh.load_observations(found.drop("sent_sku"))
        new = set(wh.table("fact_price_history").collect()) - before
        assert before < before | new and [(r.price_obs_id, r.in_stock) for r in new] == [(21, False)]


@pytest.mark.parametrize("body", ['{"price":1}] text', '{"price":1}} text', '{"price":1} text', '{"price":1},{"price":2}', '{"price":1},"a":{}', "", " "])
def test_bodies_that_are_more_than_one_value_are_rejected(spark, body):
    schema = "response_id long, sku string, date_id date, status int, body string"
    responses = spark.createDataFrame([(1, "A", dt.date(2024, 4, 1), 200, body), (2, "A", dt.date(2024, 4, 1), 200, ' {"price":1} ')], schema)
    assert [r.response_id for r in payloads.provider_observations(responses).collect()] == [2]
    assert [(r.response_id, r.reason) for r in payloads.response_rejects(responses, "provider").collect()] == [(1, "bad_json")]
