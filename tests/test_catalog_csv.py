"""Catalog CSV files: round trip of awkward text and reading by header name.

Every catalog line here is made up for the tests.
"""

import os
import tempfile

import pytest

from pricemart.schemas import CATALOG_CSV_COLUMNS
from pricemart.sources.catalog_csv import plain_decimal, read_catalog_text, scan_catalog_csv, write_catalog_csv


def test_round_trip_keeps_text_exactly(spark):
    rows = [
        ("S1", '27" stand, black', "Acme", "Bags", "Stand Bags", 99.5, "2024-04-01"),
        ("S2", "  padded name  ", " Kōyō ", "Bags", "Cart, Bags", 1.0, "2024-04-01"),
        ("S3", "", "Nørrebro Links", "Line\nBreak", "X", 10.25, "2024-04-01"),
    ]
    df = spark.createDataFrame(rows, "sku string, product_name string, brand string, category string, subcategory string, list_price double, first_seen string").selectExpr(
        *CATALOG_CSV_COLUMNS[:-1], "to_date(first_seen) AS first_seen"
    )
    path = os.path.join(tempfile.mkdtemp(prefix="pricemart-csv-"), "catalog.csv")
    assert write_catalog_csv(df, path)
    back = sorted(tuple(r) for r in read_catalog_text(spark, path).collect())
    assert back == sorted(
        (sku, name, brand, cat, sub, repr(price), seen) for sku, name, brand, cat, sub, price, seen in rows
    )


def test_empty_catalog_leaves_existing_file(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="pricemart-csv-"), "catalog.csv")
    one = spark.createDataFrame([("S1", "n", "b", "c", "s", 1.5, None)], "sku string, product_name string, brand string, category string, subcategory string, list_price double, first_seen date")
    assert write_catalog_csv(one, path)
    assert not write_catalog_csv(one.limit(0), path)
    assert read_catalog_text(spark, path).count() == 1


def test_scan_selects_columns_by_each_files_header(spark):
    folder = tempfile.mkdtemp(prefix="pricemart-scan-")
    with open(os.path.join(folder, "catalog_2024-04-01.csv"), "w", encoding="utf-8") as fh:
        fh.write("sku,product_name,brand,category,subcategory,list_price,first_seen\n")
        fh.write('A1,"27"" stand, black",Acme,Bags,Stand Bags, 12.50 ,2024-04-01\n')
        fh.write("A2,Plain,,Bags,Stand Bags,,2024-04-01\n")
        fh.write("A3,Bad price,Acme,Bags,Stand Bags,n/a,2024-04-01\n")
    with open(os.path.join(folder, "catalog_2024-04-08.csv"), "w", encoding="utf-8") as fh:
        fh.write("list_price,first_seen,sku,brand,product_name,subcategory,category\n")
        fh.write("1299.00,2024-04-08,B1,Bolt,Reordered,Carts,Bags\n")
        fh.write('"1,299.00",2024-04-08,B2,Bolt,Comma price,Carts,Bags\n')
    rows, rejects = scan_catalog_csv(spark, folder)
    got = {r.sku: r for r in rows.collect()}
    assert set(got) == {"A1", "A2", "B1"}
    assert got["A1"].product_name == '27" stand, black'
    assert str(got["A1"].list_price) == "12.50"
    assert got["A2"].brand == "" and got["A2"].list_price is None
    assert (got["B1"].product_name, got["B1"].category, str(got["B1"].list_price)) == ("Reordered", "Bags", "1299.00")
    assert sorted(r.sku for r in rejects.collect()) == ["A3", "B2"]
    order = [r.sku for r in rows.orderBy("file_name", "line_no").collect()]
    assert order == ["A1", "A2", "B1"]


@pytest.mark.parametrize("width", [20, 40])
def test_scan_reads_wide_files_in_any_order(spark, width):
    folder = tempfile.mkdtemp(prefix="pricemart-wide-")
    line = dict(zip(CATALOG_CSV_COLUMNS, ["W1", "Wide", "Acme", "Bags", "Carts", "12.50", "2024-04-01"]))
    others = {f"extra{i}": f"e{i}" for i in range(width - len(line))}
    for k, cells in enumerate(({**others, **line}, {**line, **others})):
        with open(os.path.join(folder, f"catalog_{k}.csv"), "w", encoding="utf-8") as fh:
            fh.write(",".join(cells) + "\n" + ",".join(cells.values()) + "\n")
    rows, rejects = scan_catalog_csv(spark, folder)
    got = [(r.sku, r.product_name, r.brand, r.category, r.subcategory, str(r.list_price), str(r.first_seen), r.line_no) for r in rows.collect()]
    assert got == [(*line.values(), 1)] * 2 and rejects.count() == 0


def test_scan_needs_every_column(spark):
    folder = tempfile.mkdtemp(prefix="pricemart-lacking-")
    with open(os.path.join(folder, "catalog.csv"), "w", encoding="utf-8") as fh:
        fh.write("sku,product_name,brand,category,list_price,first_seen\nA,b,c,d,1,2024-04-01\n")
    with pytest.raises(ValueError, match="subcategory"):
        scan_catalog_csv(spark, folder)


def test_prices_are_written_without_exponent(spark):
    amounts = spark.createDataFrame([(12345678.0,), (0.0005,), (100.0,), (46.9,), (None,)], "x double")
    assert [r[0] for r in amounts.select(plain_decimal(amounts.x)).collect()] == ["12345678.0", "0.0005", "100.0", "46.9", None]
