"""CSV exports: headers, flags as 0/1, one sorted file per small report, empty histories."""

import csv
import glob
import os
import tempfile

from pricemart.operators import reports
from pricemart.operators.star import StarModel
from pricemart.plans.export import export_reports
from tests import fixtures

HEADERS = {
    "powerbi_export.csv": "date_id,price,in_stock,on_sale,sku,product_name,list_price,brand_name,category,subcategory",
    "volatility.csv": "sku,product_name,mean,std,min,max,volatility_pct",
    "promo_by_category.csv": "category,subcategory,pct_on_sale",
    "stockout_by_brand.csv": "brand_name,stockout_rate_pct",
    "price_trend.csv": "date_id,avg_price,pct_on_sale",
}


def read_parts(folder):
    rows = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, newline="", encoding="utf-8") as fh:
            rows.append(list(csv.reader(fh)))
    return rows


def test_exports_of_the_hand_worked_history(spark):
    model = StarModel(fixtures.catalog_lines(spark), fixtures.observations(spark))
    out = tempfile.mkdtemp(prefix="pricemart-export-")
    result = export_reports(spark, model, out)
    files = {r.file_name: (r.n_rows, r.header) for r in result.files.collect()}
    assert {k: v[1] for k, v in files.items()} == HEADERS
    assert files["powerbi_export.csv"][0] == 9
    assert files["volatility.csv"][0] == 4
    trend = read_parts(os.path.join(out, "price_trend.csv"))
    assert len(trend) == 1
    assert trend[0][0] == HEADERS["price_trend.csv"].split(",")
    assert [r[0] for r in trend[0][1:]] == ["2024-03-29", "2024-03-30", "2024-04-01"]
    wide = [row for part in read_parts(os.path.join(out, "powerbi_export.csv")) for row in part[1:]]
    assert {row[2] for row in wide} <= {"0", "1"} and {row[3] for row in wide} <= {"0", "1"}
    assert result.highlights.count() > 0


def test_empty_history_exports_empty_reports(spark):
    empty = fixtures.observations(spark, [])
    model = StarModel(fixtures.catalog_lines(spark), empty)
    out = tempfile.mkdtemp(prefix="pricemart-export-empty-")
    result = export_reports(spark, model, out)
    assert {r.file_name: r.n_rows for r in result.files.collect()} == {name: 0 for name in HEADERS}
    assert result.highlights.count() == 0
    assert reports.price_drift(model).count() == 0
    assert reports.latest_snapshot(model).count() == 0
    assert reports.price_movers(model).count() == 0
