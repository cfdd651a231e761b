"""Small hand-made inputs shared by the tests. All rows are invented for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pricemart.schemas import CATALOG_FEED, OBSERVATION

LANDED = dt.datetime(2024, 4, 1, 6, 0, 0)

CATALOG = [
    (1, "KET1", "Alpha Kettle", "Acme", "Kitchen", "Kettles", "100.00"),
    (2, "KET2", "Alpha Kettle", "Acme", "Kitchen", "Kettles", "50.00"),
    (3, "LMP1", "Beta Lamp", "Bolt", "Home", "Lamps", "20.00"),
    (4, "RUG1", "Gamma Rug", "Bolt", "Home", "Rugs", "10.00"),
    (5, "KET1", "Repeated SKU", "Ghost", "Outdoor", "Tents", "1.00"),
    (6, "MAT1", "Never Observed", "Acme", "Home", "Rugs", "5.00"),
]

OBSERVATIONS = [
    (1, "KET1", "2024-03-29", "100.00", True, False),
    (2, "KET2", "2024-03-29", "50.00", True, False),
    (3, "LMP1", "2024-03-29", "0.00", False, True),
    (4, "RUG1", "2024-03-29", "10.02", True, False),
    (5, "KET1", "2024-03-29", "1.00", False, True),
    (6, "ZZ", "2024-03-29", None, True, False),
    (7, "KET1", "2024-03-30", "80.00", True, True),
    (8, "KET2", "2024-03-30", "55.00", False, False),
    (9, "LMP1", "2024-03-30", "20.00", True, False),
    (10, "KET1", "2024-04-01", "90.00", True, False),
    (11, "KET2", "2024-04-01", "60.00", True, False),
]


def catalog_lines(spark: SparkSession, rows=CATALOG) -> DataFrame:
    data = [
        (seq, "catalog_2024-04-01.csv", sku, name, brand, cat, sub, price, "2024-04-01", LANDED)
        for seq, sku, name, brand, cat, sub, price in rows
    ]
    return spark.createDataFrame(data, CATALOG_FEED)


def observations(spark: SparkSession, rows=OBSERVATIONS) -> DataFrame:
    data = [
        (
            seq,
            sku,
            dt.date.fromisoformat(day),
            None if price is None else Decimal(price),
            in_stock,
            on_sale,
        )
        for seq, sku, day, price, in_stock, on_sale in rows
    ]
    return spark.createDataFrame(data, OBSERVATION)
