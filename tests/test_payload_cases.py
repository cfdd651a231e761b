"""Search, price and provider payload cases. Every response body here is made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from pricemart.sources.payloads import response_rejects
from pricemart.operators import catalog
from pricemart.schemas import PRICE_RESPONSES, SEARCH_RESPONSES
from pricemart.sources import payloads

FETCHED = dt.datetime(2024, 4, 1, 8, 0, 0)
DAY = dt.date(2024, 4, 1)


def search_df(spark, responses):
    rows = [(i + 1, term, i + 1, status, body, FETCHED) for i, (term, status, body) in enumerate(responses)]
    return spark.createDataFrame(rows, SEARCH_RESPONSES)


def body(*products):
    return json.dumps({"from": 1, "to": len(products), "total": len(products), "products": list(products)})


def node(name):
    return {"id": "c", "name": name}


def product(sku, price=10.0, path=None, **extra):
    p = {"sku": sku, "name": f"Item {sku}", "salePrice": price, "regularPrice": price + 1, "manufacturer": "Acme"}
    if path is not None:
        p["categoryPath"] = path
    p.update(extra)
    return p


def seeded(spark, responses):
    hits = payloads.search_hits(search_df(spark, responses))
    return {r.sku: r for r in catalog.seed_catalog(hits, DAY).collect()}


def test_category_path_levels(spark):
    rows = seeded(
        spark,
        [
            (
                "desk lamp",
                200,
                body(
                    product("A", path=[node("Root"), node("Home"), node("Lighting"), node("Lamps")]),
                    product("B", path=[node("Root"), node("Home")]),
                    product("C", path=[node("Root"), {}]),
                    product("D"),
                ),
            )
        ],
    )
    assert (rows["A"].category, rows["A"].subcategory) == ("Home", "Lamps")
    assert (rows["B"].category, rows["B"].subcategory) == ("Home", "Home")
    assert (rows["C"].category, rows["C"].subcategory) == ("Root", "Root")
    assert (rows["D"].category, rows["D"].subcategory) == ("Sporting Goods", "Desk Lamp")


def test_unusable_hits_are_dropped_and_numbers_read_as_digits(spark):
    missing_sku = product("X")
    del missing_sku["sku"]
    no_price = product("Y")
    del no_price["salePrice"]
    rows = seeded(
        spark,
        [("golf", 200, body(product("Z", price=0), no_price, product(""), missing_sku, product(500000096)))],
    )
    assert set(rows) == {"500000096"}


def test_unpriced_first_hit_does_not_claim_its_sku(spark):
    rows = seeded(
        spark,
        [
            ("a", 200, body(product("S", price=0))),
            ("b", 200, body(product("S", price=20.0, manufacturer="Second"))),
            ("c", 200, body(product("S", price=30.0, manufacturer="Third"))),
        ],
    )
    assert rows["S"].brand == "Second"


def test_defaults(spark):
    long_name = "N" * 130
    rows = seeded(spark, [("t", 200, body(product("P", price=12.5, manufacturer="", regularPrice=0, name=long_name)))])
    assert rows["P"].brand == "Unknown"
    assert rows["P"].list_price == 12.5
    assert len(rows["P"].product_name) == 120
    assert rows["P"].first_seen == DAY


def test_failed_responses_yield_nothing_and_do_not_affect_others(spark):
    df = search_df(
        spark,
        [
            ("a", 500, json.dumps({"error": "boom"})),
            ("b", 200, '{"products": [{"sku": "1", "salePrice": 2'),
            ("c", 200, body()),
            ("d", 200, None),
            ("e", None, body(product("K"))),
            ("f", 200, body(product("OK"))),
        ],
    )
    assert [r.sku for r in payloads.search_hits(df).collect()] == ["OK"]
    reasons = {r.response_id: r.reason for r in payloads.response_rejects(df, "search").collect()}
    assert reasons == {1: "http_status", 2: "bad_json", 3: "no_products", 4: "bad_json", 5: "http_status"}


def price_df(spark, bodies):
    rows = [(i + 1, "TK-1", DAY, 200, b, FETCHED) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PRICE_RESPONSES)


def test_price_response_takes_first_product_and_requested_sku(spark):
    df = price_df(
        spark,
        [
            json.dumps({"products": [{"sku": 999, "salePrice": 12.345}, {"sku": 1, "salePrice": 1.0}]}),
            json.dumps({"products": [{"sku": 1, "onSale": True, "onlineAvailability": True}]}),
        ],
    )
    rows = {r.response_id: r for r in payloads.price_observations(df).collect()}
    assert rows[1].sku == "TK-1"
    assert rows[1].price == Decimal("12.35")
    assert (rows[1].in_stock, rows[1].on_sale) == (False, False)
    assert rows[2].price is None and rows[2].in_stock and rows[2].on_sale


def test_provider_availability_is_exact(spark):
    df = price_df(
        spark,
        [
            json.dumps({"sku": "TK-1", "price": 5.5, "availability": "InStock"}),
            json.dumps({"sku": "TK-1", "price": 5.5, "availability": "instock", "onSale": True}),
            json.dumps([1, 2]),
        ],
    )
    rows = {r.response_id: r for r in payloads.provider_observations(df).collect()}
    assert rows[1].in_stock is True and rows[1].on_sale is False
    assert rows[2].in_stock is False and rows[2].on_sale is True
    assert 3 not in rows


def test_a_body_is_one_json_value_alone(spark):
    """Made-up bodies: text after the value is an error, a repeated key is not."""
    good = '{"products":[{"sku":1,"salePrice":2.5}],"total":1,"total":2}'
    bodies = [good, good + " tail", good + "," + good, "", '{"products":[{"sku":1']
    rows = [(i, "1", None, 200, body, None) for i, body in enumerate(bodies)]
    responses = spark.createDataFrame(rows, "response_id long, sku string, date_id date, status int, body string, fetched_at timestamp")
    for kind in ("search", "price", "provider"):
        found = {r["response_id"]: r["reason"] for r in response_rejects(responses, kind).collect()}
        assert found == {i: "bad_json" for i in range(1, 5)}
