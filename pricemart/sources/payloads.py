"""Landed provider responses to rows: search hits, price observations, generic provider rows.

A response *fails* when its HTTP status is missing or at least 400, or its body is missing or
not valid JSON. Failed responses yield no row and are listed with their reason; one bad
response never affects another. Bodies are parsed once into a VARIANT and fields are read
with ``try_variant_get``, so a SKU sent as a JSON number reads as its digits and a field of
an unexpected type reads as null instead of failing the job. Numbers keep their exact
decimal text in a VARIANT, so prices round to cents from the digits that were sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.schemas import MONEY

_BODY = "_body"


def _http_failed() -> Column:
    return F.col("status").isNull() | (F.col("status") >= 400)


def _with_body(responses: DataFrame) -> DataFrame:
    """Parse bodies; null where a body is not one JSON value alone.

    The parser ignores what follows a value, so a body must also be valid as the only element
    of a list and as a field of an object: no text that ends one can end the other, too. Of
    repeated keys the last counts, which the session must allow.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    in_list = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"body":'), F.col("body"), F.lit("}")))
    elements = F.try_variant_get(in_list, "$", "array<variant>")
    return responses.withColumn(_BODY, F.when(in_object.isNotNull() & (F.size(elements) == 1), elements[0]))


def _products(body: Column) -> Column:
    return F.try_variant_get(body, "$.products", "array<variant>")


def _is_object(body: Column) -> Column:
    return F.try_variant_get(body, "$", "map<string,variant>").isNotNull()


def _reason(kind: str) -> Column:
    body = F.col(_BODY)
    reason = F.when(_http_failed(), F.lit("http_status")).when(
        body.isNull(), F.lit("bad_json")
    )
    if kind == "provider":
        reason = reason.when(~_is_object(body), F.lit("bad_json"))
    else:
        products = _products(body)
        reason = reason.when(
            products.isNull() | (F.size(products) == 0), F.lit("no_products")
        )
    return reason


def response_rejects(responses: DataFrame, kind: str) -> DataFrame:
    """Responses that yield no row: response_id, status, reason.

    ``kind`` is ``search``, ``price`` or ``provider``; only search and price responses can be
    rejected for an empty ``products`` list.
    """
    return (
        _with_body(responses)
        .withColumn("reason", _reason(kind))
        .where(F.col("reason").isNotNull())
        .select("response_id", "status", "reason")
    )


def search_hits(responses: DataFrame) -> DataFrame:
    """One row per product of every search response that did not fail.

    Columns: response_id, term, term_seq, pos (0-based), sku, name, sale_price,
    regular_price, manufacturer, category_names (node names in order, null for a node
    without a name; null when the path is missing).
    """
    ok = _with_body(responses).where(~_http_failed() & F.col(_BODY).isNotNull())
    exploded = ok.select(
        "response_id", "term", "term_seq", F.posexplode(_products(F.col(_BODY))).alias("pos", "p")
    )
    p = F.col("p")
    path = F.try_variant_get(p, "$.categoryPath", "array<variant>")
    return exploded.select(
        "response_id",
        "term",
        "term_seq",
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get(p, "$.sku", "string").alias("sku"),
        F.try_variant_get(p, "$.name", "string").alias("name"),
        F.try_variant_get(p, "$.salePrice", "double").alias("sale_price"),
        F.try_variant_get(p, "$.regularPrice", "double").alias("regular_price"),
        F.try_variant_get(p, "$.manufacturer", "string").alias("manufacturer"),
        F.transform(path, lambda node: F.try_variant_get(node, "$.name", "string")).alias(
            "category_names"
        ),
    )


def price_observations(responses: DataFrame, *further: str) -> DataFrame:
    """Per-SKU price responses to observations from each response's first product.

    The SKU is the requested one, whatever the product names; the price is ``salePrice``
    rounded half away from zero to cents (null when missing); both flags default to false.
    Columns: response_id, sku, date_id, price, in_stock, on_sale, and ``further`` ones of the
    responses.
    """
    body = F.col(_BODY)
    products = _products(body)
    ok = _with_body(responses).where(
        ~_http_failed() & body.isNotNull() & products.isNotNull() & (F.size(products) > 0)
    )
    first = F.get(products, 0)
    return ok.select(
        "response_id",
        "sku",
        "date_id",
        F.try_variant_get(first, "$.salePrice", "decimal(10,2)").cast(MONEY).alias("price"),
        F.coalesce(
            F.try_variant_get(first, "$.onlineAvailability", "boolean"), F.lit(False)
        ).alias("in_stock"),
        F.coalesce(F.try_variant_get(first, "$.onSale", "boolean"), F.lit(False)).alias(
            "on_sale"
        ),
        *further,
    )


def provider_observations(responses: DataFrame) -> DataFrame:
    """Generic-provider responses to observations.

    ``in_stock`` is true only for availability exactly 'InStock'; ``on_sale`` defaults to
    false; a missing price stays null. Columns as ``price_observations``.
    """
    body = F.col(_BODY)
    ok = _with_body(responses).where(~_http_failed() & body.isNotNull() & _is_object(body))
    availability = F.try_variant_get(body, "$.availability", "string")
    return ok.select(
        "response_id",
        "sku",
        "date_id",
        F.try_variant_get(body, "$.price", "decimal(10,2)").cast(MONEY).alias("price"),
        F.coalesce(availability == F.lit("InStock"), F.lit(False)).alias("in_stock"),
        F.coalesce(F.try_variant_get(body, "$.onSale", "boolean"), F.lit(False)).alias(
            "on_sale"
        ),
    )


def payload_rejects(
    search: DataFrame, price: DataFrame, provider: DataFrame
) -> DataFrame:
    """Every landed response that yields no row, across the three response tables."""
    parts = [
        response_rejects(search, "search").withColumn("source", F.lit("search_responses")),
        response_rejects(price, "price").withColumn("source", F.lit("price_responses")),
        response_rejects(provider, "provider").withColumn("source", F.lit("provider_responses")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source", "response_id", "status", "reason")
