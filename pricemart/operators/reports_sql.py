"""Reference SQL (DuckDB) for the reports in ``reports``, over the raw feeds as views."""

from pricemart.functions.numeric import HALF_EVEN, HALF_UP, sql_round_ratio as rr
from pricemart.operators.star_sql import STAR_CTES

CENTS = "CAST(round(price * 100) AS BIGINT)"

PRICE_WIDE_SQL = STAR_CTES + """
SELECT date_id, price, in_stock, on_sale, sku, product_name, list_price, brand_name,
       category, subcategory
FROM wide
"""

HISTORY_SUMMARY_SQL = STAR_CTES + """
SELECT count(*) AS n_observations, count(DISTINCT sku) AS n_products,
       count(DISTINCT date_id) AS n_days
FROM wide
"""

LATEST_SNAPSHOT_SQL = STAR_CTES + """
SELECT sku, product_name, brand_name, category, subcategory, price, in_stock, on_sale, date_id
FROM wide
WHERE date_id = (SELECT max(date_id) FROM facts)
ORDER BY category, price DESC, sku
"""

PRICE_MOVERS_SQL = STAR_CTES + f"""
, ends AS (
    SELECT sku, product_name,
           arg_min(price, date_id) AS first_price,
           arg_max(price, date_id) AS last_price
    FROM wide GROUP BY sku, product_name
)
SELECT sku, product_name, first_price, last_price,
       CAST(last_price - first_price AS DOUBLE) AS abs_change,
       {rr('100 * round((last_price - first_price) * 100)', 'round(first_price * 100)', 1, HALF_UP)}
           AS pct_change
FROM ends
ORDER BY abs(last_price - first_price) DESC, sku
LIMIT 15
"""

CATEGORY_PRICE_PROMO_SQL = STAR_CTES + f"""
, g AS (
    SELECT category, subcategory, count(DISTINCT sku) AS n_products, count(*) AS n,
           sum({CENTS}) AS s, count(*) FILTER (WHERE on_sale) AS n_on
    FROM wide GROUP BY category, subcategory
)
SELECT category, subcategory, n_products,
       {rr('s', 'n * 100', 2, HALF_UP)} AS avg_price,
       {rr('100 * n_on', 'n', 1, HALF_UP)} AS pct_observations_on_sale
FROM g
ORDER BY pct_observations_on_sale DESC, category, subcategory
"""

BRAND_STOCKOUT_SQL = STAR_CTES + f"""
, g AS (
    SELECT brand_name, count(*) AS n, count(*) FILTER (WHERE NOT in_stock) AS n_out
    FROM wide GROUP BY brand_name
)
SELECT brand_name, {rr('100 * n_out', 'n', 1, HALF_UP)} AS stockout_rate_pct,
       n AS observations
FROM g
ORDER BY stockout_rate_pct DESC, brand_name
"""

DAILY_PRICE_TREND_SQL = STAR_CTES + f"""
, g AS (
    SELECT date_id, count(*) AS n, sum({CENTS}) AS s, count(*) FILTER (WHERE on_sale) AS n_on
    FROM facts GROUP BY date_id
)
SELECT date_id, {rr('s', 'n * 100', 2, HALF_UP)} AS avg_price,
       {rr('100 * n_on', 'n', 1, HALF_UP)} AS pct_on_sale
FROM g ORDER BY date_id
"""

PRICE_TREND_SQL = STAR_CTES + f"""
, g AS (
    SELECT date_id, count(*) AS n, sum({CENTS}) AS s, count(*) FILTER (WHERE on_sale) AS n_on
    FROM wide GROUP BY date_id
)
SELECT date_id, {rr('s', 'n * 100', 2, HALF_EVEN)} AS avg_price,
       {rr('100 * n_on', 'n', 2, HALF_EVEN)} AS pct_on_sale
FROM g ORDER BY date_id
"""

PRICE_VOLATILITY_SQL = STAR_CTES + """
, g AS (
    SELECT sku, product_name, avg(CAST(price AS DOUBLE)) AS mean,
           stddev_samp(CAST(price AS DOUBLE)) AS std,
           CAST(min(price) AS DOUBLE) AS min, CAST(max(price) AS DOUBLE) AS max
    FROM wide GROUP BY sku, product_name
)
SELECT sku, product_name, mean, std, min, max,
       CASE WHEN std IS NULL OR mean = 0 THEN NULL
            ELSE round_even(std / mean * 100, 1) END AS volatility_pct
FROM g
ORDER BY volatility_pct DESC NULLS LAST, sku
"""

PROMO_INTENSITY_SQL = STAR_CTES + f"""
, g AS (
    SELECT category, subcategory, count(*) AS n, count(*) FILTER (WHERE on_sale) AS n_on
    FROM wide GROUP BY category, subcategory
)
SELECT category, subcategory, {rr('100 * n_on', 'n', 1, HALF_EVEN)} AS pct_on_sale
FROM g ORDER BY pct_on_sale DESC, category, subcategory
"""

STOCKOUT_BY_BRAND_SQL = STAR_CTES + f"""
, g AS (
    SELECT brand_name, count(*) AS n, count(*) FILTER (WHERE NOT in_stock) AS n_out
    FROM wide GROUP BY brand_name
)
SELECT brand_name, {rr('100 * n_out', 'n', 1, HALF_EVEN)} AS stockout_rate_pct
FROM g ORDER BY stockout_rate_pct DESC, brand_name
"""

PRICE_DRIFT_SQL = STAR_CTES + f"""
, d AS (SELECT date_id, sum({CENTS}) AS s, count(*) AS n FROM facts GROUP BY date_id),
b AS (SELECT min(date_id) AS first_date, max(date_id) AS last_date FROM d),
e AS (
    SELECT b.first_date, b.last_date, f.s AS fs, f.n AS fn, l.s AS ls, l.n AS ln
    FROM b JOIN d f ON f.date_id = b.first_date JOIN d l ON l.date_id = b.last_date
)
SELECT first_date, last_date,
       CAST(fs AS DOUBLE) / (fn * 100.0) AS first_avg_price,
       CAST(ls AS DOUBLE) / (ln * 100.0) AS last_avg_price,
       {rr('(ls * fn - fs * ln) * 100', 'ln * fs', 1, HALF_EVEN)} AS drift_pct
FROM e
"""

PROMO_VS_CATALOG_AVERAGE_SQL = STAR_CTES + f"""
, g AS (
    SELECT category, subcategory, count(*) AS n, count(*) FILTER (WHERE on_sale) AS a
    FROM wide GROUP BY category, subcategory
),
t AS (SELECT sum(n) AS bn, sum(a) AS ba FROM g)
SELECT category, subcategory,
       {rr('100 * a', 'n', 1, HALF_EVEN)} AS pct_on_sale,
       {rr('100 * ba', 'bn', 1, HALF_EVEN)} AS catalog_pct_on_sale,
       {rr('(a * bn - ba * n) * 100', 'n * bn', 1, HALF_EVEN)} AS excess_pct
FROM g, t
ORDER BY excess_pct DESC, category, subcategory
"""

REPEATED_STOCKOUT_SKUS_SQL = STAR_CTES + f"""
, g AS (
    SELECT sku, product_name, brand_name, count(*) FILTER (WHERE NOT in_stock) AS stockout_days,
           count(*) AS observed_days
    FROM wide GROUP BY sku, product_name, brand_name
)
SELECT sku, product_name, brand_name, stockout_days, observed_days,
       {rr('100 * stockout_days', 'observed_days', 1, HALF_EVEN)} AS stockout_rate_pct
FROM g WHERE stockout_days >= 3
ORDER BY stockout_days DESC, sku
"""

VOLATILE_PROMOTED_SUBCATEGORIES_SQL = STAR_CTES + f"""
, v AS (
    SELECT sku, category, subcategory,
           CASE WHEN avg(CAST(price AS DOUBLE)) = 0 THEN NULL
                ELSE stddev_samp(CAST(price AS DOUBLE)) / avg(CAST(price AS DOUBLE)) * 100
           END AS vol,
           count(*) AS n, count(*) FILTER (WHERE on_sale) AS n_on
    FROM wide GROUP BY sku, category, subcategory
)
SELECT category, subcategory, count(*) AS n_skus,
       round_even(avg(vol), 1) AS avg_volatility_pct,
       {rr('100 * sum(n_on)', 'sum(n)', 1, HALF_EVEN)} AS pct_on_sale
FROM v GROUP BY category, subcategory
ORDER BY avg_volatility_pct DESC NULLS LAST, category, subcategory
"""

PRICE_FLOOR_BREACHES_SQL = STAR_CTES + f"""
SELECT sku, date_id, price, list_price, on_sale,
       {rr('100 * round(price * 100)', 'round(list_price * 100)', 1, HALF_EVEN)} AS ratio_pct
FROM wide
WHERE list_price IS NOT NULL AND list_price <> 0 AND price < list_price * 0.80
"""

LATEST_PRICE_PER_PRODUCT_SQL = STAR_CTES + """
SELECT sku, product_name, category, subcategory, date_id, price, in_stock, on_sale,
       CAST((SELECT max(date_id) FROM facts) - date_id AS INTEGER) AS days_behind
FROM wide
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY date_id DESC) = 1
"""

CATEGORY_DAILY_TREND_SQL = STAR_CTES + f"""
, g AS (
    SELECT category, subcategory, date_id, count(*) AS n, sum({CENTS}) AS s,
           count(*) FILTER (WHERE on_sale) AS n_on, count(*) FILTER (WHERE NOT in_stock) AS n_out
    FROM wide GROUP BY category, subcategory, date_id
)
SELECT category, subcategory, date_id, n AS n_obs,
       {rr('s', 'n * 100', 2, HALF_EVEN)} AS avg_price,
       {rr('100 * n_on', 'n', 2, HALF_EVEN)} AS pct_on_sale,
       {rr('100 * n_out', 'n', 2, HALF_EVEN)} AS pct_out_of_stock
FROM g
"""

BRAND_DAILY_AVAILABILITY_SQL = STAR_CTES + f"""
, g AS (
    SELECT brand_name, date_id, count(*) AS n, count(*) FILTER (WHERE NOT in_stock) AS n_out
    FROM wide GROUP BY brand_name, date_id
)
SELECT brand_name, date_id, n AS n_obs, n_out,
       {rr('100 * n_out', 'n', 2, HALF_EVEN)} AS pct_out_of_stock
FROM g
"""

WEEKLY_PRICE_INDEX_SQL = STAR_CTES + f"""
, g AS (
    SELECT category, subcategory, CAST(date_trunc('week', date_id) AS DATE) AS week_start,
           count(*) AS n, sum({CENTS}) AS pc, sum(CAST(round(list_price * 100) AS BIGINT)) AS lc,
           count(*) FILTER (WHERE on_sale) AS n_on
    FROM wide WHERE list_price IS NOT NULL AND list_price > 0
    GROUP BY category, subcategory, week_start
)
SELECT category, subcategory, week_start, n AS n_obs,
       {rr('100 * pc', 'lc', 1, HALF_EVEN)} AS price_index_pct,
       {rr('100 * n_on', 'n', 1, HALF_EVEN)} AS pct_on_sale
FROM g
"""
