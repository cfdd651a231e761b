"""Reference SQL (DuckDB) for the load, quality, time-series and payload jobs.

Written over the raw feeds registered as views under their table names, on the common
table expressions of ``star_sql``; tests compare the Spark jobs with it.
"""

from pricemart.functions.numeric import HALF_EVEN
from pricemart.functions.numeric import sql_round_ratio
from pricemart.operators.star_sql import STAR_CTES


def _rr(num: str, den: str, digits: int) -> str:
    return sql_round_ratio(num, den, digits, HALF_EVEN)

RESOLVE_SKU_SQL = STAR_CTES + """
SELECT s.snap_seq, s.sku, s.date_id, s.price, p.product_id, p.product_name
FROM price_snapshots s JOIN products p ON s.sku = p.sku
"""

UNKNOWN_SKUS_SQL = STAR_CTES + """
SELECT date_id, count(*) AS n_skipped, count(DISTINCT sku) AS n_skus
FROM price_snapshots
WHERE sku NOT IN (SELECT sku FROM products)
GROUP BY date_id
"""

_TAGGED = """
, t AS (
    SELECT s.date_id, s.sku, s.price, p.product_id IS NOT NULL AS res
    FROM price_snapshots s LEFT JOIN products p ON s.sku = p.sku
)
"""

LOAD_METRICS_SQL = STAR_CTES + _TAGGED + """
, g AS (
    SELECT date_id,
           count(*) FILTER (WHERE NOT res) AS skipped,
           count(*) FILTER (WHERE res) AS rr,
           count(DISTINCT CASE WHEN res THEN sku END) AS keys,
           coalesce(bool_or(res AND price IS NULL), false) AS rejected
    FROM t GROUP BY date_id
)
SELECT date_id,
       CASE WHEN rejected THEN 0 ELSE keys END AS inserted,
       skipped,
       CASE WHEN rejected THEN 0 ELSE rr - keys END AS duplicates,
       rejected
FROM g
"""

CONSTRAINT_CHECK_SQL = STAR_CTES + _TAGGED + """
SELECT 'dim_product' AS table_name, 'unique_sku' AS rule,
       (SELECT count(*) - count(DISTINCT sku) FROM accepted) AS n_violations
UNION ALL
SELECT 'fact_price_history', 'fk_product', (SELECT count(*) FROM t WHERE NOT res)
UNION ALL
SELECT 'fact_price_history', 'not_null_price', (SELECT count(*) FROM t WHERE res AND price IS NULL)
UNION ALL
SELECT 'fact_price_history', 'unique_product_date',
       (SELECT count(*) - count(DISTINCT (sku, date_id)) FROM t WHERE res)
UNION ALL
SELECT 'fact_price_history', 'rejected_days',
       (SELECT count(DISTINCT date_id) FROM t WHERE res AND price IS NULL)
"""

REJECTED_SNAPSHOT_DAYS_SQL = STAR_CTES + """
, bad AS (
    SELECT s.* FROM price_snapshots s JOIN products p ON s.sku = p.sku WHERE s.price IS NULL
),
g AS (
    SELECT date_id, count(*) AS n_null_price, min(snap_seq) AS first_bad_snap_seq,
           first(sku ORDER BY snap_seq) AS first_bad_sku
    FROM bad GROUP BY date_id
),
n AS (SELECT date_id, count(*) AS n_rows FROM price_snapshots GROUP BY date_id)
SELECT g.date_id, n.n_rows, g.n_null_price, g.first_bad_snap_seq, g.first_bad_sku
FROM g JOIN n ON g.date_id = n.date_id
"""

DUPLICATE_OBSERVATIONS_SQL = STAR_CTES + """
, r AS (SELECT s.* FROM price_snapshots s JOIN products p ON s.sku = p.sku),
g AS (
    SELECT sku, date_id, count(*) AS n_rows,
           count(*) - count(DISTINCT snap_seq) AS n_replays,
           count(DISTINCT price) AS n_distinct_prices,
           first(price ORDER BY snap_seq) AS kept_price,
           min(snap_seq) AS kept_snap_seq
    FROM r GROUP BY sku, date_id
    HAVING count(*) >= 2
)
SELECT sku, date_id, n_rows, n_replays, n_distinct_prices, kept_price, kept_snap_seq,
       (n_distinct_prices > 1 OR (n_distinct_prices = 1 AND kept_price IS NULL)) AS price_changed
FROM g
"""

LATE_ARRIVALS_SQL = """
WITH l AS (
    SELECT *, CAST(CAST(timezone('UTC', landed_at) AS DATE) - date_id AS INTEGER) AS lag
    FROM price_snapshots
)
SELECT date_id,
       count(*) FILTER (WHERE lag >= 2) AS n_late,
       count(*) AS n_rows,
       max(lag) FILTER (WHERE lag >= 2) AS max_lag_days,
       min(landed_at) FILTER (WHERE lag >= 2) AS first_late_landed_at
FROM l GROUP BY date_id
HAVING count(*) FILTER (WHERE lag >= 2) > 0
"""

DIM_ROW_COUNTS_SQL = STAR_CTES + """
SELECT 'dim_brand' AS table_name, (SELECT count(*) FROM brands) AS n_rows
UNION ALL SELECT 'dim_category', (SELECT count(*) FROM cats)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM products)
"""

WAREHOUSE_SETUP_SQL = STAR_CTES + """
SELECT sku, product_name, brand_name, category, subcategory, list_price, first_seen,
       true AS is_active
FROM products
"""

SNAPSHOT_BACKFILL_SQL = STAR_CTES + """
SELECT sku, date_id, price, in_stock, on_sale FROM facts
"""

FACT_IDEMPOTENT_APPEND_SQL = STAR_CTES + """
SELECT sku, date_id, price, in_stock, on_sale, snap_seq FROM facts
"""

DIM_DATE_LOAD_SQL = """
WITH d AS (
    SELECT date_id FROM price_snapshots
    UNION
    SELECT run_date FROM ingest_runs
)
SELECT date_id,
       CAST(day(date_id) AS INTEGER) AS day,
       CAST(month(date_id) AS INTEGER) AS month,
       monthname(date_id) AS month_name,
       CAST(quarter(date_id) AS INTEGER) AS quarter,
       CAST(year(date_id) AS INTEGER) AS year,
       dayname(date_id) AS day_of_week,
       isodow(date_id) >= 6 AS is_weekend
FROM d
"""

STOCKOUT_STREAKS_SQL = STAR_CTES + """
, o AS (
    SELECT sku, date_id,
           date_id - CAST(row_number() OVER (PARTITION BY sku ORDER BY date_id) AS INTEGER) AS grp
    FROM facts WHERE NOT in_stock
)
SELECT sku, min(date_id) AS start_date, max(date_id) AS end_date,
       CAST(max(date_id) - min(date_id) + 1 AS INTEGER) AS n_days
FROM o GROUP BY sku, grp
"""

PRICE_CHANGE_EVENTS_SQL = STAR_CTES + """
, l AS (
    SELECT sku, date_id, price,
           lag(date_id) OVER (PARTITION BY sku ORDER BY date_id) AS prev_date,
           lag(price) OVER (PARTITION BY sku ORDER BY date_id) AS prev_price
    FROM facts
)
SELECT sku, date_id, prev_date, prev_price, price,
       CAST(price - prev_price AS DECIMAL(11,2)) AS change,
       CAST(date_id - prev_date AS INTEGER) AS gap_days
FROM l WHERE prev_price IS NOT NULL AND price <> prev_price
"""

OBSERVATION_GAPS_SQL = STAR_CTES + """
, l AS (
    SELECT sku, date_id,
           date_id - lag(date_id) OVER (PARTITION BY sku ORDER BY date_id) - 1 AS gap
    FROM facts
)
SELECT sku, min(date_id) AS first_date, max(date_id) AS last_date, count(*) AS n_fact_days,
       CAST(max(date_id) - min(date_id) + 1 - count(*) AS BIGINT) AS n_gap_days,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM l GROUP BY sku
"""

HEAVY_HITTER_SKUS_SQL = """
WITH c AS (SELECT sku, count(*) AS n_rows FROM price_snapshots GROUP BY sku),
t AS (SELECT count(*) AS n FROM price_snapshots)
SELECT sku, n_rows, CAST(n_rows AS DOUBLE) / t.n AS share
FROM c, t WHERE n_rows >= 0.01 * t.n
"""

CATALOG_CHANGE_AUDIT_SQL = """
WITH lines AS (
    SELECT line_seq, file_name, sku,
           coalesce(product_name, '') AS product_name, coalesce(brand, '') AS brand,
           coalesce(category, '') AS category, coalesce(subcategory, '') AS subcategory,
           list_price AS list_price_text,
           CASE WHEN list_price IS NULL OR trim(list_price) = '' THEN NULL
                ELSE TRY_CAST(trim(list_price) AS DECIMAL(10,2)) END AS lp
    FROM catalog_feed
    WHERE list_price IS NULL OR trim(list_price) = ''
       OR TRY_CAST(trim(list_price) AS DECIMAL(10,2)) IS NOT NULL
),
k AS (SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY sku ORDER BY line_seq) = 1),
later AS (
    SELECT l.*, k.product_name AS k_name, k.brand AS k_brand, k.category AS k_cat,
           k.subcategory AS k_sub, k.list_price_text AS k_text, k.lp AS k_lp
    FROM lines l JOIN k ON l.sku = k.sku AND l.line_seq <> k.line_seq
)
SELECT sku, line_seq, 'product_name' AS field, k_name AS kept_value, product_name AS ignored_value, file_name
FROM later WHERE product_name <> k_name
UNION ALL
SELECT sku, line_seq, 'brand', k_brand, brand, file_name FROM later WHERE brand <> k_brand
UNION ALL
SELECT sku, line_seq, 'category', k_cat, category, file_name FROM later WHERE category <> k_cat
UNION ALL
SELECT sku, line_seq, 'subcategory', k_sub, subcategory, file_name FROM later WHERE subcategory <> k_sub
UNION ALL
SELECT sku, line_seq, 'list_price', k_text, list_price_text, file_name
FROM later WHERE lp IS DISTINCT FROM k_lp
"""

PRICE_PAYLOAD_NORMALIZE_SQL = """
WITH ok AS (
    SELECT * FROM price_responses
    WHERE status IS NOT NULL AND status < 400 AND body IS NOT NULL AND json_valid(body)
      AND json_type(body, '$.products') = 'ARRAY' AND json_array_length(body, '$.products') > 0
)
SELECT response_id, sku, date_id,
       TRY_CAST(json_extract_string(body, '$.products[0].salePrice') AS DECIMAL(10,2)) AS price,
       coalesce(TRY_CAST(json_extract_string(body, '$.products[0].onlineAvailability') AS BOOLEAN), false) AS in_stock,
       coalesce(TRY_CAST(json_extract_string(body, '$.products[0].onSale') AS BOOLEAN), false) AS on_sale
FROM ok
"""

PROVIDER_PAYLOAD_NORMALIZE_SQL = """
WITH ok AS (
    SELECT * FROM provider_responses
    WHERE status IS NOT NULL AND status < 400 AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT'
)
SELECT response_id, sku, date_id,
       TRY_CAST(json_extract_string(body, '$.price') AS DECIMAL(10,2)) AS price,
       coalesce(json_extract_string(body, '$.availability') = 'InStock', false) AS in_stock,
       coalesce(TRY_CAST(json_extract_string(body, '$.onSale') AS BOOLEAN), false) AS on_sale
FROM ok
"""

SOURCE_PRICE_COMPARISON_SQL = STAR_CTES + """
, api AS (
    SELECT r.response_id, r.sku, r.date_id,
           TRY_CAST(json_extract_string(r.body, '$.products[0].salePrice') AS DECIMAL(10,2)) AS price,
           coalesce(TRY_CAST(json_extract_string(r.body, '$.products[0].onlineAvailability') AS BOOLEAN), false) AS in_stock,
           coalesce(TRY_CAST(json_extract_string(r.body, '$.products[0].onSale') AS BOOLEAN), false) AS on_sale
    FROM price_responses r
    WHERE r.status IS NOT NULL AND r.status < 400 AND r.body IS NOT NULL AND json_valid(r.body)
      AND json_type(r.body, '$.products') = 'ARRAY' AND json_array_length(r.body, '$.products') > 0
),
firsts AS (
    SELECT * FROM api
    WHERE price IS NOT NULL AND sku IN (SELECT sku FROM products)
    QUALIFY row_number() OVER (PARTITION BY sku, date_id ORDER BY response_id) = 1
)
SELECT f.sku, f.date_id, f.price AS snapshot_price, a.price AS api_price,
       CAST(a.price - f.price AS DECIMAL(11,2)) AS diff,
       """ + _rr("100 * round((a.price - f.price) * 100)", "round(f.price * 100)", 1) + """ AS pct_diff,
       (f.in_stock = a.in_stock AND f.on_sale = a.on_sale) AS flags_match
FROM facts f JOIN firsts a ON f.sku = a.sku AND f.date_id = a.date_id
"""

SKU_REPAIR_LOAD_SQL = STAR_CTES + """
, keyed AS (
    SELECT lower(trim(sku, ' ' || chr(9) || chr(10) || chr(13))) AS key, min(sku) AS sku
    FROM products GROUP BY 1 HAVING count(*) = 1
)
SELECT k.sku, s.date_id, s.price, coalesce(s.in_stock, false) AS in_stock,
       coalesce(s.on_sale, false) AS on_sale, s.snap_seq, s.sku AS sent_sku
FROM price_snapshots s
JOIN keyed k ON k.key = lower(trim(s.sku, ' ' || chr(9) || chr(10) || chr(13)))
WHERE s.sku NOT IN (SELECT sku FROM products)
  AND s.price IS NOT NULL
  AND s.date_id NOT IN (SELECT date_id FROM bad_days)
  AND NOT EXISTS (SELECT 1 FROM facts f WHERE f.sku = k.sku AND f.date_id = s.date_id)
QUALIFY row_number() OVER (PARTITION BY k.sku, s.date_id ORDER BY s.snap_seq) = 1
"""

PRODUCT_HISTORY_LOAD_SQL = STAR_CTES + """
, texts AS (
    SELECT a.*, c.landed_at,
           to_json([a.product_name, a.brand, a.category, a.subcategory, a.list_price::VARCHAR]) AS fields
    FROM accepted a JOIN catalog_feed c USING (line_seq)
),
starts AS (
    SELECT * FROM texts
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY sku ORDER BY line_seq)
)
SELECT sku, (row_number() OVER by_line)::INT AS version, product_name, brand, category, subcategory,
       list_price, landed_at AS valid_from, lead(landed_at) OVER by_line AS valid_to,
       lead(landed_at) OVER by_line IS NULL AS is_current
FROM starts
WINDOW by_line AS (PARTITION BY sku ORDER BY line_seq)
"""

STOCK_ALERTS_SQL = STAR_CTES + """
, seen AS (
    SELECT DISTINCT snap_seq, sku, date_id, coalesce(in_stock, false) AS stocked FROM resolved
),
on_time AS (
    SELECT * FROM seen
    QUALIFY date_id >= coalesce(max(date_id) OVER (
        PARTITION BY sku ORDER BY snap_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), date_id)
),
changes AS (
    SELECT *, lag(stocked) OVER (PARTITION BY sku ORDER BY snap_seq) AS before FROM on_time
),
outages AS (
    SELECT *, max(CASE WHEN NOT stocked AND coalesce(before, true) THEN date_id END)
              OVER (PARTITION BY sku ORDER BY snap_seq) AS since
    FROM changes
)
SELECT snap_seq, sku, date_id, CASE WHEN stocked THEN 'back' ELSE 'out' END AS alert,
       CASE WHEN stocked THEN date_diff('day', since, date_id) END::INT AS outage_days
FROM outages
WHERE before IS NOT NULL AND stocked <> before
"""

REPORT_TOTALS_SQL = STAR_CTES + """
, landed AS (
    SELECT snap_seq, min(date_trunc('month', timezone('UTC', landed_at)))::DATE AS month
    FROM resolved WHERE date_id NOT IN (SELECT date_id FROM bad_days) GROUP BY snap_seq
),
months AS (SELECT DISTINCT month AS load_month FROM landed),
grouped AS (
    SELECT l.month, f.price, f.in_stock, f.on_sale, unnest([
        {'report': 'subcategory', 'name': p.category, 'subname': p.subcategory},
        {'report': 'brand', 'name': p.brand_name, 'subname': ''},
        {'report': 'product', 'name': p.sku, 'subname': ''},
        {'report': 'day', 'name': f.date_id::VARCHAR, 'subname': ''}]) AS g
    FROM facts f JOIN products p USING (product_id) JOIN landed l USING (snap_seq)
)
SELECT load_month, g.report, g.name, g.subname, count(*) AS n_facts, avg(price::DOUBLE) AS avg_price,
       stddev_samp(price::DOUBLE) AS std_price, min(price) AS min_price, max(price) AS max_price,
       100.0::DOUBLE * count(*) FILTER (WHERE on_sale) / count(*) AS pct_on_sale,
       100.0::DOUBLE * count(*) FILTER (WHERE NOT in_stock) / count(*) AS pct_out_of_stock
FROM months JOIN grouped ON month <= load_month
GROUP BY load_month, g
"""

PRICE_AS_OF_SQL = """
WITH asked AS (
    SELECT response_id, sku, fetched_at,
           try_cast(json_extract_string(try_cast(body AS JSON), '$.products[0].salePrice') AS DECIMAL(10,2)) AS retailer_price
    FROM price_responses WHERE status < 400
)
SELECT a.response_id, a.sku, a.fetched_at, a.retailer_price, s.date_id AS feed_date, s.price AS feed_price,
       (a.retailer_price - s.price)::DECIMAL(11,2) AS price_gap
FROM asked a LEFT JOIN price_snapshots s ON s.sku = a.sku AND s.price IS NOT NULL AND s.landed_at <= a.fetched_at
WHERE a.retailer_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.response_id ORDER BY s.date_id DESC NULLS LAST, s.snap_seq) = 1
"""

DISCOUNT_DRILLDOWN_SQL = STAR_CTES + """
SELECT CASE grouping(category, subcategory, brand_name)
            WHEN 7 THEN 'catalog' WHEN 3 THEN 'category' WHEN 1 THEN 'subcategory'
            WHEN 6 THEN 'brand' ELSE 'line' END AS level,
       category, subcategory, brand_name, count(DISTINCT sku) AS n_products, count(*) AS n_facts,
       100.0::DOUBLE * count(*) FILTER (WHERE on_sale) / count(*) AS pct_on_sale,
       100.0::DOUBLE * count(*) FILTER (WHERE NOT in_stock) / count(*) AS pct_out_of_stock,
       100.0::DOUBLE * count(*) FILTER (WHERE on_sale)
           / nullif((SELECT count(*) FROM wide WHERE on_sale), 0) AS pct_of_all_on_sale
FROM wide
GROUP BY GROUPING SETS ((), (category), (category, subcategory), (brand_name), (category, subcategory, brand_name))
HAVING count(*) > 0
"""
