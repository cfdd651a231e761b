"""The star schema of ``StarModel`` in SQL (DuckDB), over the raw feeds as views.

Reports' reference SQL is written on top of these common table expressions; tests compare
the Spark jobs with it.
"""

STAR_CTES = """
WITH accepted AS (
    SELECT line_seq, file_name, sku,
           coalesce(product_name, '') AS product_name,
           coalesce(brand, '') AS brand,
           coalesce(category, '') AS category,
           coalesce(subcategory, '') AS subcategory,
           CASE WHEN list_price IS NULL OR trim(list_price) = '' THEN NULL
                ELSE TRY_CAST(trim(list_price) AS DECIMAL(10,2)) END AS list_price,
           TRY_CAST(first_seen AS DATE) AS first_seen
    FROM catalog_feed
    WHERE list_price IS NULL OR trim(list_price) = ''
       OR TRY_CAST(trim(list_price) AS DECIMAL(10,2)) IS NOT NULL
),
brands AS (
    SELECT brand AS brand_name, min(line_seq) AS brand_id FROM accepted GROUP BY brand
),
cats AS (
    SELECT category, subcategory, min(line_seq) AS category_id
    FROM accepted GROUP BY category, subcategory
),
products AS (
    SELECT sku, line_seq AS product_id, product_name, brand AS brand_name, category,
           subcategory, list_price, first_seen
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY line_seq) = 1
),
resolved AS (
    SELECT s.*, p.product_id FROM price_snapshots s JOIN products p ON s.sku = p.sku
),
bad_days AS (
    SELECT DISTINCT date_id FROM resolved WHERE price IS NULL
),
facts AS (
    SELECT product_id, sku, date_id, price,
           coalesce(in_stock, false) AS in_stock, coalesce(on_sale, false) AS on_sale,
           snap_seq
    FROM resolved
    WHERE date_id NOT IN (SELECT date_id FROM bad_days)
    QUALIFY row_number() OVER (PARTITION BY sku, date_id ORDER BY snap_seq) = 1
),
wide AS (
    SELECT f.date_id, f.price, f.in_stock, f.on_sale, p.sku, p.product_name, p.list_price,
           p.brand_name, p.category, p.subcategory, f.product_id
    FROM facts f JOIN products p ON f.product_id = p.product_id
)
"""
