"""Reference SQL (DuckDB) for the search-payload scan and the catalog seeded from it."""

SEARCH_HITS_CTES = """
WITH ok AS (
    SELECT * FROM search_responses
    WHERE status IS NOT NULL AND status < 400 AND body IS NOT NULL AND json_valid(body)
),
arr AS (
    SELECT response_id, term, term_seq, json_extract(body, '$.products') AS ps
    FROM ok WHERE json_type(body, '$.products') = 'ARRAY'
),
el AS (
    SELECT response_id, term, term_seq, i AS pos, json_extract(ps, '$[' || i || ']') AS p
    FROM arr, LATERAL (SELECT unnest(range(CAST(json_array_length(ps) AS BIGINT))) AS i)
),
hits AS (
    SELECT response_id, term, term_seq, CAST(pos AS INTEGER) AS pos,
           json_extract_string(p, '$.sku') AS sku,
           json_extract_string(p, '$.name') AS name,
           TRY_CAST(json_extract_string(p, '$.salePrice') AS DOUBLE) AS sale_price,
           TRY_CAST(json_extract_string(p, '$.regularPrice') AS DOUBLE) AS regular_price,
           json_extract_string(p, '$.manufacturer') AS manufacturer,
           CASE WHEN json_type(p, '$.categoryPath') = 'ARRAY'
                THEN list_transform(
                    range(CAST(json_array_length(json_extract(p, '$.categoryPath')) AS BIGINT)),
                    lambda k: json_extract_string(json_extract(p, '$.categoryPath'), '$[' || k || '].name'))
           END AS category_names
    FROM el
),
top AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY term_seq
                   ORDER BY sale_price DESC NULLS LAST, pos) AS INTEGER) AS price_rank
    FROM hits
    QUALIFY price_rank <= 20
),
valid AS (
    SELECT * FROM top
    WHERE sku IS NOT NULL AND sku <> '' AND sale_price IS NOT NULL AND sale_price <> 0
),
kept AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY term_seq, pos) = 1
),
shaped AS (
    SELECT *, list_filter(category_names, lambda x: x IS NOT NULL AND x <> '') AS names,
           list_aggregate(list_transform(string_split(term, ' '),
               lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ') AS term_title
    FROM kept
),
seed AS (
    SELECT sku,
           substring(coalesce(name, ''), 1, 120) AS product_name,
           CASE WHEN manufacturer IS NULL OR manufacturer = '' THEN 'Unknown' ELSE manufacturer END AS brand,
           coalesce(names[2], names[1], 'Sporting Goods') AS category,
           coalesce(names[-1], term_title) AS subcategory,
           CASE WHEN regular_price IS NULL OR regular_price = 0 THEN sale_price ELSE regular_price END AS list_price,
           (SELECT max(CAST(timezone('UTC', fetched_at) AS DATE)) FROM search_responses) AS first_seen
    FROM shaped
)
"""

SEARCH_PAYLOAD_SCAN_SQL = SEARCH_HITS_CTES + """
SELECT response_id, term, term_seq, pos, sku, name, sale_price, regular_price, manufacturer,
       category_names
FROM hits
"""

CATALOG_TOP_PER_TERM_SQL = SEARCH_HITS_CTES + """
SELECT response_id, term_seq, pos, sku, sale_price, price_rank FROM top
"""

CATALOG_VALID_PRODUCTS_SQL = SEARCH_HITS_CTES + """
SELECT response_id, term_seq, pos, sku, sale_price FROM valid
"""

CATALOG_DEDUP_SKU_SQL = SEARCH_HITS_CTES + """
SELECT sku, response_id, term_seq, pos FROM kept
"""

CATALOG_HIERARCHY_SQL = SEARCH_HITS_CTES + """
SELECT sku, category, subcategory FROM seed
"""

CATALOG_DEFAULTS_SQL = SEARCH_HITS_CTES + """
SELECT sku, product_name, brand, list_price, first_seen FROM seed
"""

CATALOG_SEED_FROM_SEARCH_SQL = SEARCH_HITS_CTES + """
SELECT sku, product_name, brand, category, subcategory, list_price, first_seen FROM seed
"""
