"""Analytics without reference SQL, checked against brute force or their stated bounds."""

from collections import defaultdict

import duckdb
import pytest

from pricemart import jobs


def sql(root, query):
    con = duckdb.connect()
    for name in ("catalog_feed", "price_snapshots"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(query).fetchall()


@pytest.fixture(scope="module")
def backfill(spark, sf001):
    rows = jobs.snapshot_backfill(spark, sf001).collect()
    series = defaultdict(list)
    for r in rows:
        series[r.sku].append(r)
    for s in series.values():
        s.sort(key=lambda r: r.date_id)
    return series


def runs_of(days_flags):
    out, start, prev = [], None, None
    for day, flag in days_flags:
        if flag and start is not None and (day - prev).days == 1:
            prev = day
            continue
        if start is not None:
            out.append((start, prev))
            start = None
        if flag:
            start = prev = day
    if start is not None:
        out.append((start, prev))
    return out


def test_stockout_streaks_brute_force(spark, sf001, backfill):
    expected = set()
    for sku, facts in backfill.items():
        for a, b in runs_of([(f.date_id, not f.in_stock) for f in facts]):
            expected.add((sku, a, b, (b - a).days + 1))
    got = {tuple(r) for r in jobs.stockout_streaks(spark, sf001).collect()}
    assert got == expected


def test_promo_episodes_brute_force(spark, sf001, backfill):
    expected = set()
    for sku, facts in backfill.items():
        for a, b in runs_of([(f.date_id, f.on_sale) for f in facts]):
            low = min(f.price for f in facts if a <= f.date_id <= b)
            expected.add((sku, a, b, (b - a).days + 1, low))
    got = {tuple(r)[:5] for r in jobs.promo_episodes(spark, sf001).collect()}
    assert got == expected


def test_price_ewma_matches_recursion(spark, sf001, backfill):
    got = {(r.sku, r.date_id): r for r in jobs.price_ewma(spark, sf001).collect()}
    assert len(got) == sum(len(s) for s in backfill.values())
    for sku, facts in backfill.items():
        value = None
        for n, f in enumerate(facts, 1):
            value = float(f.price) if value is None else 0.3 * float(f.price) + 0.7 * value
            row = got[(sku, f.date_id)]
            assert row.n == n and row.ewma == pytest.approx(value, rel=1e-9, abs=1e-9)


def test_sku_families_brute_force(spark, sf001):
    lines = sql(
        sf001,
        "SELECT sku, coalesce(product_name, '') FROM catalog_feed "
        "WHERE list_price IS NULL OR trim(list_price) = '' "
        "OR TRY_CAST(trim(list_price) AS DECIMAL(10,2)) IS NOT NULL",
    )
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    lines = [(sku, name.strip().lower()) for sku, name in lines]
    for sku, key in lines:
        a, b = find(("s", sku)), find(("k", key))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for sku, _ in lines:
        members[find(("s", sku))].append(sku)
    expected = {}
    for group in members.values():
        group = sorted(set(group))
        for sku in group:
            expected[sku] = (group[0], len(group))
    got = {r.sku: (r.family_sku, r.family_size) for r in jobs.sku_family_groups(spark, sf001).collect()}
    assert got == expected


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = dict(sql(sf001, "SELECT date_id, count(DISTINCT sku) FROM price_snapshots GROUP BY 1"))
    rows = jobs.approx_distinct_products(spark, sf001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r.n_skus - exact[r.date_id]) <= 0.05 * exact[r.date_id]


def test_heavy_hitters_bounds(spark, sf001):
    counts = dict(sql(sf001, "SELECT sku, count(*) FROM price_snapshots GROUP BY 1"))
    total = sum(counts.values())
    got = {r.sku: r.n_rows for r in jobs.heavy_hitter_skus(spark, sf001).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= set(got)
    for sku, n in got.items():
        assert counts[sku] >= 0.005 * total
        assert abs(n - counts[sku]) <= 0.001 * total


def test_quantile_ranks(spark, sf001):
    wide = jobs.price_wide(spark, sf001).collect()
    prices = defaultdict(list)
    for r in wide:
        prices[(r.category, r.subcategory)].append(float(r.price))
    for r in jobs.approx_price_quantiles(spark, sf001).collect():
        values = sorted(prices[(r.category, r.subcategory)])
        n = len(values)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def _auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if pairs[k][1])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_forecasts_beat_naive_baselines(spark, sf001, backfill):
    import datetime as dt

    cutoff = dt.date(2026, 4, 1)
    prev, actual = {}, {}
    for sku, facts in backfill.items():
        for a, b in zip(facts, facts[1:]):
            if b.date_id >= cutoff:
                prev[(sku, b.date_id)] = a
                actual[(sku, b.date_id)] = b
    prices = {(r.sku, r.date_id): r.predicted_price for r in jobs.price_forecast(spark, sf001).collect()}
    assert set(prices) == set(actual)
    model_mae = sum(abs(prices[k] - float(actual[k].price)) for k in actual) / len(actual)
    naive_mae = sum(abs(float(prev[k].price) - float(actual[k].price)) for k in actual) / len(actual)
    assert model_mae <= naive_mae
    scores = {(r.sku, r.date_id): r.p_stockout for r in jobs.stockout_forecast(spark, sf001).collect()}
    assert set(scores) == set(actual)
    keys = sorted(actual)
    labels = [0 if actual[k].in_stock else 1 for k in keys]
    assert all(0.0 <= scores[k] <= 1.0 for k in keys)
    assert _auc([scores[k] for k in keys], labels) >= _auc([0.0 if prev[k].in_stock else 1.0 for k in keys], labels)


def test_price_ewma_across_small_arrow_batches(spark, sf0001):
    facts = jobs.snapshot_backfill(spark, sf0001).collect()
    series = defaultdict(list)
    for r in facts:
        series[r.sku].append(r)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {(r.sku, r.date_id): (r.n, r.ewma) for r in jobs.price_ewma(spark, sf0001).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(facts)
    for sku, rows in series.items():
        value = None
        for n, f in enumerate(sorted(rows, key=lambda r: r.date_id), 1):
            value = float(f.price) if value is None else 0.3 * float(f.price) + 0.7 * value
            assert got[(sku, f.date_id)][0] == n
            assert got[(sku, f.date_id)][1] == pytest.approx(value, rel=1e-9, abs=1e-9)
