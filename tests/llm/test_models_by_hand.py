"""Fingerprints, page and quality models and source budgets against plain, slow versions.

All texts, pages and weights are made up for the tests.
"""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricemart.llm import fingerprint
from pricemart.llm.html_text import Page, PageModel
from pricemart.llm.html_text import features as node_features
from pricemart.llm.mixture import mix_sources
from pricemart.llm.quality import BoostedTrees
from pricemart.llm.words import mixed


def window_hash(window):
    value = np.zeros(1, np.uint64)
    for part in np.frombuffer(window, np.uint64):
        value = mixed(value + part)
    return int(value[0])


@pytest.mark.parametrize("n", [17, 40, 3000])
def test_features_are_the_dearest_windows_around(n):
    pick = np.random.default_rng(n)
    costs = pick.integers(1, 9000, 1 << 16).astype(np.int32)
    data = pick.integers(97, 103, n).astype(np.uint8)
    windows = [bytes(data[i : i + fingerprint.WINDOW]) for i in range(n - fingerprint.WINDOW + 1)]
    cost = [sum(int(costs[a * 256 + b]) for a, b in itertools.pairwise(w)) for w in windows]
    reach = fingerprint.REACH
    dearest = [i for i, own in enumerate(cost) if all(own > c for c in cost[max(0, i - reach) : i]) and all(own >= c for c in cost[i + 1 : i + 1 + reach])]
    want = list(dict.fromkeys(window_hash(windows[i]) for i in dearest or [cost.index(max(cost))]))
    assert fingerprint.features(data, costs).tolist() == want


def test_filters_hold_their_features_and_compare_by_bits():
    pick = np.random.default_rng(4)
    hashes = pick.integers(0, 1 << 63, 400, dtype=np.uint64)
    filters = [set() for _ in range(math.ceil(400 / fingerprint.FILTER_FEATURES))]
    for i, value in enumerate(hashes.tolist()):
        filters[i // fingerprint.FILTER_FEATURES] |= {(value >> 11 * probe) % fingerprint.FILTER_BITS for probe in range(fingerprint.PROBES)}
    chain = fingerprint.bloom_chain(hashes)
    assert [set(np.flatnonzero(np.unpackbits(row)).tolist()) for row in chain] == filters

    half = fingerprint.bloom_chain(np.concatenate([hashes[:80], pick.integers(0, 1 << 63, 80, dtype=np.uint64)]))
    own = set(np.flatnonzero(np.unpackbits(half[0])).tolist())
    rates = []
    for other in filters:
        chance = len(own) * len(other) / fingerprint.FILTER_BITS
        chance += 3 * math.sqrt(chance)
        most = min(len(own), len(other))
        rates.append((len(own & other) - chance) / (most - chance) * most / len(own))
    assert fingerprint.likeness(half, chain) == pytest.approx(max(rates)) and 0.2 < max(rates) < 0.6
    assert fingerprint.likeness(chain, chain) == 1


def test_beliefs_equal_a_sum_over_all_labellings():
    pick = random.Random(2)
    page = Page('<nav class="menu"><a href="/">Home</a></nav><div class="post"><h1>Title</h1><p>One text.</p><p>Another</p></div><footer>End</footer>')
    model = PageModel()
    model.weight = {f: pick.uniform(-2, 2) for kind in page.kind for f in node_features(kind)}
    model.bond = {"text": [0.4, 1.3], "element": [-0.6, 0.9]}
    n, inside, outside = len(page.parent), defaultdict(float), defaultdict(float)
    assert 8 <= n <= 16
    for states in itertools.product([0, 1], repeat=n):
        score = sum(model.own(kind) for kind, state in zip(page.kind, states) if state)
        for i in range(1, n):
            if states[i] == states[page.parent[i]]:
                score += model.bond["element" if page.kind[i][0] else "text"][states[i]]
        for i, state in enumerate(states):
            (inside if state else outside)[i] += math.exp(score)
    found, _, _ = model.beliefs(page)
    assert found == pytest.approx([math.log(inside[i] / outside[i]) for i in range(n)])


def test_first_split_is_the_best_one_and_rows_walk_the_trees():
    pick = np.random.default_rng(6)
    x = pick.normal(size=(400, 3)).round(1)
    y = ((x[:, 1] > 0.35) ^ (pick.random(400) < 0.1)).astype(float)
    model = BoostedTrees(trees=6, depth=3, bins=64).fit(x, y)

    share, best = y.mean(), (0.0, None)
    slope, weight = y - share, share * (1 - share)
    for column in range(3):
        for limit in np.unique(x[:, column])[:-1]:
            parts = [x[:, column] <= limit, x[:, column] > limit, np.ones(400, bool)]
            left, right, whole = (slope[p].sum() ** 2 / (weight * p.sum() + model.smoothing) for p in parts)
            best = max(best, (left + right - whole, (column, limit)), key=lambda b: b[0])
    assert best[1][0] == model.column[0, 0] == 1 and model.limit[0, 0] == pytest.approx(best[1][1])

    for row, found in zip(x[:50], model.predict(x[:50])):
        total = model.base
        for tree in range(6):
            node = 0
            for _ in range(3):
                node = 2 * node + (2 if row[model.column[tree, node]] > model.limit[tree, node] else 1)
            total += model.leaf[tree, node - 7]
        assert found == pytest.approx(1 / (1 + math.exp(-total)))
    assert ((model.predict(x) > 0.5) == (x[:, 1] > 0.35)).mean() > 0.95


def shared_out(budget, nodes):
    """Deal a budget out by weight; what a full node can't use goes to the others."""
    given, nodes = {}, dict(nodes)
    while nodes:
        rate = budget / sum(weight for weight, _ in nodes.values())
        full = [name for name, (weight, room) in nodes.items() if weight * rate >= room]
        if not full:
            return given | {name: weight * rate for name, (weight, _) in nodes.items()}
        for name in full:
            given[name] = nodes.pop(name)[1]
            budget -= given[name]
    return given


@pytest.mark.parametrize("share, seed", [(0.5, 1), (0.9, 2), (1.7, 3)])
def test_mixed_documents_equal_budgets_dealt_out_one_by_one(spark, share, seed):
    pick = random.Random(seed)
    rows = [(i, " ".join("w" * pick.randint(1, 40)), pick.choice(["aa", "aa", "aa", "bb", None]), pick.choice(["s1", "s2", "s2", "s2", "s3"])) for i in range(500)]
    weights = {("aa",): 1.0, ("bb",): 3.0, (None, "s1"): 5.0}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = mix_sources(docs, {"lang": F.col("lang"), "source": F.col("source")}, weights, total_share=share, max_epochs=2, seed=seed)

    leaves = defaultdict(dict)
    for i, text, lang, source in rows:
        leaves[lang or "none", source][i] = len(text.split()) + 1
    turns = docs.select("doc_id", *[F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(epoch).cast("long"), "doc_id"), 1) for epoch in range(3)])
    turns = {r[0]: r[1:] for r in turns.collect()}
    held = {leaf: sum(own.values()) for leaf, own in leaves.items()}
    langs = {lang: (weights.get((lang,), 1.0), 2 * sum(t for leaf, t in held.items() if leaf[0] == lang)) for lang in ("aa", "bb", "none")}
    want = set()
    for lang, budget in shared_out(sum(held.values()) * share, langs).items():
        sources = {s: (weights.get((None, s), 1.0), 2 * t) for (own, s), t in held.items() if own == lang}
        for source, part in shared_out(budget, sources).items():
            own = leaves[lang, source]
            whole = int(part / held[lang, source] + 1e-9)
            want |= {(i, epoch + 1) for i in own for epoch in range(whole)}
            left = part - whole * held[lang, source]
            for i in sorted(own, key=lambda i: turns[i][whole]):
                left -= own[i]
                if left < 0:
                    break
                want.add((i, whole + 1))
    assert {(r.doc_id, r.epoch) for r in found.collect()} == want
