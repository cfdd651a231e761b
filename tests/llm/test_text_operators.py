"""Operators on documents against brute force, on small texts made up for the tests."""

import hashlib
import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import in_known_language
from pricemart.llm import jaccard_join, line_dedup
from pricemart.llm.fingerprint import fingerprint_edits
from pricemart.llm.jaccard_join import jaccard_groups
from pricemart.llm.language_id import LanguageField, identify_languages, learn_languages
from pricemart.llm.line_dedup import drop_repeated_lines
from pricemart.llm.mixture import mix_sources
from pricemart.llm.quality import quality_scores

SCHEMA = "doc_id long, text string, lang string, source string, n_shingles int, id string, tokens string"


def frame(spark, rows):
    """Documents with further columns whose names clash with those inside the operators."""
    return spark.createDataFrame([(i, t, lang, source, 1, "x", "y") for i, t, lang, source in rows], SCHEMA)


def texts(seed=1, n=60):
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(1, 6))) for _ in range(300)]
    out = []
    for _ in range(n):
        if out and pick.random() < 0.6:
            own = pick.choice(out).split(" ")
            for _ in range(pick.randint(0, 3)):
                own[pick.randrange(len(own))] = pick.choice(words)
        else:
            own = [pick.choice(words) for _ in range(pick.choice([1, 3, 4, 5, 30, 60, 90]))]
        out.append(" ".join(own))
    return [*out, None, "", " \n ", "LONG " * 3000, "long " * 3000, "One two", "one TWO"]


@pytest.mark.parametrize("k, percent", [(4, 85), (5, 80)])
def test_jaccard_groups_equal_brute_force(spark, k, percent):
    rows = list(enumerate(texts(k, 120)))
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    found = jaccard_groups(frame(spark, [(i, t, "x", "s") for i, t in rows]), shingle_words=k, threshold_percent=percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == component
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}


def test_shingle_sets_take_little_memory_at_a_time():
    column = pa.array([" ".join(f"w{i}x{j}" for j in range(300)) for i in range(1500)])
    levels = np.zeros(jaccard_join.CELLS, np.uint8)
    tracemalloc.start()
    sizes = [len(keys) for keys in jaccard_join._ordered_sets(column, levels, 5)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [296] * 1500
    assert peak < 20e6


def test_jaccard_links_beside_a_group_that_quotes_both(spark):
    some = lambda name, n: [f"{name}{i}" for i in range(n)]
    quoted, plain, other = some("quoted", 7), some("plain", 93), some("other", 293)
    rows = [(1, quoted + plain), (2, quoted + plain + some("rare", 10))]
    rows += [(i, quoted + other + some(f"own{i}x", 2)) for i in (3, 4, 5)]
    rows += [(6, (plain + other) * 12 + some("single", 100))]  # makes all but the quoted words common
    found = jaccard_groups(frame(spark, [(i, " ".join(t), "x", "s") for i, t in rows]), shingle_words=1, threshold_percent=85)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6}


def test_jaccard_groups_of_empty_and_nameless_documents(spark):
    none = jaccard_groups(frame(spark, []).limit(0))
    assert none.count() == 0 and none.columns == ["doc_id", "n_shingles", "component_id", "n_compared_links"]
    rows = [(None, "a b c d e f", "x", "s"), (3, "a b c d e f", "x", "s"), (3, "a b c d e f", "x", "s"), (2, "A b c d e f", "x", "s")]
    found = sorted((r["doc_id"] or 0, r["component_id"]) for r in jaccard_groups(frame(spark, rows)).collect())
    assert found == [(0, None), (2, 2), (3, 2), (3, 2)]


def test_fingerprints_follow_edits(spark):
    rows = [(3 * i, t, "x", "s") for i, t in enumerate(texts(3))]
    found = {r["doc_id"]: r for r in fingerprint_edits(frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    for at, (i, text, _, _) in enumerate(rows):
        text, following = text or "", rows[(at + 1) % len(rows)][1] or ""
        half = len(text) // 2
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()
        assert 0 <= found[i]["near_edited"] <= 1 and 0 <= found[i]["near_next"] <= 1
    prints = {}
    for i, text, _, _ in rows:
        assert prints.setdefault(text or "", found[i]["fingerprint"]) == found[i]["fingerprint"]
    long = [found[i] for i, text, _, _ in rows if text and 300 < len(text) < 1000]
    assert sum(r["near_edited"] for r in long) / len(long) > 0.3
    assert fingerprint_edits(frame(spark, []).limit(0)).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def repeats(a, b, min_chars):
    """Equal, or one edit apart, and one more for each doubling of the length."""
    least = min(len(a), len(b))
    edits = (least // min_chars).bit_length()
    return a == b or (edits > 0 and abs(len(a) - len(b)) <= edits and edit_distance(a, b) <= edits)


def test_repeated_lines_equal_brute_force(spark):
    pick, lines, docs = random.Random(5), [], []
    for i in range(80):
        own = []
        for _ in range(pick.randint(0, 6)):
            line = pick.choice(lines) if lines and pick.random() < 0.6 else "".join(pick.choice("abcé ") for _ in range(pick.choice([5, 9, 12, 16, 23, 24, 31, 40, 49, 100, 200])))
            for _ in range(pick.choice([0, 0, 1, 2, 3, 4, 5])):
                at = pick.randrange(len(line))
                line = line[:at] + pick.choice(["", "x", "xy"]) + line[at + pick.randint(0, 1) :]
            lines.append(line)
            own.append(line)
        docs.append((i, "\n".join(own), "x", "s"))
    docs += [(90, None, "x", "s"), (91, "", "x", "s"), (92, "same line of twenty letters\n" * 50, "x", "s"), (None, docs[1][1], "x", "s")]
    seen, want = [], {}
    for i, text, _, _ in docs[:-1]:
        kept = []
        for line in [] if text is None else text.split("\n"):
            if not line.strip() or not any(repeats(line, other, 12) for other in seen):
                kept.append(line)
            seen.append(line)
        want[i] = None if text is None else "\n".join(kept)
    want[None] = docs[-1][1]
    found = drop_repeated_lines(frame(spark, docs), min_chars=12)
    assert found.columns == [*frame(spark, []).columns, "lines_dropped"]
    assert {r["doc_id"]: r["text"] for r in found.collect()} == want
    assert drop_repeated_lines(frame(spark, []).limit(0)).count() == 0
    clashing = frame(spark, docs).withColumns({"lines_dropped": F.lit("z"), "gone": F.lit("z"), "_gone": F.lit("z"), "doc": F.lit("z")})
    found = drop_repeated_lines(clashing, min_chars=12)
    assert {r["doc_id"]: (r["text"], r["gone"]) for r in found.collect()} == {i: (t, "z") for i, t in want.items()}


def test_languages_of_held_out_and_mixed_texts(spark):
    pick = random.Random(2)
    speech = {"aa": ["lora", "mika", "sona", "tela", "rami"], "bb": ["grusk", "brund", "stolk", "frint", "dwerg"]}
    say = lambda lang, n: " ".join(pick.choice(speech[lang]) + pick.choice(["", "n", "s"]) for _ in range(n))
    train = frame(spark, [(i, say(lang, 40), lang, "s") for i, lang in enumerate(["aa", "bb"] * 40)])
    field = learn_languages(train)
    rows = [(1, say("aa", 30), None, "s"), (2, say("bb", 9) + " " + say("aa", 2), None, "s"), (3, None, None, "s"), (4, "12 + 3", "aa", "s"), (5, say("bb", 9000), None, "s")]
    found = {r["doc_id"]: r for r in identify_languages(frame(spark, rows), field).collect()}
    assert {i: r["lang_pred"] for i, r in found.items()} == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "bb"}
    assert 0.6 < found[2]["score"] < 0.95 < found[1]["score"] <= 1 and found[3]["score"] == 0
    assert identify_languages(frame(spark, rows), learn_languages(train.limit(0))).where("lang_pred = 'und'").count() == 5


def test_texts_in_no_learned_language(spark):
    pick = random.Random(6)
    speech = {"aa": ["lora", "mika", "sona", "tela", "rami"], "bb": ["grusk", "brund", "stolk", "frint", "dwerg"], "cc": ["ywxua", "quuzy", "xhocvu", "zzyjip"]}
    say = lambda lang, n: " ".join(pick.choice(speech[lang]) for _ in range(n))
    rows = [(i, say(lang, 40), lang, "s") for i, lang in enumerate(["aa", "bb"] * 40)]
    rows += [(100 + i, say("aa", n), None, "s") for i, n in enumerate([3, 30, 300])] + [(110, say("aa", 15) + " " + say("bb", 15), None, "s")]
    rows += [(200 + i, say("cc", n), None, "s") for i, n in enumerate([30, 300])]
    docs = frame(spark, rows).withColumn("n_chars", F.length("text"))
    kept = {r["doc_id"]: r["lang"] for r in in_known_language(spark, docs, "").collect()}
    assert set(kept) == {r[0] for r in rows if r[0] < 200}
    assert all(kept[i] == lang for i, _, lang, _ in rows if lang) and kept[100] == kept[101] == kept[102] == "aa"
    field = learn_languages(docs)
    foreign = identify_languages(frame(spark, [(1, say("cc", 30), None, "s")]), field).first()
    assert foreign["lang_pred"] in ("aa", "bb") and not foreign["known"]
    wrong = identify_languages(frame(spark, [(1, say("aa", 30), "bb", "s")]), field).first()
    assert wrong["lang_pred"] == "aa"


def test_rare_languages_and_short_notices_stay(spark):
    """One document in 5,000 is in a third language; short notices have few letters to judge by."""
    pick = random.Random(8)
    speech = {"aa": ["lora", "mika", "sona", "tela", "rami"], "bb": ["grusk", "brund", "stolk", "frint", "dwerg"], "cc": ["ywxua", "quuzy", "xhocvu", "zzyjip"]}
    say = lambda lang, n: " ".join(pick.choice(speech[lang]) for _ in range(n))
    rows = [(i, say(lang, 12), lang, "s") for i, lang in enumerate(["aa", "bb"] * 5000)]
    rows += [(20_000, say("cc", 40), "cc", "s"), (20_001, say("cc", 30), "cc", "s"), (20_002, "A. All rights reserved.", "aa", "s"), (20_003, "ç", "aa", "s")]
    docs = frame(spark, rows).withColumn("n_chars", F.length("text"))
    kept = {r["doc_id"]: r["lang"] for r in in_known_language(spark, docs, "").collect()}
    assert len(kept) == len(rows) and kept[20_000] == kept[20_001] == "cc"


def test_marginals_equal_a_sum_over_all_labellings():
    random_weights = np.random.default_rng(3)
    field = LanguageField(["aa", "bb", "cc"])
    field.moves = random_weights.normal(size=(3, 3))
    weights = random_weights.normal(size=(9, 3)) * 2
    heads, sizes = np.array([0, 4, 5]), np.array([4, 1, 4])
    found, _ = field.marginals(weights, heads, sizes)
    for head, size in zip(heads, sizes):
        want = np.zeros((size, 3))
        for labels in itertools.product(range(3), repeat=int(size)):
            score = sum(weights[head + i, own] for i, own in enumerate(labels)) + sum(field.moves[a, b] for a, b in zip(labels, labels[1:]))
            for i, own in enumerate(labels):
                want[i, own] += np.exp(score)
        assert np.allclose(found[head : head + size], want / want.sum(axis=1, keepdims=True), atol=1e-6)


def test_signs_beyond_ascii_are_no_language(spark):
    field = learn_languages(frame(spark, [(i, "lora mika sona " * 9, "aa", "s") for i in range(9)]))
    signs = ["12 – 14 €", "• • •", "😀 5 → 6", "«…»"]
    found = identify_languages(frame(spark, [(i, t, None, "s") for i, t in enumerate([*signs, "• lora mika"])]), field).collect()
    assert [(r["lang_pred"], r["score"] > 0) for r in sorted(found, key=lambda r: r["doc_id"])] == [("und", False)] * 4 + [("aa", True)]


def test_quality_of_held_out_texts(spark):
    pick = random.Random(4)
    good = lambda: " ".join("".join(pick.choice("aeilnorst") for _ in range(pick.randint(2, 8))) for _ in range(50)) + "."
    docs = [(i, good() if i % 2 else "BUY NOW!!! " * 20, "x", "s") for i in range(300)] + [(900, None, "x", "s"), (901, "", "x", "s")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(900, None)], "doc_id long, quality int")
    found = quality_scores(frame(spark, docs), labels, F.col("doc_id") % 5 == 0).collect()
    held = [r for r in found if r["held_out"] and r["doc_id"] < 300]
    assert len(found) == len(docs) and len(held) == 60
    assert all(r["predicted"] == r["doc_id"] % 2 == (r["score"] >= 0.3) for r in held)
    assert {r["score"] for r in quality_scores(frame(spark, docs), labels.limit(0), F.lit(False)).collect()} == {0.5}


def test_budgets_move_to_siblings_first(spark):
    rows = [(i, "w " * 9, "aa", "big") for i in range(400)] + [(1000 + i, "w " * 9, "aa", "small") for i in range(10)]
    rows += [(2000 + i, "w " * 9, "bb", "other") for i in range(400)] + [(5000, None, None, None)]
    docs = frame(spark, rows)
    tree = {"lang": F.col("lang"), "source": F.col("source")}
    found = mix_sources(docs, tree, {("none",): 0.0}, total_share=0.5, max_epochs=2, seed=3)
    tokens = {r["source"]: r["t"] for r in found.groupBy("source").agg(F.sum(F.col("tokens").cast("long")).alias("t")).collect()}
    # Half of 8101 tokens; "small" can use 200, so "big" gets the rest of their language's share.
    assert tokens["small"] == 200
    assert abs(tokens["big"] - (4050 / 2 - 200)) <= 10 and abs(tokens["other"] - 4050 / 2) <= 10
    again = mix_sources(docs.repartition(3), tree, {("none",): 0.0}, total_share=0.5, max_epochs=2, seed=3)
    key = lambda df: sorted((r["doc_id"], r["epoch"]) for r in df.collect())
    assert key(found) == key(again)
    assert mix_sources(docs.limit(0), tree, {}).count() == 0
    clashing = docs.withColumns({c: F.lit("z") for c in ("whole", "cut", "doc", "times", "_level0")})
    found = mix_sources(clashing, tree, {(None, "other"): 1.0, ("none",): 0.0}, total_share=0.5, max_epochs=2, seed=3)
    assert key(found) == key(again) and found.where("whole = 'z' and cut = 'z'").count() == len(key(again))


def test_lines_around_one_passage_make_few_pairs(spark, monkeypatch):
    """Lines of equal length that share a long passage and nothing else aren't compared by text."""
    pick, made = random.Random(9), {}
    words = ["".join(pick.choice("abcdefghilmnoprstu") for _ in range(60)) for _ in range(3000)]
    docs = frame(spark, [(i, w + " the passage that all of these lines have in common, word for word", "x", "s") for i, w in enumerate(words)])
    keep = line_dedup.stored
    monkeypatch.setattr(line_dedup, "stored", lambda df, purpose: made.setdefault(purpose, keep(df, purpose)))
    assert drop_repeated_lines(docs).where("lines_dropped > 0").count() == 0
    assert made["line-pairs"].count() < 3000**2 / 2 / 50
