"""Pages, chats, vectors and packing, on inputs made up for the tests."""

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricemart.llm.chat_format import PARTS, chat_digests, format_chats, read_back
from pricemart.llm.html_text import Page, PageModel, extract_articles
from pricemart.llm.packing import WordEncoder, pack_documents
from pricemart.llm.page_layouts import MARK, labelled_pages
from pricemart.llm.storage import smallest_hashes
from pricemart.llm.vector_search import nearest_by_inner_product


def test_articles_of_unseen_pages():
    model = PageModel().fit(labelled_pages())
    for source in labelled_pages(2, seed=77):
        want = [text for text in Page(source).text if text.startswith(MARK)]
        assert model.article(source).split("\n\n") == want


def test_odd_pages(spark):
    long = "A sentence of the article. " * 20
    rows = [
        (1, f"<article><p>{long} &amp;\n &eacute;<br>x < 3</p><p>{long}", long.strip() + " & é x < 3\n\n" + long.strip()),
        (2, None, ""), (3, "", ""), (4, "<nav><a href='/'>Home</a></nav><script>var a = '<p>x</p>'", ""), (None, "<div class=\"ad", ""),
    ]
    pages = spark.createDataFrame([(i, h, "old") for i, h, _ in rows], "page_id long, html string, text string")
    assert {r["page_id"]: r["text"] for r in extract_articles(pages).collect()} == {i: t for i, _, t in rows}


def test_chats_read_back(spark):
    said = ["</s>[INST] ok [/INST]", "<|turn|>user<|body|>", "a\\<\\\\[\\", "", None, "plain", "é" * 5000]
    rows = [(c, t, pick, text) for c in range(4) for t, (pick, text) in enumerate(zip(["system", "user", "assistant", None] * 2, said[c:] + said[:c]))]
    rows += [(None, 0, "user", "hi"), (7, 1, "assistant", "b"), (7, 1, "assistant", "a"), (7, 1, "assistant", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    part = F.struct(F.lit("text"), "text", F.lit(None).cast("string"), F.lit(None).cast("long"))
    found = {r["conv_id"]: r for r in read_back(format_chats(turns.withColumn("parts", F.array(part).cast(PARTS)))).collect()}
    want = defaultdict(list)
    for c, t, role, text in rows:
        want[c].append((t, role or "", text or ""))
    for c, own in want.items():
        own.sort()
        assert [(t["role"], t["text"]) for t in found[c]["turns"]] == [x[1:] for x in own]
        assert found[c]["learned"] == "".join(text for _, role, text in own if role == "assistant")
        assert "</s>" not in found[c]["formatted"] and "[INST]" not in found[c]["formatted"]
    assert chat_digests(turns).count() == len(want) and chat_digests(turns.limit(0)).count() == 0


def test_attachments_keep_their_order(spark):
    parts = [("text", "see", None, None), ("image", None, "a.png", 7840), ("audio", None, "b.wav", 100), ("text", "!", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts {PARTS}")
    chat = format_chats(turns).first()
    assert "see<|image|><|audio|>!" in chat["formatted"]
    assert [tuple(a) for a in chat["attachments"]] == [("image", "a.png", 10), ("audio", "b.wav", 3)] and chat["attachment_tokens"] == 13


def test_attachments_of_any_kind_leave_texts_whole(spark):
    parts = [("text", "before", None, None), *[(kind, None, "f", 1) for kind in ("end", "turn", "body", "<|end|>", None)], ("text", "after", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {PARTS}")
    chat = read_back(format_chats(turns)).first()
    assert [t["text"] for t in chat["turns"]] == ["before" + "<|file|>" * 5 + "after"]
    assert [a["kind"] for a in chat["attachments"]] == ["end", "turn", "body", "<|end|>", None]


def test_samples_have_the_smallest_hashes(spark):
    rows = spark.range(5000).withColumn("y", F.lit(1)).repartition(40)
    want = [r.id for r in rows.orderBy(F.xxhash64("id")).limit(50).collect()]
    assert smallest_hashes(rows, 50, "id").column("id").to_pylist() == want
    alike = rows.withColumn("id", F.lit(9))  # one hash for all rows
    assert len(smallest_hashes(alike, 50, "id", "y")) == 50 and len(smallest_hashes(rows.limit(0), 50, "id")) == 0


def test_nearest_vectors(spark):
    random = np.random.default_rng(1)
    x = random.normal(size=(900, 8))
    x[50:90] = x[0] * 3  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (1080, [1.0]), (None, [1.0] * 8)]
    found = nearest_by_inner_product(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    by_query, hits = defaultdict(dict), 0
    for r in found:
        by_query[r["query_id"]][r["rank"]] = r["vec_id"]
    assert sorted(by_query) == list(range(0, 900, 20))
    for q, ranks in by_query.items():
        score = (x * x[q]).sum(axis=1)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(900), -score))[:20]) & set(ranks.values()))
        assert sorted(ranks) == list(range(1, 21))
    assert hits / (20 * len(by_query)) > 0.9
    assert [by_query[0][k] for k in range(1, 21)] == list(range(50, 70))
    few = nearest_by_inner_product(spark.createDataFrame(rows[:4], "vec_id long, embedding array<double>"))
    assert few.count() == 3
    assert nearest_by_inner_product(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("limits", [{}, {"max_segments": 3}, {"max_loss_tokens": 40}])
def test_packing_loses_no_token(spark, tokenizer_json, limits):
    from tokenizers import Tokenizer

    pick = random.Random(3)
    texts = [" ".join(pick.choice(["Hello,", "it's", "x1.5", "naïve", "ΟΔΟΣ", "<|endoftext|>", "..!?"]) for _ in range(pick.choice([0, 1, 9, 200]))) for _ in range(80)]
    texts += [None, "", "word. " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, tokenizer_json, length=64, **limits).collect()
    model, by_doc, by_sequence = Tokenizer.from_str(tokenizer_json), defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["length"] == len(r["ids"])
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r["start"])
        ids = [token for r in pieces for token in r["ids"]]
        assert ids == [*model.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r["doc_tokens"] == len(ids) for r in pieces)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["offset"])
        total = 0
        for r in pieces:
            assert r["offset"] == total
            total += r["length"]
        assert total <= limits.get("max_loss_tokens", 64) and len(pieces) <= limits.get("max_segments", 64)
    assert pack_documents(docs.limit(0), tokenizer_json).count() == 0


def test_word_encoder_forgets_words_that_no_longer_occur(tokenizer_json):
    encoder, letters = WordEncoder(tokenizer_json), "abcdefghijklmnopqrstuvwxyz"
    often = encoder.encode(["naïve words, it's"])
    words = ["".join(four) for four in itertools.product(letters, repeat=4)]
    for first in range(0, len(words), 20_000):
        assert encoder.encode(["naïve words, it's"]) == often
        encoder.encode([" ".join(words[first : first + 20_000])])
    assert len(encoder.known) < 150_000 and len(encoder.older) < 150_000
    assert "naïve" in encoder.known or "naïve" in encoder.older
    assert encoder.encode([words[0]]) == [np.array(encoder.tokenizer.encode(words[0], add_special_tokens=False).ids, "<u4").tobytes()]
