"""Token alignment against a plain version that follows every byte of every text."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pricemart.llm.token_alignment import alignment_summary

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")

#: Texts made up for the test.
TEXTS = [
    "The quick brown fox jumps over the lazy dog. It doesn't mind!", "", None, " ", "  two  spaces ", "tabs\tand\n\nlines \n end\n",
    "Žluťoučký kůň — 𝄞 emoji 👩‍🚀 字母 ١٢٣", "no break 　 wide", "<|endoftext|> </s> <s> <unk> <0x41>", "a▁b ▁", "nul\x00byte \x1c x",
    "unbelievablyinternationalization " * 300, "The quick brown fox", "The quick brown fox", "a", "\n", "x" * 3000,
]


def plain_alignment(texts):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        a_side = Tokenizer.from_str(file.read())
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    as_byte = {chr(b): b for b in visible}
    as_byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    rows = []
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        a_bytes = [bytes(as_byte[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_side.id_to_piece(i)]]
        if not text or b"".join(a_bytes) != b"".join(b_bytes) or b"".join(a_bytes) != b" " + text.encode():
            rows.append(([], [], [], []))
            continue
        groups, links, own_a, own_b, i, j, a_end, b_end = [], [], [], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if a_end <= b_end:
                own_a.append(a[i])
                a_end, i = a_end + len(a_bytes[i]), i + 1
            else:
                own_b.append(b[j])
                b_end, j = b_end + len(b_bytes[j]), j + 1
            if a_end == b_end:
                groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
                links.append((own_a[-1], own_b[-1]))
                own_a, own_b = [], []
        rows.append((a, b, groups, links))
    counts = Counter(link for row in rows for link in row[3])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (
            len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for a, b, groups, links in rows
    ]


def summary(docs):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        return alignment_summary(docs, tokenizer_json, file.read())


def test_alignment_equals_the_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, id int")
    found = {r[0]: tuple(r)[1:] for r in summary(docs.repartition(3)).collect()}
    assert [found[i] for i in range(len(TEXTS))] == plain_alignment(TEXTS)


def test_alignment_of_whole_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    rows = docs.select("doc_id", "text").collect()
    found = {r[0]: tuple(r)[1:] for r in summary(docs).collect()}
    assert [found[r["doc_id"]] for r in rows] == plain_alignment([r["text"] for r in rows])


def test_no_documents_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string")
    assert summary(docs.limit(0)).count() == 0
    assert sorted((r["doc_id"] or 0, r["n_a"]) for r in summary(docs).collect()) == [(0, 1), (1, 2), (1, 2)]
