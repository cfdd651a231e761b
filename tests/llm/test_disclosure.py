"""Personal data and words that disclose it, in texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from math import log

from pricemart.llm.disclosure import personal_data, personal_data_report, personal_spans, redacted

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_search(text):
    found = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(part) > 255 for part in m[0].split(".")):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            if kind == "card":
                total = 0
                for i, d in enumerate(reversed(digits)):
                    total += int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
                if not 16 <= len(digits) <= 19 or total % 10:
                    continue
            found.append((kind, *m.span()))
    return found


def test_forms_equal_plain_patterns():
    pick = random.Random(3)
    bits = ["a", "b.c", "@", "@", ".", "com", "x-y", " ", "  ", "-", "+", "+1", "(", ")", "12", "255", "256", "0001", "é", "_", "%", "\n",
            "4111 1111 1111 1111", "4111111111111111", "1.2.3.4", "+1 (222) 555-0100", "me@mail.example.com", "٣"]
    for _ in range(30_000):
        text = "".join(pick.choices(bits, k=pick.randint(0, 14)))
        assert personal_data(text) == plain_search(text), text
    assert personal_data("1" * 300_000 + "@" * 300_000 + "a" * 300_000) == []


def corpus():
    """People are named near their own addresses; one is named elsewhere, too."""
    pick = random.Random(9)
    common = ["the", "order", "was", "sent", "on", "monday", "please", "ask", "or", "write"]
    texts = [" ".join(pick.choices(common, k=40)) for _ in range(300)]
    for i in range(6):
        texts[i] += f" Zebedee Quist {pick.choice(common)} {i % 5 * 'x'} zq@example.com"
        texts[10 + i] += f" Marlow {pick.choice(common)} {'y' * i} +1 (222) 555-0100"
        texts[20 + i] += " Lonely quoted passage lq@example.com"  # always the same passage
        texts[20 + i] = texts[20]
    for i in range(60, 100):
        texts[i] += " Marlow"
    return texts


def test_words_that_disclose(spark):
    texts = corpus()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, None, "x"), (7, "", "x"), (7, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(4)
    found = [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in personal_spans(docs).collect()]
    assert len(found) == len(rows)
    words = Counter(w.lower() for t in texts for w in re.findall("[A-Za-z]+", t))
    near = sum(len(re.findall("[A-Za-z]+", texts[10 + i][: texts[10 + i].index("+1")][-80:])) for i in range(6))
    share = 1 + log(6 / words["marlow"]) / log(sum(words.values()) / near)
    assert share < 0.8  # named elsewhere too often
    by_id = {i: spans for i, spans in found if spans}
    assert sorted(by_id) == [*range(6), *range(10, 16), *range(20, 26)]
    for i, spans in by_id.items():
        base, added = spans[:1], spans[1:]
        assert base == personal_data(texts[i])
        lost = {texts[i][start:end] for kind, start, end in added if kind == "remove"}
        assert lost == ({"Zebedee", "Quist"} if i < 6 else set())
    clean = redacted(texts[0], by_id[0])
    assert "Quist" not in clean and "@" not in clean and clean.endswith("[email]")


def test_report(spark):
    text = "Write to me@mail.example.com or +1 (222) 555-0100, from 10.0.0.1."
    docs = spark.createDataFrame([(1, text), (2, "nothing"), (3, None)], "doc_id long, text string")
    found = {r[0]: tuple(r)[1:] for r in personal_data_report(docs).collect()}
    spans = ",".join(f"{k}:{s}:{e}" for k, s, e in plain_search(text))
    assert found[1] == (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert found[2] == found[3] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert personal_data_report(docs.limit(0)).count() == 0
