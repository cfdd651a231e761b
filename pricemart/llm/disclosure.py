"""Find personal data, and the words that would still give it away once it is taken out.

Addresses and numbers are found by their form. A word near one of them discloses it if, over
the whole corpus, the word hardly occurs elsewhere. The measure is the pointwise mutual
information of word and address, as a share of the address's own information: 1 if the word
always stands near that address, 0 if no more often than any word does. Above one threshold a
word is generalised, above a higher one it is removed. A few different passages must show the
two together: copies of one passage are no evidence.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.llm.storage import stored

#: Kinds of personal data found by form, then what is done to words that disclose it.
BASE_KINDS = ("email", "ip", "card", "phone")
GENERALISE, REMOVE = "generalise", "remove"

#: A word is near what lies at most so many characters away.
NEAR = 80
#: So many different passages must show a word near an address.
PASSAGES = 3
#: Shares of an address's information from which on a word is generalised or removed.
GENERALISE_FROM, REMOVE_FROM = 0.8, 0.95

#: Words to count are told from others by a table of so many entries, whatever their number.
BUCKETS = 1 << 20

# Digits are tried only where a run of them begins, so long runs take linear time.
_RUN = r"[0-9](?<![0-9][0-9])"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(_RUN + r"[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(_RUN + r"(?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all addresses and numbers, by kind, then start."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) < 3 or (len(part) == 3 and part <= "255") for part in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _value(kind: str, text: str) -> str:
    """One form for all ways to write the same address or number."""
    return f"{kind}:{text.lower() if kind in ('email', 'ip') else re.sub('[^0-9]', '', text)}"


def nearby_words(text: str, found: list[tuple[str, int, int]]) -> list[tuple[int, int, str, str, int]]:
    """(start, end, word, address, passage) of every whole word near personal data.

    ``passage`` is a hash of all words around the address.
    """
    rows = {}
    for kind, start, end in found:
        first, last = max(0, start - NEAR), min(len(text), end + NEAR)
        while 0 < first < start and _WORD.match(text, first - 1, first):
            first += 1  # not within a word
        while end < last < len(text) and _WORD.match(text, last, last + 1):
            last -= 1
        words = [*_WORD.finditer(text, first, start), *_WORD.finditer(text, end, last)]
        passage = zlib.crc32(" ".join([m[0].lower() for m in words]).encode())
        for m in words:
            rows[m.start(), kind, text[start:end]] = (*m.span(), m[0].lower(), _value(kind, text[start:end]), passage)
    return _outside(sorted(rows.values()), sorted((start, end) for _, start, end in found))


def _outside(rows: list[tuple], taken: list[tuple[int, int]]) -> list[tuple]:
    """The rows, ordered by start, that don't touch the ranges, ordered as well."""
    out, i, reach = [], 0, 0
    for row in rows:
        while i < len(taken) and taken[i][0] < row[1]:
            reach, i = max(reach, taken[i][1]), i + 1
        if row[0] >= reach:
            out.append(row)
    return out


def _scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: a number of its own, its personal data, and the words around it."""
    near = "array<struct<start:bigint,end:bigint,word:string,address:string,passage:bigint>>"
    names = [[f.split(":")[0] for f in t[13:-2].split(",")] for t in (SPANS, near)]
    types = [pa.list_(pa.struct([(n, pa.string() if n in ("kind", "word", "address") else pa.int64()) for n in own])) for own in names]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, words = [], []
            for text in batch.column(2).to_pylist():
                found = personal_data(text or "")
                spans.append([dict(zip(names[0], row)) for row in found])
                words.append([dict(zip(names[1], row)) for row in nearby_words(text, found)] if found else [])
            columns = [batch.column(0), batch.column(1), pa.array(spans, types[0]), pa.array(words, types[1])]
            yield pa.record_batch(columns, ["row", "id", "found", "near"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scan, f"row long, id long, found {SPANS}, near {near}")


def word_counts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """How often each ``word`` of ``wanted`` occurs in a column of texts; '' counts all words.

    A table of fixed size says which words to count; the few others that pass it do no harm.
    """
    table = np.zeros(BUCKETS, bool)
    table[[row[0] for row in wanted.select((F.crc32("word") % BUCKETS).cast("int")).distinct().toLocalIterator()]] = True
    listed = texts.sparkSession.sparkContext.broadcast(np.packbits(table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_listed = np.unpackbits(listed.value)
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                found.update(_WORD.findall(text or ""))
            own: Counter[str] = Counter()
            for word, n in found.items():
                word = word.lower()
                if is_listed[zlib.crc32(word.encode()) % BUCKETS]:
                    own[word] += n
            own[""] += found.total()
            yield pa.record_batch([pa.array(own.keys(), pa.string()), pa.array(own.values(), pa.int64())], ["word", "n"])

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n_word"))


def disclosing_words(near: DataFrame, texts: DataFrame) -> DataFrame:
    """(word, address, kind): the words that disclose an address, and what is done to them."""
    passages = near.groupBy("word", "address", "passage").agg(F.count("*").alias("n"))
    pairs = passages.groupBy("word", "address").agg(F.sum("n").alias("n_both"), F.count("*").alias("n_passages"))
    pairs = stored(pairs.where(F.col("n_passages") >= PASSAGES), "word-pairs")
    counts = stored(word_counts(texts, pairs), "word-counts")
    n_words = counts.where("word = ''").agg(F.coalesce(F.max("n_word"), F.lit(0))).first()[0]
    addresses = near.groupBy("address").agg(F.count("*").alias("n_address"))
    rows = pairs.join(counts, "word").join(addresses, "address")
    information = F.log(F.lit(n_words) / F.col("n_address"))
    share = 1 + F.log(F.col("n_both") / F.col("n_word")) / information
    kind = F.when(share >= REMOVE_FROM, REMOVE).when(share >= GENERALISE_FROM, GENERALISE)
    return rows.where(information > 0).select("word", "address", kind.alias("kind")).where("kind is not null")


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans to take out of each text: its id, and ``spans`` (kind, start, end).

    Positions are code points from 0, the end exclusive. Addresses and numbers come first, by
    kind and start, then words to generalise, then words to remove. Only texts with personal
    data lose words; others stay whole. Null texts count as empty. Null and repeated ids are
    kept as they are. Further columns of ``docs`` are ignored.
    """
    scanned = stored(_scan(docs, id_col, text_col), "personal-data")
    near = scanned.select("row", F.explode("near").alias("near")).select("row", "near.*")
    words = near.join(disclosing_words(near, docs.select(text_col)), ["word", "address"])
    words = words.groupBy("row", "start", "end").agg(F.max("kind").alias("kind"))
    words = words.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("words"))
    spans = F.concat("found", F.coalesce("words", F.array().cast(SPANS)))
    return scanned.select("row", "id", "found").join(words, "row", "left").select(F.col("id").alias(id_col), spans.alias("spans"))


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with a name for each address or number, ``[word]`` for words to generalise,
    and nothing for words to remove. Of spans that overlap, the first to begin names all."""
    out, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= done:
            out += [text[done:start], {GENERALISE: "[word]", REMOVE: ""}.get(kind, f"[{kind}]")]
        done = max(done, end)
    return "".join(out) + text[done:]


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where.

    ``base_sha256`` digests the addresses and numbers as ``kind:start:end``, joined by commas;
    ``spans`` lists these and the words that disclose them. See ``personal_spans``.
    """
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    digest = F.sha2(_listed(_of_kinds(*BASE_KINDS)), 256).alias("base_sha256")
    return personal_spans(docs, id_col, text_col).select(id_col, *counts, digest, _listed(F.col("spans")).alias("spans"))
