"""Align the tokens of two tokenizers over a corpus, and count which ones end together.

The first tokenizer (A) is a byte-level one, the second (B) has pieces with byte fallback and
puts a space before each text. Where tokens of both end at the same byte, a group ends, and
the last two tokens of the group are linked. Most groups are one token on either side with
the same bytes: for these an array gives B's id for each of A's, and one vector as long as A's
vocabulary counts them all. Only the other links are counted by a shuffle. Of two tokens that
end together one is a suffix of the other, so the vocabularies bound the number of such pairs,
whatever the size of the corpus.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.counts import summed
from pricemart.llm.storage import stored

#: Texts that a task splits into words at a time.
POOL = 256
#: Distinct words whose groups a Python worker remembers at a time.
MEMORY = 200_000

#: How byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Both tokenizers begin a token at a single space between two words.
_SPACE = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACE = re.compile(r"\A\s|\s\s|\s\Z")


def byte_tokens(tokenizer_json: str) -> list[bytes]:
    """The bytes of each token of a byte-level tokenizer; none for special tokens."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokenizer = json.loads(tokenizer_json)
    special = {token["id"] for token in tokenizer["added_tokens"]}
    vocabulary = tokenizer["model"]["vocab"]
    tokens = [b""] * (max([*vocabulary.values(), *special]) + 1)
    for text, i in vocabulary.items():
        if i not in special:
            tokens[i] = bytes(byte[c] for c in text)
    return tokens


def piece_tokens(pieces) -> list[bytes]:
    """The bytes of each piece of a sentencepiece model; none for control pieces."""
    tokens = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        if "▁" in piece.lstrip("▁"):
            raise ValueError(f"piece {i} holds a space after other characters, so words can't be encoded alone")
        if pieces.is_byte(i):
            tokens.append(bytes([int(piece[1:-1], 16)]))
        elif pieces.is_control(i) or pieces.is_unknown(i):
            tokens.append(b"")
        else:
            tokens.append(piece.replace("▁", " ").encode())
    return tokens


class TokenLinks:
    """Numbers for all links that two vocabularies allow.

    The link of A's token ``a`` to B's token of the same bytes, ``same[a]``, has the number
    ``a``. All others follow in the order of ``pairs`` (``a * size_b + b``).
    """

    def __init__(self, a_tokens: list[bytes], b_tokens: list[bytes]):
        self.size_a, self.size_b = len(a_tokens), len(b_tokens)
        a_ids = {token: i for i, token in enumerate(a_tokens) if token}
        b_ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(b_tokens):
            if token:
                b_ids.setdefault(token, []).append(i)
        self.same = np.array([b_ids.get(token, [-1])[-1] for token in a_tokens])
        pairs = {a * self.size_b + b for token, a in a_ids.items() for k in range(len(token)) for b in b_ids.get(token[k:], ())}
        for token, ids in b_ids.items():
            ends = [a_ids[token[k:]] for k in range(1, len(token)) if token[k:] in a_ids]
            pairs.update(a * self.size_b + b for a in ends for b in ids)
        self.pairs = np.array(sorted(pairs), np.int64)
        self.b_of = np.concatenate([self.same, self.pairs % self.size_b])

    def numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        other = self.size_a + np.searchsorted(self.pairs, a * self.size_b + b)
        return np.where(self.same[a] == b, a, other).astype("<i4")


class Aligner:
    """Groups and links of whole texts; each distinct word is encoded once."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        a_tokens, self.b_tokens = byte_tokens(tokenizer_json), piece_tokens(self.pieces)
        self.links = TokenLinks(a_tokens, self.b_tokens)
        ranks = {token: i for i, token in enumerate(a_tokens) if token}
        self.bytes = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_length = np.array([len(token) for token in a_tokens])
        self.b_length = np.array([len(token) for token in self.b_tokens])
        self.exact_text = [f"{a}|{b}" for a, b in enumerate(self.links.same)]
        self.known: dict[str, tuple[str, bytes, int, int] | None] = {}

    def learn(self, words: list[str]) -> None:
        """Remember each word's groups as text, link numbers, and tokens of A and of B.

        A word that B doesn't give back byte by byte gets None.
        """
        b_ids = self.pieces.encode(words, num_threads=1)
        kept = []
        for word, ids in zip(words, b_ids):
            if b"".join([self.b_tokens[i] for i in ids]) == b" " + word.encode():
                kept.append((word, ids))
            else:
                self.known[word] = None
        if not kept:
            return
        a_ids = [self.bytes.encode_ordinary(" " + word) for word, _ in kept]
        a, b = (np.concatenate([np.array(ids) for ids in side]) for side in (a_ids, [ids for _, ids in kept]))
        a_ends, b_ends = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        a_last = np.searchsorted(a_ends, b_ends)
        b_last = np.flatnonzero(a_ends[a_last] == b_ends)
        a_last = a_last[b_last]
        numbers = self.links.numbers(a[a_last], b[b_last])
        # Groups, as text; those of one token on either side are known beforehand.
        text = [self.exact_text[n] if n < self.links.size_a else "" for n in numbers.tolist()]
        a, b = a.tolist(), b.tolist()
        for g in np.flatnonzero(numbers >= self.links.size_a).tolist():
            a_from, b_from = (a_last[g - 1] + 1, b_last[g - 1] + 1) if g else (0, 0)
            own_a, own_b = a[a_from : a_last[g] + 1], b[b_from : b_last[g] + 1]
            text[g] = ",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b))
        ends = np.searchsorted(b_last, np.cumsum([len(ids) for _, ids in kept])).tolist()
        first = 0
        for (word, ids), own_a, last in zip(kept, a_ids, ends):
            self.known[word] = (";".join(text[first:last]), numbers[first:last].tobytes(), len(own_a), len(ids))
            first = last

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """Per text: tokens of A and of B, the groups as text, and the link numbers."""
        if len(self.known) > MEMORY:
            self.known.clear()
        split = [(_SPACE.split(text) if _OTHER_SPACE.search(text) else text.split(" ")) if text else [] for text in texts]
        new = list({word for words in split for word in words if word not in self.known})
        for i in range(0, len(new), 10_000):
            self.learn(new[i : i + 10_000])
        for words in split:
            found = [self.known[word] for word in words]
            if not found or None in found:
                yield 0, 0, "", np.zeros(0, np.int32)
                continue
            groups, numbers, n_a, n_b = zip(*found)
            yield sum(n_a), sum(n_b), ";".join(groups), np.frombuffer(b"".join(numbers), "<i4")


@functools.lru_cache(maxsize=1)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """The aligner of this Python process, which keeps its memory from task to task."""
    return Aligner(tokenizer_json, piece_model)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few texts at a time, as one may have thousands of tokens."""
    for batch in batches:
        for first in range(0, len(batch), POOL):
            yield batch.slice(first, POOL)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = pa.array(np.cumsum([0, *map(len, rows)], dtype=np.int32))
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rows).astype(np.int32)))


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text with both tokenizers and cut the tokens into groups.

    Returns per document: its id; ``n_a`` and ``n_b``, the tokens of either side; ``groups``,
    as ``a1,a2|b1;a3|b2,b3`` with the ids in order; and the numbers of its links, in
    ``exact`` (one token on either side, with the same bytes) and ``irregular`` (others).

    Null and empty texts, and those that either tokenizer doesn't give back byte by byte, have
    no tokens. Strings of special tokens are plain text. Null and repeated ids are kept as they
    are. Further columns of ``docs`` are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(*model.value)
        for part in _slices(batches):
            n_a, n_b, groups, links = zip(*tokens.align(part.column(1).to_pylist()))
            exact = [own < tokens.links.size_a for own in links]
            yield pa.record_batch(
                [
                    part.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()),
                    _lists([own[is_exact] for own, is_exact in zip(links, exact)]),
                    _lists([own[~is_exact] for own, is_exact in zip(links, exact)]),
                ],
                ["id", "n_a", "n_b", "groups", "exact", "irregular"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    out = texts.mapInArrow(align, "id long, n_a long, n_b long, groups string, exact array<int>, irregular array<int>")
    return out.withColumnRenamed("id", id_col)


def link_counts(aligned: DataFrame, links: TokenLinks) -> np.ndarray:
    """How often each link stands in the corpus, by its number."""

    def count_exact(column: pa.Array) -> np.ndarray:
        total = np.zeros(links.size_a, np.int64)
        for first in range(0, len(column), POOL):
            np.add.at(total, column.slice(first, POOL).flatten().to_numpy(), 1)
        return total

    def count_irregular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for part in _slices(batches):
            np.add.at(total, part.column(0).flatten().to_numpy(), 1)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["number", "n"])

    size = len(links.b_of)
    counts = np.zeros(size, np.int64)
    counts[: links.size_a] = summed(aligned.select("exact"), count_exact, links.size_a)
    irregular = aligned.select("irregular").mapInArrow(count_irregular, "number long, n long")
    for number, n in irregular.groupBy("number").agg(F.sum("n")).toLocalIterator():
        counts[number] = n
    return counts


def alignment_summary(docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well do two tokenizers' tokens fit together, in each document and over the corpus?

    Per document: ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is
    the most frequent one of B's token, ties included), ``count_sum`` (the corpus-wide counts
    of its links' pairs, summed) and ``groups_sha256`` of the groups as text (empty if
    there are no tokens). See ``align_tokens`` for odd texts.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(docs, tokenizer_json, piece_model, id_col, text_col)
    aligned = stored(aligned.select(id_col, "n_a", "n_b", digest.alias("groups_sha256"), "exact", "irregular"), "token-links")
    links = aligner(tokenizer_json, piece_model).links
    counts = link_counts(aligned, links)
    best = np.zeros(links.size_b, np.int64)
    np.maximum.at(best, links.b_of, np.where(links.b_of >= 0, counts, 0))
    weights = docs.sparkSession.sparkContext.broadcast(np.stack([counts, counts == best[links.b_of]]))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            n_links, sums = np.zeros(len(batch), np.int64), np.zeros((2, len(batch)), np.int64)
            for column in batch.columns[4:]:
                ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
                upto = np.pad(weights.value[:, column.flatten().to_numpy()].cumsum(axis=1), ((0, 0), (1, 0)))
                n_links += np.diff(ends)
                sums += upto[:, ends[1:]] - upto[:, ends[:-1]]
            key, n_a, n_b, groups_sha256 = batch.columns[:4]
            columns = [key, n_a, n_b, *map(pa.array, (n_links, n_links, sums[1], sums[0])), groups_sha256]
            yield pa.record_batch(columns, names)

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    schema = ", ".join(f"{name} long" for name in names[:-1]) + ", groups_sha256 string"
    return aligned.mapInArrow(total, schema).withColumnRenamed("id", id_col)
