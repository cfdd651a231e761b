"""Pack tokenized examples into training sequences of one length.

Vector bin packing: a sequence has limits on its tokens, on the number of segments and on
the tokens that bear loss. The next segment is the one whose needs point most in the
direction of what is left (the largest dot product). Where none fits, an example is cut, so
sequences are full. The rest of each task goes to sequences as long as powers of two, which
need no padding either.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Examples among which a task chooses at a time.
POOL = 512
#: Distinct words after which a Python worker begins to forget those that no longer occur (about 60 MB in all).
MEMORY = 120_000

#: Where a letter meets other marks, the tokenizer begins a new word, but for apostrophes.
_SEAM = re.compile(r"[!#$%&*,.:;?](?<=[a-zß-öø-ÿ].)")


class WordEncoder:
    """Token ids of whole texts, as bytes; each distinct word is encoded once.

    Needs a tokenizer that drops white space and case and encodes runs of letters alone.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        # Python's lower() looks at the letters around a capital sigma, tokenizers don't, and
        # what looks like a special token must stay as it is.
        plain = [text if "\u03a3" in text or "<|" in text else _SEAM.sub(r" \g<0>", text.lower()) for text in texts]
        split = [text.replace("\n", " ").split(" ") for text in plain]
        if len(self.known) > MEMORY:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = set().union(*split).difference(known)
        known.update({word: older[word] for word in new if word in older})
        new = list(new.difference(known))
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            for word, encoding in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                known[word] = np.array(encoding.ids, "<u4").tobytes()
        return [b"".join([known[word] for word in words]) for words in split]


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python process, which keeps its memory from task to task."""
    return WordEncoder(tokenizer_json)


class Packer:
    """Fills one sequence after another from a pool of examples."""

    def __init__(self, length: int, max_segments: int, max_loss_tokens: int):
        self.limits = np.array([length, max_segments, max_loss_tokens], float)
        self.length, self.max_segments, self.max_loss = length, max_segments, max_loss_tokens
        self.examples: list[list] = []  # [key, ids, next token, first token with loss]
        self.needs = np.zeros((0, 3))

    def extend(self, examples: list[tuple[int, bytes, int]]) -> None:
        self.examples += [[key, ids, 0, loss_from] for key, ids, loss_from in examples]
        self.needs = np.array([self._need(x) for x in self.examples], float).reshape(-1, 3)

    @staticmethod
    def _need(example: list) -> tuple[int, int, int]:
        _, ids, start, loss_from = example
        n = len(ids) // 4
        return n - start, 1, n - max(start, loss_from)

    def sequence(self) -> list[tuple[int, bytes, int, int]]:
        """The segments (key, ids, start, length) of the next sequence."""
        left, out = self.limits.copy(), []
        while left.min() > 0 and self.examples:
            fits = (self.needs <= left).all(axis=1)
            last = left[1] == 1 and (self.needs[:, 0] >= left[0]).any()
            if fits.any() and not last:
                best = int(np.where(fits, self.needs @ (left / self.limits**2), -1).argmax())
            else:
                best = int(self.needs[:, 0].argmax())
            example = self.examples[best]
            tokens, _, loss = self.needs[best]
            take = int(min(tokens, left[0], tokens - loss + left[2]))
            out.append((example[0], example[1], example[2], take))
            left -= (take, 1, max(0, take - (tokens - loss)))
            example[2] += take
            if take == tokens:
                self.examples[best] = self.examples[-1]
                self.needs[best] = self.needs[-1]
                self.examples.pop()
                self.needs = self.needs[:-1]
            else:
                self.needs[best] = self._need(example)
        return out


def in_powers(segments: list[tuple[int, bytes, int, int]]) -> Iterator[list[tuple[int, bytes, int, int]]]:
    """Cut a sequence that isn't full into sequences as long as powers of two."""
    left, part, room = sum(x[3] for x in segments), [], 0
    for key, ids, start, length in segments:
        while length:
            room = room or 1 << (left.bit_length() - 1)
            take = min(length, room)
            part.append((key, ids, start, take))
            start, length, left, room = start + take, length - take, left - take, room - take
            if not room:
                yield part
                part = []


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    length: int = 2048,
    max_segments: int = 256,
    max_loss_tokens: int | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``length`` tokens.

    A document's tokens are those of its prompt, if there is a prompt column, those of its
    text, then ``end_id``; only prompts bear no loss. Documents are cut where that fills a
    sequence. Returns one row per segment: the id, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, and ``ids``.

    Null texts count as empty and give the end token alone. Null and repeated ids are kept
    as they are. Further columns of ``docs`` are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    limits = (length, max_segments, max_loss_tokens or length)
    end = np.array([end_id], "<u4").tobytes()
    texts = [F.coalesce(F.col(c), F.lit("")) for c in (text_col, prompt_col) if c]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(model.value), Packer(*limits)
        number, rows = TaskContext.get().partitionId() << 36, []

        def put(segments: list[tuple[int, bytes, int, int]]) -> None:
            nonlocal number
            offset = 0
            for key, ids, start, n in segments:
                own = ids[4 * start : 4 * (start + n)]
                rows.append((key, start, n, zlib.crc32(own), len(ids) // 4, number, offset, np.frombuffer(own, "<i4")))
                offset += n
            number += 1

        def flush() -> pa.RecordBatch:
            *plain, ids = zip(*rows)
            rows.clear()
            ends = pa.array(np.cumsum([0, *map(len, ids)], dtype=np.int32))
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32)))
            return pa.record_batch([*(pa.array(c, pa.int64()) for c in plain), lists], names)

        for batch in batches:
            for first in range(0, len(batch), POOL):
                part = batch.slice(first, POOL)
                encoded = encoder.encode(part.column(1).to_pylist())
                prompts = encoder.encode(part.column(2).to_pylist()) if prompt_col else [b""] * len(part)
                packer.extend([(k, p + t + end, len(p) // 4) for k, t, p in zip(part.column(0).to_pylist(), encoded, prompts)])
                while len(packer.examples) > POOL:
                    put(packer.sequence())
                    if len(rows) >= 2000:
                        yield flush()
        while packer.examples:
            segments = packer.sequence()
            for whole in [segments] if sum(x[3] for x in segments) == length else in_powers(segments):
                put(whole)
            if len(rows) >= 2000:
                yield flush()
        if rows:
            yield flush()

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    out = docs.select(F.col(id_col).cast("long").alias("id"), *[t.alias(f"text{i}") for i, t in enumerate(texts)]).mapInArrow(
        pack,
        "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>",
    )
    return out.withColumnRenamed("id", id_col)
