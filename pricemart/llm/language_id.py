"""Word-by-word language identification with a linear-chain conditional random field.

Every word has features of its own (the whole word, its first and last letters, all runs of
three bytes). Learned transitions say how likely the next word stays in the same language.
Forward-backward gives each word's probabilities, also in texts that switch languages. A
text's language is the one with the largest share of its words. A text whose runs of letters are
far rarer than is usual in the languages of its words is probably in none that was learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from pricemart.llm.words import mixed, text_runs, word_hashes

#: Weights are found by hash in tables of so many rows, one table for each kind of feature.
ROWS = 1 << 15
#: A chain ends with its line, or after so many words, where the next chain begins.
CHAIN = 256
UNKNOWN = "und"
#: In a learned language, the runs of three letters are at most so much rarer than usual, on
#: average (natural logarithm), and in short texts by chance so much more, over the root of their number.
RARER, BY_CHANCE = 2.0, 4.0
#: Texts with fewer runs of three letters say too little to be called foreign.
TELLING = 100

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to letters: not those of signs like ``«``, ``–``, ``€`` or emoji."""
    after = np.append(data[1:], np.uint8(0))
    pair, triple, four = data == 0xC2, (data == 0xE2) & (after < 0xB0), (data == 0xF0) & (after == 0x9F)
    signs = pair | triple | four
    for i, lead in enumerate([pair | triple | four, triple | four, four], 1):
        signs[i:] |= lead[:-i]
    return _LETTER[data] & ~signs


class Words:
    """The words of a run of texts, their features and the chains they form."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        data = _LOWER[data]
        hashes, self.ends = word_hashes(data, bounds)
        white = (data == 32) | ((data >= 9) & (data <= 13))
        start = ~white
        start[1:] &= white[:-1]
        edges = bounds[:-1][bounds[:-1] < len(data)]
        start[edges] = ~white[edges]
        begins = np.flatnonzero(start)
        self.begins = begins
        wide = np.concatenate([np.full(3, 32, np.uint8), data, np.full(3, 32, np.uint8)]).astype(np.uint32)
        stop = np.concatenate([begins[1:], [len(data)]]) if len(begins) else begins
        blank = np.flatnonzero(white)
        near = np.searchsorted(blank, begins)
        if len(blank):
            stop = np.where(near < len(blank), np.minimum(stop, blank[np.minimum(near, len(blank) - 1)]), stop)
        first = [wide[begins + 3 + i] for i in range(3)]
        last = [wide[stop + 2 - i] for i in range(3)]
        self.fixed = [
            (hashes % np.uint64(ROWS)).astype(np.int64),
            self._row(first[0] + 256 * first[1]),
            self._row(first[0] + 256 * first[1] + 65536 * first[2]),
            self._row(last[0] + 256 * last[1]),
            self._row(last[0] + 256 * last[1] + 65536 * last[2]),
        ]
        self.triples = self._row(wide[2:-4] + 256 * wide[3:-3] + 65536 * wide[4:-2])
        letter = _letters(data)
        edge = np.concatenate([[True], letter | white, [True]])
        self.plain = letter & edge[:-2] & edge[2:]  # triples without digits and signs
        letters = np.concatenate([[0], np.cumsum(letter, dtype=np.int64)])
        self.lettered = letters[stop] > letters[begins]
        # Chains: a new one at each text, after each line break and after CHAIN words.
        n = len(begins)
        fresh = np.zeros(n + 1, bool)
        fresh[self.ends] = True
        fresh[np.searchsorted(begins, np.flatnonzero(data == 10))] = True
        heads = np.flatnonzero(fresh[:n])
        inside = np.arange(n) - np.repeat(heads, np.diff(heads, append=n))
        self.heads = np.flatnonzero(inside % CHAIN == 0)
        self.sizes = np.diff(self.heads, append=n)

    @staticmethod
    def _row(codes: np.ndarray) -> np.ndarray:
        codes = codes.astype(np.uint32) * np.uint32(2654435761)
        return (codes >> np.uint32(17)).astype(np.int64)


class LanguageField:
    """Weights of the field: ``tables`` by kind of feature, row and label; ``moves``."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.tables = np.zeros((6, ROWS, len(labels)), np.float32)
        self.moves = np.eye(len(labels)) * 2.0
        self.usual = np.zeros((ROWS, len(labels)), np.float32)

    def weights(self, words: Words) -> np.ndarray:
        """The sum of each word's feature weights for each label."""
        if not len(words.begins):
            return np.zeros((0, len(self.labels)), np.float32)
        out = np.add.reduceat(self.tables[5][words.triples], words.begins, axis=0)
        for table, rows in zip(self.tables, words.fixed):
            out += table[rows]
        return out

    def marginals(self, weights: np.ndarray, heads: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over all chains at once: label probabilities of each word, and
        expected moves between labels."""
        k = len(self.labels)
        order = np.argsort(-sizes, kind="stable")
        heads, sizes = heads[order], sizes[order]
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(1, longest + 1), side="right")
        own = np.exp(weights.astype(float) - weights.max(axis=1, keepdims=True)) if len(weights) else weights.astype(float)
        own += 1e-12
        step = np.exp(self.moves - self.moves.max())
        ahead = np.empty_like(own)
        now = np.full((len(heads), k), 1.0 / k)
        for t in range(longest):
            at = heads[: active[t]] + t
            now = (now[: active[t]] @ step if t else now) * own[at]
            now /= now.sum(axis=1, keepdims=True)
            ahead[at] = now
        out, moved = np.empty_like(own), np.zeros((k, k))
        back = np.ones((len(heads), k))
        for t in range(longest - 1, -1, -1):
            at = heads[: active[t]] + t
            both = ahead[at] * back[: active[t]]
            out[at] = both / both.sum(axis=1, keepdims=True)
            if t:
                later = own[at] * back[: active[t]]
                before = later @ step.T
                pairs = ahead[at - 1][:, :, None] * step * later[:, None, :]
                moved += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
                back[: active[t]] = before / before.sum(axis=1, keepdims=True)
        return out, moved

    def fit(self, texts: list[str], labels: np.ndarray, passes: int = 3, rate: float = 0.3, seed: int = 7) -> LanguageField:
        """Learn from texts of one language each.

        To learn how languages switch, lines are shuffled within batches of texts: words keep
        their labels, and chains run on from one text's piece into another's.
        """
        random = np.random.default_rng(seed)
        k = len(self.labels)
        for label in range(k):
            data = np.frombuffer("\n".join(t for t, own in zip(texts, labels) if own == label).encode(), np.uint8)
            words = Words(data, np.array([0, len(data)]))
            seen = np.bincount(words.triples[words.plain], minlength=ROWS).astype(float)
            seen += max(seen.sum(), 1.0) / 100 / ROWS  # a hundredth for runs that the sample lacks
            seen /= seen.sum()
            self.usual[:, label] = np.log(seen) - (seen * np.log(seen)).sum()
        pieces, marks, sizes = [], [], []
        for text, label in zip(texts, labels):
            words = text.split()
            at = 0
            while at < len(words):
                size = int(random.integers(4, 40))
                pieces.append(" ".join(words[at : at + size]))
                marks.append(label)
                sizes.append(len(words[at : at + size]))
                at += size
        marks, sizes = np.array(marks, np.int64), np.array(sizes, np.int64)
        tables, moves = np.full((6, ROWS, k), 1e-2), np.full((k, k), 1e-2)
        for _ in range(passes):
            order = random.permutation(len(pieces))
            for start in range(0, len(order), 1500):
                part = order[start : start + 1500]
                lines = [" ".join(pieces[i] for i in part[j : j + 3]) for j in range(0, len(part), 3)]
                data = np.frombuffer("\n".join(lines).encode(), np.uint8)
                words = Words(data, np.array([0, len(data)]))
                truth = np.repeat(marks[part], sizes[part])
                found, moved = self.marginals(self.weights(words), words.heads, words.sizes)
                error = -found
                error[np.arange(len(truth)), truth] += 1
                inner = np.ones(len(truth), bool)
                inner[words.heads] = False
                at = np.flatnonzero(inner)
                seen = np.bincount(truth[at - 1] * k + truth[at], minlength=k * k).reshape(k, k)
                slope = (seen - moved) / max(len(at), 1) * 100 - 1e-3 * self.moves
                moves += slope**2
                self.moves += rate * slope / np.sqrt(moves)
                spread = np.repeat(np.arange(len(truth)), np.diff(words.begins, append=len(data)))
                for kind, rows in enumerate([*words.fixed, words.triples]):
                    source = error if kind < 5 else error[spread]
                    slope = np.column_stack([np.bincount(rows, source[:, c], ROWS) for c in range(k)])
                    tables[kind] += slope**2
                    self.tables[kind] += (rate / (1 if kind < 5 else 4) * slope / np.sqrt(tables[kind])).astype(np.float32)
        return self

    def explained(self, words: Words, found: np.ndarray) -> np.ndarray:
        """Whether each text's runs of letters are usual in the likeliest languages of its words."""
        at = np.flatnonzero(words.plain)
        word = np.searchsorted(words.begins, at, side="right") - 1
        sums = np.concatenate([[0.0], np.cumsum(self.usual[words.triples[at], found.argmax(axis=1)[word]], dtype=float)])
        bounds = np.searchsorted(word, words.ends)
        n = np.diff(bounds)
        return (np.diff(sums[bounds]) >= -RARER * n - BY_CHANCE * np.sqrt(n)) | (n < TELLING)

    def predict(self, column: pa.Array) -> tuple[list[str], list[float], list[bool]]:
        """The language of each text, its share of the text's words, and whether it fits."""
        names, scores, fits = [], [], []
        for _, data, bounds in text_runs(column):
            words = Words(data, bounds)
            found, _ = self.marginals(self.weights(words), words.heads, words.sizes)
            # Words without letters count a little, for texts in which no other letter is known.
            total = np.concatenate([np.zeros((1, len(self.labels))), np.cumsum(found * np.where(words.lettered, 1, 1e-6)[:, None], axis=0)])
            share = total[words.ends[1:]] - total[words.ends[:-1]]
            count = share.sum(axis=1)
            fits += self.explained(words, found).tolist()
            for row, n in zip(share, count):
                best = int(row.argmax())
                names.append(self.labels[best])
                scores.append(min(1.0, float(row[best] / n)) if n else 0.0)
        return names, scores, fits


def learn_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 250,
    longest: int = 20_000,
) -> LanguageField:
    """Learn from a sample of labelled documents: for each language, those with the smallest
    hashes of their ids.

    The driver gets the whole texts of ``docs_per_language`` documents of each language at
    most, none of them longer than ``longest`` characters. Tasks send few more than these.
    Documents without text or label teach nothing; if there are no others, every text will be
    of unknown language.
    """
    usable = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) <= longest))
    usable = usable.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    likely = usable.join(F.broadcast(sizes), "lang").where(chance * F.col("n") <= 2 * docs_per_language)
    in_order = Window.partitionBy("lang").orderBy(chance, "id", "text")
    rows = likely.withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= docs_per_language).collect()
    rows.sort(key=lambda r: (r["place"], r["lang"]))
    labels = sorted({r["lang"] for r in rows})
    if not labels:
        return LanguageField([UNKNOWN])
    return LanguageField(labels).fit([r["text"] for r in rows], np.array([labels.index(r["lang"]) for r in rows]))


def identify_languages(docs: DataFrame, field: LanguageField, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``known`` to every document, from its whole text.

    Every text with a letter gets a learned language; ``known`` is false if it seems to be in
    none of them. Null texts and texts without letters get ``und``, 0 and false. Columns of
    these names are replaced; all others stay.
    """
    model = docs.sparkSession.sparkContext.broadcast(field)
    added = {"lang_pred": StringType(), "score": DoubleType(), "known": BooleanType()}
    docs = docs.drop(*added)
    at = docs.columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, *map(pa.array, model.value.predict(batch.column(at)))], [*batch.schema.names, *added])

    schema = StructType([*docs.schema.fields, *(StructField(name, kind) for name, kind in added.items())])
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) & (F.col("lang_pred") != UNKNOWN)
    otherwise = {"lang_pred": UNKNOWN, "score": 0.0, "known": False}
    return docs.mapInArrow(predict, schema).select(
        *docs.columns, *[F.when(lettered, F.col(name)).otherwise(value).alias(name) for name, value in otherwise.items()]
    )
