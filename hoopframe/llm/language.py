"""Language of texts by interpolated Kneser-Ney character models.

Each language has a model of a letter after up to three others within a word. A text gets
the language under which its letters cost least on average; if even that costs more than
the language's own training texts explain, it is rejected.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
_WORD = re.compile(r"[^\W\d_]+")
_FLUSH = 200_000
_U16 = np.uint64(16)


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    return _WORD.findall(text.lower()) if text else []


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter and word end with the three characters before it, 16 bits each, and the index of its word."""
    text = "".join("   " + w + " " for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) & np.uint64(0xFFFF)
    sizes = np.array([len(w) + ORDER for w in words], np.int64)
    row = np.repeat(np.arange(len(words)), sizes)
    at = np.flatnonzero(np.arange(len(codes)) - (np.cumsum(sizes) - sizes)[row] >= ORDER - 1)
    packed = np.zeros(len(at), np.uint64)
    for back in reversed(range(ORDER)):
        packed = packed << _U16 | codes[at - back]
    return packed, row[at]


def _grams_of(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for language, words in counts.items():
        keys, row = grams(list(words))
        seen, place = np.unique(keys, return_inverse=True)
        n = np.bincount(place, np.fromiter(words.values(), np.float64)[row]).astype(np.int64)
        yield pa.record_batch(
            [pa.array([language] * len(seen), pa.string()), pa.array(seen.view(np.int64)), pa.array(n)],
            names=["language", "gram", "n"],
        )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for text, language in zip(batch.column(0), batch.column(1).to_pylist()):
            counts[language].update(words_of(text.as_py()))
            if len(counts[language]) > _FLUSH:
                yield from _grams_of({language: counts.pop(language)})
    yield from _grams_of({k: v for k, v in counts.items() if v})


class _Level:
    """Counts of one order in sorted arrays, with each context's total and number of continuations."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts
        self.contexts, first = np.unique(keys >> _U16, return_index=True)
        self.totals = np.add.reduceat(counts, first)
        self.kinds = np.diff(np.r_[first, len(keys)])

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return at, table[at] == keys

    def mixed(self, keys: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Discounted estimate, with what the discount leaves given to the lower order's."""
        at, known = self._find(self.keys, keys)
        context, met = self._find(self.contexts, keys >> _U16)
        own = np.where(known, np.maximum(self.counts[at] - DISCOUNT, 0), 0)
        return np.where(met, (own + DISCOUNT * self.kinds[context] * lower) / self.totals[context], lower)


class LanguageModel:
    """Models of several languages, with the cost of all known letter sequences worked out in advance."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.levels = []
        self.keys = np.unique(np.concatenate([np.zeros(1, np.uint64), *(counts[x][0] for x in self.languages)]))
        for language in self.languages:
            order = np.argsort(counts[language][0])
            keys, n = (x[order] for x in counts[language])
            levels = [_Level(keys, n)]
            for size in range(ORDER - 1, 0, -1):  # lower orders count in how many different places a sequence follows
                keys, n = np.unique(keys & np.uint64((1 << 16 * size) - 1), return_counts=True)
                levels.append(_Level(keys, n))
            self.levels.append(levels)
        self.costs = self._cost(self.keys)
        self.mean, self.spread = [], []
        for i, language in enumerate(self.languages):
            keys, n = counts[language]
            cost = self.costs[np.searchsorted(self.keys, keys), i]
            self.mean.append(np.average(cost, weights=n))
            self.spread.append(np.sqrt(np.average((cost - self.mean[-1]) ** 2, weights=n)))

    def _cost(self, keys: np.ndarray) -> np.ndarray:
        columns = []
        for levels in self.levels:
            p = np.full(len(keys), 1 / 65536)
            for size, level in enumerate(reversed(levels), 1):
                p = level.mixed(keys & np.uint64((1 << 16 * size) - 1), p)
            columns.append(-np.log(p))
        return np.array(columns).T.reshape(len(keys), len(self.languages))

    def word_costs(self, words: list[str]) -> np.ndarray:
        """For each word its cost in each language, then its number of letters and ends."""
        keys, row = grams(words)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        costs = self.costs[at]
        new = self.keys[at] != keys
        if new.any():
            costs[new] = self._cost(keys[new])
        sums = [np.bincount(row, column, len(words)) for column in costs.T]
        return np.array([*sums, np.bincount(row, minlength=len(words))]).T


class _Reader:
    """Judges texts in small groups and remembers the costs of words."""

    def __init__(self, model: LanguageModel, limit: int = 300_000):
        self.model, self.limit = model, limit
        self.known: dict[str, int] = {}
        self.costs = np.zeros((0, len(model.languages) + 1))

    def __call__(self, texts: list[str | None]) -> list[tuple[str | None, float, bool]]:
        split = [words_of(t) for t in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            self.costs = self.costs[:0]
            new = list(set().union(*split))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.costs = np.concatenate([self.costs, self.model.word_costs(new)])
        return [self._judge(words) for words in split]

    def _judge(self, words: list[str]) -> tuple[str | None, float, bool]:
        if not words or not self.model.languages:
            return None, 0.0, False
        *sums, n = self.costs[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(0)
        costs = np.array(sums) / n
        best = int(np.argmin(costs))
        share = 1 / np.exp(-(costs - costs[best]) * np.sqrt(n)).sum()  # neighbouring letters aren't independent
        limit = self.model.mean[best] + self.model.spread[best] * (0.5 + 6 / np.sqrt(n))
        return self.model.languages[best], float(share), bool(costs[best] <= limit)


def train(df: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count the letter sequences of all rows that have a language.

    Only these counts reach the driver. Their number is bounded by the alphabets' sequences of four
    letters, whatever the number of rows. Null and empty texts add nothing.
    """
    rows = df.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(text, F.col(language).cast("string"))
    counted = rows.mapInArrow(_count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    names, keys = table["language"].to_numpy(), table["gram"].to_numpy().view(np.uint64)
    n = table["n"].to_numpy()
    return LanguageModel({x: (keys[names == x], n[names == x]) for x in set(names)})


def identified(df: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct of ``language``, ``score`` (0 to 1, its share of the evidence) and ``accepted`` for each whole text.

    Null texts and texts without letters have no language, score 0 and aren't accepted.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double, accepted boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        read = _Reader(sent.value)
        for batch in batches:
            found = [row for i in range(0, len(batch), 64) for row in read(batch.iloc[i : i + 64].tolist())]
            yield pd.DataFrame(found, columns=["language", "score", "accepted"])

    return judge(F.col(text))
