"""Byte-level BPE encoding and decoding as a reduction over a binary tree.

Token lists form a monoid: the encoding of a joined text follows from the
encodings of its two halves. A list of tokens is the encoding of its bytes exactly
when every two neighbours, encoded together, give these same two tokens. So
joining two lists re-encodes a small window at the seam and widens it until the
tokens on its edges agree with their neighbours outside; everything farther away
then stays as it is. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hoopframe.llm.support import Memo, file_bytes, spaced_words

#: The pattern that cuts a text into pieces; no token crosses a cut.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_LEAF = 8
_SHORT = 64
_NONE = 1 << 60


class ByteBpe:
    """Encoder and decoder for a table of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self._rank_of = ranks, ranks.get
        self.tokens = {rank: piece for piece, rank in ranks.items()}
        self._split = regex.compile(pattern)
        self._leaves = Memo(self._merge)
        self._pairs: dict[tuple[int, int], bool] = {}
        self._pieces = Memo(self.encode_piece)
        self._words = Memo(lambda word: self._encode_span(" " + word))

    @classmethod
    def from_file(cls, content: bytes) -> ByteBpe:
        """From lines of a base64 byte string and its rank."""
        pairs = (line.split() for line in content.splitlines() if line)
        return cls({base64.b64decode(piece): int(rank) for piece, rank in pairs})

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Plain merging of a byte string, lowest rank first, then leftmost."""
        if len(data) > _SHORT:
            return self._merge_long(data)
        rank = self._rank_of
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank(data[i : i + 2], _NONE) for i in range(len(data) - 1)]
        while pairs and (best := min(pairs)) != _NONE:
            at = pairs.index(best)
            joined = parts[at] + parts[at + 1]
            parts[at : at + 2] = [joined]
            del pairs[at]
            if at:
                pairs[at - 1] = rank(parts[at - 1] + joined, _NONE)
            if at < len(pairs):
                pairs[at] = rank(joined + parts[at + 1], _NONE)
        return tuple(map(self.ranks.__getitem__, parts))

    def _merge_long(self, data: bytes) -> tuple[int, ...]:
        """The same with a heap of pairs, for windows that a run of equal characters has made long."""
        rank, n = self._rank_of, len(data)
        ends, before = list(range(1, n + 1)), list(range(-1, n))  # each part's end, and the start of the part before it
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(data[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if middle is None or middle == n or ends[middle] != end:
                continue  # one of the two has been merged since
            ends[start], ends[middle] = end, None
            if end < n:
                before[end] = start
                if (r := rank(data[start : ends[end]])) is not None:
                    heapq.heappush(heap, (r, start, ends[end]))
            if start and (r := rank(data[before[start] : end])) is not None:
                heapq.heappush(heap, (r, before[start], end))
        return tuple(self.ranks[data[i:end]] for i, end in enumerate(ends) if end is not None)

    def _agree(self, a: int, b: int) -> bool:
        """Whether two neighbouring tokens stay as they are when encoded together."""
        known = self._pairs.get((a, b))
        if known is None:
            if len(self._pairs) >= 500_000:
                self._pairs.clear()
            known = self._pairs[a, b] = self._merge(self.tokens[a] + self.tokens[b]) == (a, b)
        return known

    def join(self, left: Sequence[int], right: Sequence[int]) -> Sequence[int]:
        """The encoding of two joined byte strings from their encodings."""
        if not left or not right or self._agree(left[-1], right[0]):
            return left + right
        i, j, step = len(left) - 1, 1, 1
        while True:
            middle = self._merge(self.decode(left[i:] + right[:j]))
            wider_left = i > 0 and not self._agree(left[i - 1], middle[0])
            wider_right = j < len(right) and not self._agree(middle[-1], right[j])
            if not (wider_left or wider_right):
                return left[:i] + middle + right[j:]
            # Doubled steps, so that a long window is re-encoded a few times only.
            i, j = max(0, i - step * wider_left), min(len(right), j + step * wider_right)
            step *= 2

    def encode_bytes(self, data: bytes) -> tuple[int, ...]:
        """Halves encoded on their own, level by level, then joined up the tree."""
        if len(data) <= _LEAF:
            return self._leaves[data]
        half = len(data) // 2
        return self.join(self.encode_bytes(data[:half]), self.encode_bytes(data[half:]))

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        whole = self.ranks.get(data)
        return self.encode_bytes(data) if whole is None else (whole,)

    def _encode_span(self, text: str) -> bytes:
        ids = [i for piece in self._split.findall(text) for i in self._pieces[piece]]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; strings of special tokens are ordinary text."""
        first, *words = spaced_words(text)
        return np.frombuffer(self._encode_span(first) + b"".join(map(self._words.__getitem__, words)), "<u4")

    def decode(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(df: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``token_ids`` (array of int) of each row's whole text.

    A null or empty text has no tokens. Repeated rows and null keys keep one
    result row each; other columns are ignored.
    """
    return _with_encoder(df, ranks_path, key, text, "token_ids array<int>", _ids_columns)


def round_trip_digests(df: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the text decoded from them.

    ``ids_sha256`` is over the decimal ids joined by commas. It compares two
    encoders, and ``decoded_sha256`` an encoder with its input, without moving
    token lists. Null texts count as empty.
    """
    return _with_encoder(df, ranks_path, key, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digest_columns)


def _ids_columns(bpe: ByteBpe, texts: Iterator[str]) -> list[pa.Array]:
    return [pa.array([bpe.encode(t).astype("<i4") for t in texts], pa.list_(pa.int32()))]


def _digest_columns(bpe: ByteBpe, texts: Iterator[str]) -> list[pa.Array]:
    names = [str(i) for i in range(max(bpe.tokens, default=0) + 1)]
    counts, encoded, decoded = [], [], []
    for t in texts:
        ids = bpe.encode(t).tolist()
        counts.append(len(ids))
        encoded.append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
        decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
    return [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]


def _with_encoder(df: DataFrame, ranks_path: str, key: str, text: str, columns: str, compute) -> DataFrame:
    content = df.sparkSession.sparkContext.broadcast(file_bytes(ranks_path))
    rows = df.select(key, text)
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, {columns}"
    names = [key, *(c.split()[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.from_file(content.value)
        for batch in batches:
            texts = (value.as_py() or "" for value in batch.column(1))
            yield pa.record_batch([batch.column(0), *compute(bpe, texts)], names=names)

    return rows.mapInArrow(run, schema)
