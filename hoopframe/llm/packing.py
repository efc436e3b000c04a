"""Packing tokenised documents into training sequences of equal attention cost.

A sequence's cost is estimated as a linear term in its tokens plus a quadratic
term in the length of each document piece in it, since attention stays within a
document. Documents go in descending length to the sequence of lowest cost that has
room left, and are cut where it is full.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hoopframe.llm.support import file_bytes, keep_short, spaced_words

#: Cost of a token by itself, in units of attending to one other token: about 12 x width / 2 for a width of 1024.
LINEAR_COST = 6144


def capacities(total: int, size: int) -> list[int]:
    """Sequence lengths that hold ``total`` tokens exactly: full ones, then one for each power of two in the rest."""
    rest = total % size
    return [size] * (total // size) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def balance(lengths: list[int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Assign documents to sequences: ``(document, start, length, sequence, offset)`` for each piece.

    Pieces of a full sequence's length are cut off first. The rest of each document,
    longest first, goes to the cheapest sequence with room. Every sequence is filled.
    """
    room = capacities(sum(lengths), size)
    whole, placed, rests = 0, [], []
    for doc, n in enumerate(lengths):
        for start in range(0, n - size + 1, size):
            placed.append((doc, start, size, whole, 0))
            whole += 1
        if n % size:
            rests.append((-(n % size), doc))
    used = [0] * len(room)
    open_sequences = [(0, s) for s in range(whole, len(room))]
    for negative, doc in sorted(rests):
        left, start = -negative, lengths[doc] + negative
        while left:
            cost, s = open_sequences[0]
            n = min(left, room[s] - used[s])
            placed.append((doc, start, n, s, used[s]))
            used[s], start, left = used[s] + n, start + n, left - n
            if used[s] < room[s]:
                heapq.heapreplace(open_sequences, (cost + LINEAR_COST * n + n * n, s))
            else:
                heapq.heappop(open_sequences)
    return placed


class Ids:
    """Token ids of whole texts from a byte-level ``tokenizers`` file, with words remembered.

    The words of a group of texts that aren't known yet are encoded in one call. The
    tokens' lengths in bytes then tell where each word ends.
    """

    def __init__(self, content: bytes, limit: int = 400_000):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(content.decode())
        self._limit = limit
        self._known: dict[str, bytes] = {}
        added = {i: t.content.encode() for i, t in self._library.get_added_tokens_decoder().items()}
        pieces = self._library.get_vocab(with_added_tokens=True)
        self._bytes_of = np.zeros(max(pieces.values()) + 1, np.int64)  # a byte-level token has one character for each byte
        for piece, i in pieces.items():
            self._bytes_of[i] = len(added.get(i, piece))

    def _encode(self, text: str) -> np.ndarray:
        # Without the tokens' places in the text, which take half of the time.
        return np.array(self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        ids = self._encode(" " + " ".join(words))
        ends = np.cumsum([1 + len(w.encode()) for w in words])
        cuts = [0, *(4 * np.searchsorted(np.cumsum(self._bytes_of[ids]), ends, "right")).tolist()]
        data = ids.tobytes()
        self._known.update(zip(words, (data[i:j] for i, j in zip(cuts, cuts[1:]))))

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [spaced_words(t) for t in texts]
        words = {w for parts in split for w in set(parts[1:]).difference(self._known)}
        if len(self._known) + len(words) > self._limit:
            keep_short(self._known, self._limit // 2)
            words = {w for parts in split for w in parts[1:]}.difference(self._known)
        if words:
            self._learn(list(words))
        return [self._encode(first).tobytes() + b"".join(map(self._known.__getitem__, rest)) for first, *rest in split]


def pack_documents(
    df: DataFrame, tokenizer_path: str, end_id: int, size: int = 2048, group_tokens: int = 1 << 20,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``size`` tokens.

    One row per piece: ``key``, ``start`` (the document's tokens before it), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Each document ends with ``end_id``; a null or
    empty text is that id alone. The tokenizer must be byte-level, so that words encode
    independently of those before.

    Documents are packed in groups of about ``group_tokens`` tokens in the order
    in which tasks read them: no row moves, and memory is bounded by a group and its
    longest document. The sequences of a group are all full, except that the last
    few have the lengths of the powers of two that add up to what remains. Repeated rows
    and null keys are documents of their own.
    """
    content = df.sparkSession.sparkContext.broadcast(file_bytes(tokenizer_path))
    rows = df.select(key, text)
    kind = rows.schema[key].dataType.simpleString()
    names = [key, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]

    def pack(keys: list, docs: list[bytes], first: int) -> pa.RecordBatch:
        lengths = [len(d) // 4 for d in docs]
        pieces = balance(lengths, size)
        doc, start, n, sequence, offset = zip(*pieces)
        return pa.record_batch(
            [
                pa.concat_arrays(keys).take(pa.array(doc)),
                pa.array(start, pa.int64()),
                pa.array(n, pa.int64()),
                pa.array([docs[d][4 * s : 4 * (s + k)] for d, s, k, _, _ in pieces], pa.binary()),
                pa.array([lengths[d] for d in doc], pa.int64()),
                pa.array([first + s for s in sequence], pa.int64()),
                pa.array(offset, pa.int64()),
            ],
            names=names,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = Ids(content.value), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40  # the same when a lost task runs again
        keys: list = []
        docs: list[bytes] = []
        held = 0
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                new = [d + end for d in ids([value or "" for value in part.column(1).to_pylist()])]
                keys.append(part.column(0))
                docs += new
                held += sum(map(len, new)) // 4
                if held >= group_tokens:
                    yield pack(keys, docs, sequence)
                    sequence += len(capacities(held, size))
                    keys, docs, held = [], [], 0
        if docs:
            yield pack(keys, docs, sequence)

    schema = (
        f"`{key}` {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, `offset` long"
    )
    return rows.mapInArrow(run, schema)
