"""Token counts under a SentencePiece BPE vocabulary, without building token lists.

Byte-pair merging runs on a linked list of symbols with a heap of adjacent
pairs: the pair of lowest rank merges first. Only the number of merges is kept;
the count is the number of starting symbols less the merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from hoopframe.llm.support import Memo, file_bytes

_SPACE = "▁"
_SEGMENTS = re.compile(r"^[^ ]+| +[^ ]*")
_PROBE = "Some words,  two spaces\nand é世\U0001f600 ﬁ end"


class PieceCounter:
    """Counts the tokens of texts for one vocabulary.

    Pieces join words only through leading spaces, so a text is counted word by
    word and frequent words are remembered.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        self.rank = {
            library.id_to_piece(i): -library.get_score(i)
            for i in range(library.get_piece_size())
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))
        }
        joined = [p for p in self.rank if len(p) > 1]
        if any(_SPACE in p.lstrip(_SPACE) for p in joined):
            raise ValueError("the vocabulary has pieces that reach across a space")
        self._lines = not any("\n" in p for p in joined)
        self._after_space = Memo(lambda word: self.merge(_SPACE + word))
        self._segment = Memo(lambda part: self.merge(part.replace(" ", _SPACE)))
        if self.count(_PROBE) != len(library.encode(_PROBE)):
            raise ValueError("the vocabulary needs a normalisation that isn't supported")

    def merge(self, text: str) -> int:
        """Tokens of ``text``, spaces already written as the vocabulary writes them."""
        rank, n = self.rank, len(text)
        symbol = list(text)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, 2) for i in range(n - 1) if (r := rank.get(text[i : i + 2])) is not None]
        heapify(heap)
        merges = 0
        while heap:
            _, i, size = heappop(heap)
            j = after[i]
            if not symbol[i] or j >= n or len(symbol[i]) + len(symbol[j]) != size:
                continue  # one of the two has merged with another symbol since
            symbol[i] += symbol[j]
            symbol[j] = ""
            merges += 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (r := rank.get(symbol[i] + symbol[k])) is not None:
                    heappush(heap, (r, i, size + len(symbol[k])))
            if (h := before[i]) >= 0 and (r := rank.get(symbol[h] + symbol[i])) is not None:
                heappush(heap, (r, h, size + len(symbol[h])))
        as_bytes = sum(len(s.encode()) - 1 for s in symbol if len(s) == 1 and s not in rank)
        return n - merges + as_bytes

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = " " + text.replace(_SPACE, " ")
        lines = text.split("\n") if self._lines else [text]
        total = len(lines) - 1
        for line in lines:
            if "  " in line or line.endswith(" "):
                total += sum(map(self._segment.__getitem__, _SEGMENTS.findall(line)))
            elif line:
                first, *words = line.split(" ")
                total += (self._segment[first] if first else 0) + sum(map(self._after_space.__getitem__, words))
        return total


def count_tokens(df: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's whole text.

    The SentencePiece model at ``model_path`` must be a BPE vocabulary that
    leaves texts as they are. No begin, end or padding tokens count. A null or
    empty text has zero bytes and tokens. Repeated rows and null keys keep one
    result row each; other columns are ignored.
    """
    model = df.sparkSession.sparkContext.broadcast(file_bytes(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model.value)
        for batch in batches:
            sizes, counts = [], []
            for value in batch.column(1):
                body = value.as_py() or ""
                sizes.append(len(body.encode()))
                counts.append(counter.count(body))
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                names=[key, "n_bytes", "n_tokens"],
            )

    rows = df.select(key, text)
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, n_bytes long, n_tokens long")
