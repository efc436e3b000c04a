"""Near-duplicate texts by 64-bit SimHash, joined over a binary trie.

Fingerprints within a few bits of each other are found by walking a binary trie
of fingerprints against itself: a pair of nodes carries the number of bits in
which their prefixes differ, and is dropped once that number exceeds the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.llm.components import components
from hoopframe.llm.support import staged

SEED = 42
_BITS = 64
_AT_ONCE = 100_000


def simhash(text: str | None, words: int = 3) -> int:
    """Majority bits over the hashes of all runs of ``words`` words, repeats included.

    A-Z count as a-z; words end at ASCII white space. A text of fewer words is one
    run, and one without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    runs = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) > words else [b" ".join(parts)]
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.dtype("<u8"))
    votes = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), 255 * 64):  # sums of 255 bits fit a byte
        part = hashes[start : start + 255 * 64]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        full = len(part) // 255 * 255
        votes += bits[:full].reshape(-1, 255, _BITS).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        votes += bits[full:].sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``bits``, the text's SimHash as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(value.as_py(), words) for value in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], names=[key, "bits"])

    rows = df.select(key, text)
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, bits long")


def trie_pairs(values: np.ndarray, groups: np.ndarray, depth: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of one group whose lowest ``depth`` bits differ in ``budget`` places at most.

    ``values`` are sorted within each group and distinct there. A trie node is a
    range of this array, so that the trie needs no nodes of its own.
    """
    edges = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True])
    lo, hi = edges[:-1], edges[1:]
    pairs = np.stack([lo, hi, lo, hi, np.zeros_like(lo)])[:, hi - lo > 1]
    for bit in reversed(range(depth)):
        ones = np.r_[0, np.cumsum(values >> np.uint64(bit) & np.uint64(1), dtype=np.int64)]
        a, b, c, d, errors = pairs
        ab, cd = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])  # where the ones of each node begin
        same = a == c
        pairs = np.concatenate(
            [
                np.stack([a, ab, c, cd, errors]),
                np.stack([ab, b, cd, d, errors]),
                np.stack([a, ab, cd, d, errors + 1]),
                np.stack([ab, b, c, cd, errors + 1])[:, ~same],
            ],
            axis=1,
        )
        a, b, c, d, errors = pairs
        pairs = pairs[:, (errors <= budget) & (b > a) & (d > c) & ((a != c) | (b - a > 1))]
    return pairs[0], pairs[2]


def _links(batches: Iterator[pa.RecordBatch], budget: int, blocks: list[int]) -> Iterator[pa.RecordBatch]:
    """Walk the tries of whole groups, many at a time. Columns: choice, prefix, rest, bits, node."""
    choices = list(combinations(range(len(blocks) - 1), 2))
    masks = np.array([(1 << b) - (1 << a) for a, b in zip(blocks, blocks[1:])], np.uint64)
    depth = _BITS - min(blocks[i + 1] - blocks[i] + blocks[j + 1] - blocks[j] for i, j in choices)

    def walk(rows: list[np.ndarray]) -> pa.RecordBatch:
        choice, prefix, rest, bits, node = rows
        group = np.cumsum(np.r_[False, (choice[1:] != choice[:-1]) | (prefix[1:] != prefix[:-1])])
        i, j = trie_pairs(rest.view(np.uint64), group, depth, budget)
        differ = (bits[i] ^ bits[j]).view(np.uint64)
        equal = (differ[:, None] & masks) == 0  # a pair counts only where its first two equal blocks are the prefix
        first = np.argmax(equal, axis=1)
        equal[np.arange(len(i)), first] = False
        second = np.argmax(equal, axis=1)
        wanted = np.array(choices)[choice[i]].reshape(-1, 2)
        keep = (first == wanted[:, 0]) & (second == wanted[:, 1])
        return pa.record_batch([pa.array(node[i[keep]]), pa.array(node[j[keep]])], names=["a", "b"])

    held = None
    for batch in batches:
        new = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        held = new if held is None else [np.r_[x, y] for x, y in zip(held, new)]
        if len(held[0]) >= _AT_ONCE:
            changes = np.flatnonzero((held[0][1:] != held[0][:-1]) | (held[1][1:] != held[1][:-1]))
            if len(changes):
                cut = changes[-1] + 1
                yield walk([x[:cut] for x in held])
                held = [x[cut:] for x in held]
    if held is not None and len(held[0]):
        yield walk(held)


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has one row for each distinct ``bits``, with its ``node``. The bits are cut
    into ``max_bits + 2`` blocks, of which at least two must be equal in a pair: each choice of two
    blocks gives the first levels of one trie, walked without a difference, and these levels divide the
    work. As fingerprints are distinct, each has a bounded number of links.
    """
    blocks = [round(i * _BITS / (max_bits + 2)) for i in range(max_bits + 3)]
    copies = []
    for n, chosen in enumerate(combinations(range(max_bits + 2), 2)):
        prefix, rest = F.lit(0).cast("long"), F.lit(0).cast("long")
        for i in range(max_bits + 2):
            width = blocks[i + 1] - blocks[i]
            part = F.shiftrightunsigned("bits", blocks[i]).bitwiseAND(F.lit((1 << width) - 1))
            if i in chosen:
                prefix = F.shiftleft(prefix, width).bitwiseOR(part)
            else:
                rest = F.shiftleft(rest, width).bitwiseOR(part)
        copies.append(F.struct(F.lit(n).alias("choice"), prefix.alias("prefix"), rest.alias("rest")))
    rows = prints.select("bits", "node", F.explode(F.array(*copies)).alias("copy")).select("copy.*", "bits", "node")
    return (
        rows.repartition("choice", "prefix")
        .sortWithinPartitions("choice", "prefix", "rest")
        .mapInArrow(lambda batches: _links(batches, max_bits, blocks), "a long, b long")
    )


def near_duplicates(
    df: DataFrame, words: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``bits`` and ``component_id``: the smallest key reachable over links of ``max_bits`` bits.

    Texts without words have fingerprint zero and are linked like others. Rows with a null
    key get a fingerprint but no component. Equal fingerprints are one node, so a
    group of copies costs one row. ``key`` must be a whole number; other columns are ignored.
    """
    prints = staged(fingerprints(df, words, key, text), "fingerprints")
    nodes = staged(
        prints.where(F.col(key).isNotNull()).groupBy("bits").agg(F.min(F.col(key).cast("long")).alias("node")),
        "fingerprint_nodes",
    )
    found = components(fingerprint_links(nodes, max_bits))
    classes = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    joined = prints.join(classes, "bits", "left")
    return joined.select(key, "bits", F.when(F.col(key).isNotNull(), F.col("component_id")).alias("component_id"))
