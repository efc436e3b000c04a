"""Nearest vectors by randomly rotated one-bit codes.

Vectors are grouped into cells around centres, and a query looks into the cells whose centres are nearest to it. In a
cell, a vector is scaled to length one, rotated, and kept as one bit for each component with a
correction scalar. From these an inner product with a rotated query is estimated, with a bound on
the error. Only vectors whose upper bound reaches the best lower bounds are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries compared at once.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 1024
#: Width of the error bound in standard deviations; the chance to miss a neighbour shrinks with it.
BOUND = 3.0
#: Rows that the cells are fitted on, about, and the most cells.
SAMPLE_ROWS, MOST_CELLS = 32_768, 1024
#: Share of the sample's nearest neighbours that must lie in the cells a query looks into.
REACH = 0.99


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0].astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Scaled to length one, by way of the largest component, so that no square overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def encode(vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed bits and correction scalars: the inner product of each unit vector with its own code."""
    turned = _unit(vectors) @ rotation
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(turned.shape[1])


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return (vectors * query).sum(1) / (np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum()))


def block_search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """``(query id, id, cosine)`` of each query's ``k`` nearest vectors other than itself; ties go to smaller ids."""
    size = vectors.shape[1]
    rotation = _rotation(size)
    bits, own = encode(vectors, rotation)
    signs = (np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1) / np.sqrt(np.float32(size))
    estimate = signs @ (_unit(queries) @ rotation).T / own[:, None]
    error = BOUND * np.sqrt(np.maximum(1 - own**2, 0) / own**2 / max(size - 1, 1)) + 1e-5
    found = []
    for q in range(len(queries)):
        middle, other = estimate[:, q], ids != query_ids[q]
        low = (middle - error)[other]
        if not len(low):
            continue
        floor = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
        near = np.flatnonzero(other & (middle + error >= floor))
        exact = cosines(vectors[near], queries[q])
        for i in np.lexsort((ids[near], -exact))[:k]:
            found.append((query_ids[q], ids[near[i]], exact[i]))
    return found


@dataclass(frozen=True)
class Cells:
    """Centres of cells, how many of the nearest a query looks into, and each cell's blocks of vectors and queries."""

    centres: np.ndarray
    looks: int
    row_blocks: np.ndarray
    query_blocks: np.ndarray

    def ranked(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest cells of each vector, nearest first."""
        return np.argsort(-(_unit(vectors) @ self.centres.T), axis=1, kind="stable")[:, :n]


def fit_cells(sample: np.ndarray, weight: float, asking: float, k: int, cell_rows: int) -> Cells:
    """Cells for vectors of one length, of which ``sample`` holds one in ``weight``; ``asking`` is the queries' share.

    Centres are the means of the sample's vectors nearest to them. A query looks into as many cells as
    it takes to find the ``REACH`` of all true neighbours within the sample. Where vectors form no groups, these
    are most cells, and the search is exhaustive.
    """
    points = _unit(np.unique(sample, axis=0))
    rng = np.random.default_rng(11)
    n = int(np.clip(len(points) * weight // cell_rows, 1, min(MOST_CELLS, max(len(points) // 16, 1))))
    centres = points[rng.choice(len(points), n, replace=False)]
    for _ in range(10 if n > 1 else 0):
        home = np.argmax(points @ centres.T, axis=1)
        order = np.argsort(home, kind="stable")
        used, first = np.unique(home[order], return_index=True)
        sums = np.add.reduceat(points[order], first)
        centres[used] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    asked = rng.choice(len(points), min(512, len(points)), replace=False)
    near = points[asked] @ points.T
    near[np.arange(len(asked)), asked] = -np.inf
    neighbours = np.argsort(-near, axis=1)[:, : min(k, len(points) - 1)]
    home = np.argmax(points @ centres.T, axis=1)
    place = np.argsort(np.argsort(-(points[asked] @ centres.T), axis=1, kind="stable"), axis=1)
    depth = np.take_along_axis(place, home[neighbours], axis=1)
    looks = int(np.quantile(depth, REACH, method="higher")) + 1 if depth.size else n
    cells = Cells(centres, looks, np.ones(n, int), np.ones(n, int))
    # A cell with few rows in the sample may have more in the table, so ten are taken as the least.
    blocks = lambda rows, most: np.ceil(np.maximum(rows, 10 if weight > 1 else 1) * weight / most).astype(int)
    visits = np.bincount(cells.ranked(sample, looks).ravel(), minlength=n)
    return Cells(
        centres, looks, blocks(np.bincount(home, minlength=n), BLOCK_ROWS), blocks(visits * asking, BLOCK_QUERIES)
    )


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.float64)


def nearest(
    df: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", cell_rows: int = 8192
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` (cosine, double) of each query's ``k`` nearest vectors.

    Queries are the rows where ``is_query`` holds; all other rows are candidates for each, the query's own key left out.
    Null, zero and non-finite vectors and null keys take no part, and only vectors of equal length
    meet. Repeated rows count once.

    Each vector is sent to one cell of about ``cell_rows`` vectors, so that what is shuffled grows with the rows. Cells are
    fitted on a random sample of about ``SAMPLE_ROWS`` rows; all rows of a table no larger than that are used. Crowded cells
    are cut into blocks. Of equal vectors only the ``k + 1`` with the smallest keys can be among the nearest, so no others are sent.
    """
    spark = df.sparkSession
    kind = df.select(vector).schema[0].dataType.simpleString()
    numbers = F.col(vector) if kind in ("array<float>", "array<double>") else F.col(vector).cast("array<double>")
    whole = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = df.where(F.col(key).isNotNull() & whole).select(
        F.col(key).cast("long").alias("id"), numbers.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    drawn = (rows if share == 1 else rows.sample(share, seed=5)).select("v").toArrow()["v"].combine_chunks()
    sizes = drawn.value_lengths().to_numpy(zero_copy_only=False)
    fit = lambda sample: fit_cells(sample, 1 / share, asking / total, k, cell_rows)
    fitted = {int(n): fit(_matrix(drawn.filter(pa.array(sizes == n)), int((sizes == n).sum()))) for n in np.unique(sizes)}
    model = spark.sparkContext.broadcast((fitted, 1 / share))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Candidates with their cell and block, once for each block of queries there; queries for each cell they look into."""
        known, weight = model.value
        for batch in batches:
            lengths = batch["v"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                vectors = _matrix(part["v"], part.num_rows)
                cells = known.get(int(size)) or fit_cells(vectors[:1], weight, 1.0, k, cell_rows)
                asks = part["asks"].to_numpy(zero_copy_only=False)
                salt = part["salt"].to_numpy()
                order = cells.ranked(vectors, cells.looks if asks.any() else 1)
                for look in range(order.shape[1]):
                    cell = order[:, look]
                    rows_in, queries_in = cells.row_blocks[cell], cells.query_blocks[cell]
                    copies = np.where(asks, rows_in, queries_in if look == 0 else 0)
                    for copy in range(copies.max(initial=0)):
                        sent = copies > copy
                        columns = [
                            np.full(len(cell), size, np.int32), cell.astype(np.int32),
                            np.where(asks, copy, salt % rows_in).astype(np.int32),
                            np.where(asks, salt % queries_in, copy).astype(np.int32),
                        ]
                        placed = [*map(pa.array, columns), part["id"], part["v"], part["asks"]]
                        names = ["size", "cell", "row_block", "query_block", "id", "v", "asks"]
                        yield pa.record_batch(placed, names=names).filter(pa.array(sent))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["id"].to_numpy()
        found = []
        if 0 < asks.sum() < len(asks):
            vectors = _matrix(table["v"], len(ids))
            found = block_search(ids[~asks], vectors[~asks], ids[asks], vectors[asks], k)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
            names=["query_id", key, "score"],
        )

    equal = Window.partitionBy(F.xxhash64("v"), "v").orderBy("id")
    candidates = rows.select("id", "v").distinct().withColumn("n", F.row_number().over(equal)).where(F.col("n") <= k + 1)
    both = candidates.select("id", "v", F.lit(False).alias("asks")).union(rows.where("asks").distinct())
    salted = both.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(1 << 30)))
    vectors_type = rows.schema["v"].dataType.simpleString()
    placed = salted.mapInArrow(
        place, f"size int, cell int, row_block int, query_block int, id long, v {vectors_type}, asks boolean"
    )
    partial = placed.groupBy("size", "cell", "row_block", "query_block").applyInArrow(
        search, f"query_id long, `{key}` long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    ranked = partial.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", key, "score")
