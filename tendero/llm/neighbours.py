"""Approximate nearest neighbours with an inverted multi-index."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.hard_negatives import Best
from tendero.llm.storage import filesystem, new_folder, saved

#: Vectors in a block, and queries that a task answers at once.
BLOCK = 4096
QUERIES = 256


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    whole = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(whole), -1)


def _centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """``k``-means from evenly spaced starts, so that reruns agree."""
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        for j in np.unique(nearest):
            centres[j] = points[nearest == j].mean(0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)


@dataclass
class MultiIndex:
    """Centroids of both vector halves; a cell is a pair of them, numbered ``left * k + right``."""

    left: np.ndarray
    right: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, k: int) -> MultiIndex:
        # Copies would start several centroids at one place.
        sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
        half, k = sample.shape[1] // 2, min(k, len(sample))
        return cls(_centroids(sample[:, :half], k), _centroids(sample[:, half:], k))

    def cells(self, points: np.ndarray) -> np.ndarray:
        half = self.left.shape[1]
        return _nearest(points[:, :half], self.left) * len(self.right) + _nearest(points[:, half:], self.right)

    def visit(self, query: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
        """Cells in order of summed distance until they hold ``enough`` of the vectors that ``sizes`` counts.

        The distance to a centroid is the negative inner product with it.
        Both lists are sorted; a heap holds the pairs that come next.
        """
        half, k = self.left.shape[1], len(self.right)
        far = [-(self.left @ query[:half]), -(self.right @ query[half:])]
        order = [np.argsort(x, kind="stable").tolist() for x in far]
        near = [np.sort(x, kind="stable").tolist() for x in far]
        heap, out, held = [(near[0][0] + near[1][0], 0, 0)], [], 0
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            cell = order[0][i] * k + order[1][j]
            if sizes[cell]:
                out.append(cell)
                held += int(sizes[cell])
            if j + 1 < k:
                heapq.heappush(heap, (near[0][i] + near[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(order[0]):
                heapq.heappush(heap, (near[0][i + 1] + near[1][0], i + 1, 0))
        return out


def _spans(batches):
    """The cells that each row group of the named files holds, from the first to the last."""
    for batch in batches:
        for file in batch["file"].to_pylist():
            files, path = filesystem(file)
            with files.open_input_file(path) as f:
                footer = pq.ParquetFile(f).metadata
                groups = [footer.row_group(i).column(0).statistics for i in range(footer.num_row_groups)]
            yield pa.RecordBatch.from_pydict({"file": [file] * len(groups), "block": pa.array(range(len(groups)), pa.int32()),
                                              "first": pa.array([g.min for g in groups], pa.int32()),
                                              "last": pa.array([g.max for g in groups], pa.int32())})


def search(ids: np.ndarray, asked: np.ndarray, wanted: np.ndarray, spans: str, k: int) -> Best:
    """The ``k`` best vectors for each query ``asked``, among the cells that it ``wanted`` (a row for each query).

    Only blocks that hold a wanted cell are read, one at a time.
    """
    best = Best(len(ids), k, -np.inf)
    before = np.pad(np.cumsum(wanted.any(0)), (1, 0))
    files, path = filesystem(spans)
    for batch in ds.dataset(path, format="parquet", filesystem=files).to_batches(use_threads=False):
        needed = batch.filter(pa.array(before[batch["last"].to_numpy() + 1] > before[batch["first"].to_numpy()]))
        for file, block in zip(needed["file"].to_pylist(), needed["block"].to_pylist()):
            files, path = filesystem(file)
            with files.open_input_file(path) as f:
                held = pq.ParquetFile(f).read_row_group(block)
            points, other = _matrix(held["vector"]), held["vec_id"].to_numpy()
            rough = np.where(wanted[:, held["cell"].to_numpy()] & (other != ids[:, None]), asked @ points.T, -np.inf)
            least = best.score[:, -1]
            if len(other) > k:
                least = np.maximum(least, np.partition(rough, -k, axis=1)[:, -k])
            room = 1e-9 * np.maximum(1.0, np.abs(least, where=np.isfinite(least), out=np.ones(len(least))))
            query, row = np.nonzero((rough > -np.inf) & (rough >= (least - room)[:, None]))
            # Summed row by row, equal vectors get equal scores, wherever they stand.
            best.add(query, (points[row] * asked[query]).sum(axis=1), other[row])
    return best


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, centroids: int = 32, visit: float = 0.6,
                       sample: int = 10_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` vectors of largest inner product found.

    ``is_query`` marks the rows that are queries; all other rows, and other
    queries, are candidates.  The index quantises the halves of a vector
    separately, with ``centroids`` each, fitted on ``sample`` rows chosen by
    a hash of the id.  A query visits centroid pairs, nearest first, until
    they hold the share ``visit`` of all different vectors (1,000 at least),
    and ranks all rows it finds by the exact inner product in double
    precision, ties to the smaller id.

    Vectors that are null, zero or hold a null or non-finite component take
    no part, nor do rows without id or of another length than most of the
    sample.  Of rows that share an id that with the greatest vector counts.

    The vectors are written once, in blocks in the order of their cells.
    Queries that start in the same cells go to one task, which reads the
    blocks they need, so no vector is copied or shuffled for a query.
    """
    usual = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    chosen = usual.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()["vector"]
    lengths = [len(x) for x in chosen.to_pylist()]
    schema = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], schema)
    width = max(set(lengths), key=lambda n: (lengths.count(n), n)) if len(set(lengths)) > 1 else lengths[0]
    index = MultiIndex.fit(_matrix(pa.array([x for x in chosen.to_pylist() if len(x) == width])), centroids)

    @F.arrow_udf("int")
    def cell_of(points: pa.Array) -> pa.Array:
        return pa.array(index.cells(_matrix(points)).astype(np.int32))

    one = usual.where(F.size("vector") == width).groupBy("vec_id").agg(F.max(F.struct("vector", "asks")).alias("row"))
    entries = saved(one.select("vec_id", "row.*").withColumn("cell", cell_of("vector")), "neighbours")
    different = np.zeros(len(index.left) * len(index.right), np.int64)
    copies = entries.groupBy("cell", F.xxhash64("vector")).count()
    for cell, n in copies.groupBy("cell").count().collect():  # a row for each pair of centroids at most
        different[cell] = n
    enough = max(int(visit * different.sum()), 1000)

    spark = vectors.sparkSession
    stored, spans = new_folder(spark, "neighbour-blocks"), new_folder(spark, "neighbour-spans")
    # A cell with many vectors is dealt to several tasks by a hash of their ids.
    order = ["cell", F.xxhash64("vec_id")]
    (entries.repartitionByRange(*order).sortWithinPartitions(*order).select("cell", "vec_id", "vector")
            .write.option("parquet.block.row.count.limit", BLOCK).parquet(stored))
    files = spark.createDataFrame([(f,) for f in spark.read.parquet(stored).inputFiles()], "file string")
    files.repartition("file").mapInArrow(_spans, "file string, block int, first int, last int").write.parquet(spans)

    def answer(batches):
        for batch in chain.from_iterable((b.slice(i, QUERIES) for i in range(0, len(b), QUERIES)) for b in batches):
            ids, asked = batch["vec_id"].to_numpy(), _matrix(batch["vector"])
            wanted = np.zeros((len(ids), len(different)), bool)
            for own, query in zip(wanted, asked):
                own[index.visit(query, different, enough)] = True
            best = search(ids, asked, wanted, spans, k)
            query, place = np.nonzero(best.score > -np.inf)
            yield pa.RecordBatch.from_pydict({"query_id": ids[query], "rank": (place + 1).astype(np.int32), "vec_id": best.id[query, place],
                                              "score": best.score[query, place]})

    asking = entries.where("asks")
    n = asking.count()
    tasks = max(min(spark.sparkContext.defaultParallelism, n), -(-n // QUERIES), 1)
    return asking.repartitionByRange(tasks, *order).select("vec_id", "vector").mapInArrow(answer, schema)
