"""Hard negatives for contrastive training, from vectors in blocks along a Hilbert curve.

The vectors are written to Parquet with a column for each dimension, label by
label and along the curve, so a row group (a block) holds vectors close to
each other.  The files' footers then say how far each block reaches in every
dimension.  From that an anchor knows the highest and lowest score that a
block can hold, and reads only blocks that may change its answer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.storage import filesystem, new_folder, saved

#: Vectors in a block, and anchors that a task compares with blocks at once.
BLOCK = 4096
ANCHORS = 256
#: Blocks whose spans a task holds at once.
SPANS = 16_384
#: Equal vectors are dealt out by a number of their own, so no task gets all of them.
ORDER = ["label", "place", "lot"]
#: Below any score; scores stay under 2 ** 56 in size.
NONE = -(2 ** 62)


def curve_position(levels: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each column of ``levels`` (a row for each dimension), in bytes that sort like it.

    The curve turns from cell to cell: from the coarsest bit down, the axes
    are mirrored or swapped as the cells before demand, and what is left is
    a Gray code over all dimensions.
    """
    axes = levels.astype(np.uint32)
    for bit in range(bits - 1, 0, -1):
        lower = np.uint32((1 << bit) - 1)
        for axis in axes:
            mirrored = (axis >> np.uint32(bit) & 1).astype(bool)
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(mirrored, lower, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[-1])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> np.uint32(bit) & 1, np.uint32((1 << bit) - 1), np.uint32(0))
    axes ^= turned
    planes = [axes >> np.uint32(bit) & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the whole-number rows of ``a`` and ``b``."""
    largest = a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    if largest < 2 ** 53:  # floating point holds every partial sum exactly
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score each anchor can have with a vector between ``low`` and ``high`` of each block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return _products(up, low) + _products(down, high), _products(up, high) + _products(down, low)


class Best:
    """The ``k`` highest scores of every key, ties to the smaller id; ``none`` is below any score."""

    def __init__(self, keys: int, k: int, none: float = NONE):
        self.score, self.id = np.full((keys, k), none), np.full((keys, k), np.iinfo(np.int64).max)

    def add(self, key: np.ndarray, score: np.ndarray, id: np.ndarray):
        k = self.score.shape[1]
        touched = np.unique(key)
        key = np.concatenate([np.repeat(touched, k), key])
        score = np.concatenate([self.score[touched].ravel(), score])
        id = np.concatenate([self.id[touched].ravel(), id])
        order = np.lexsort((id, -score, key))
        first = np.searchsorted(key[order], touched)
        chosen = order[first[:, None] + np.arange(k)]
        self.score[touched], self.id[touched] = score[chosen], id[chosen]


class Blocks:
    """Reads blocks and what their files' footers say of them."""

    def __init__(self, reach: str):
        files, path = filesystem(reach)
        self.reach = ds.dataset(path, format="parquet", filesystem=files)

    def _spans(self) -> Iterator[pa.RecordBatch]:
        """What blocks span, for up to ``SPANS`` of them or one file's at once."""
        held, n = [], 0
        for batch in chain(self.reach.to_batches(batch_size=SPANS, use_threads=False), [None]):
            if held and (batch is None or n + len(batch) > SPANS):
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, n = [], 0
            if batch:
                held.append(batch)
                n += len(batch)

    def wanted(self, choose) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, labels and vectors of each block of which ``choose(reach)`` says that some anchor needs it.

        ``choose`` gives a number for each block, higher for those to read
        first, or ``NONE``.  It is asked again before each block, as good
        finds make further blocks needless.
        """
        for batch in self._spans():
            first = choose(batch)
            of_file = defaultdict(list)
            for i in np.argsort(-first, kind="stable")[:(first > NONE).sum()].tolist():
                of_file[batch["file"][i].as_py()].append(i)
            for file, rows in of_file.items():
                files, path = filesystem(file)
                with files.open_input_file(path) as f:
                    stored = pq.ParquetFile(f)
                    for i in rows:
                        if choose(batch.slice(i, 1))[0] > NONE:
                            block = stored.read_row_group(batch["block"][i].as_py())
                            yield (block["id"].to_numpy(), block["label"].to_numpy(),
                                   np.stack([c.to_numpy() for c in block.columns[2:]], axis=1).astype(np.int64))


def _reach(batches):
    """What each block of the named files spans: its labels, and its vectors in every dimension."""
    for batch in batches:
        for file in batch["file"].to_pylist():
            files, path = filesystem(file)
            with files.open_input_file(path) as f:
                footer = pq.ParquetFile(f).metadata
                for block in range(footer.num_row_groups):
                    group = footer.row_group(block)
                    spans = [group.column(i).statistics for i in range(1, group.num_columns)]
                    yield pa.RecordBatch.from_pydict({
                        "file": [file], "block": pa.array([block], pa.int32()), "low": [[s.min for s in spans]], "high": [[s.max for s in spans]]})


def _spans(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch[c].flatten().to_numpy().reshape(len(batch), -1) for c in ("low", "high"))


def mine(ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, blocks: Blocks, positives: int, negatives: int,
         percent: tuple[int, int]) -> pa.Table:
    """The positives of some anchors, then the negatives that score within each positive's window."""
    n = len(ids)
    near = Best(n, positives)

    def may_hold_positives(batch):
        low, high = _spans(batch)
        most = _bounds(anchors, low[:, 1:], high[:, 1:])[1]
        useful = (low[:, 0] <= labels[:, None]) & (labels[:, None] <= high[:, 0]) & (most >= near.score[:, -1:])
        return np.where(useful, most, NONE).max(0)

    for other, label, vectors in blocks.wanted(may_hold_positives):
        score = _products(anchors, vectors)
        a, row = np.nonzero((label == labels[:, None]) & (other != ids[:, None]) & (score >= near.score[:, -1:]))
        near.add(a, score[a, row], other[row])

    # The window of each positive, in whole scores; one that isn't there has none.
    found = near.score > NONE
    top = np.where(found, percent[1] * near.score // 100, NONE)
    floor = np.where(found, -(-percent[0] * near.score // 100), -NONE)
    hard = Best(n * positives, negatives)

    def least():
        return np.maximum(floor, hard.score[:, -1].reshape(n, positives))

    def may_hold_negatives(batch):
        low, high = _spans(batch)
        fewest, most = _bounds(anchors, low[:, 1:], high[:, 1:])
        mixed = (low[:, 0] != labels[:, None]) | (high[:, 0] != labels[:, None])
        needed = least()
        useful = np.zeros_like(mixed)
        for p in range(positives):
            useful |= (most >= needed[:, p, None]) & (fewest <= top[:, p, None]) & (needed[:, p] <= top[:, p])[:, None]
        return np.where(useful & mixed, most, NONE).max(0)

    for other, label, vectors in blocks.wanted(may_hold_negatives):
        score = np.where(label == labels[:, None], NONE, _products(anchors, vectors))
        needed = least()
        for p in range(positives):
            a, row = np.nonzero((score >= needed[:, p, None]) & (score <= top[:, p, None]) & (score > NONE))
            hard.add(a * positives + p, score[a, row], other[row])

    pair, rank = np.nonzero(hard.score > NONE)
    return pa.table({"anchor_id": ids[pair // positives], "positive_id": near.id.ravel()[pair], "rank": (rank + 1).astype(np.int32),
                     "negative_id": hard.id[pair, rank], "positive_score": near.score.ravel()[pair], "negative_score": hard.score[pair, rank]})


def store(placed: DataFrame, width: int) -> str:
    """Write vectors of ``width`` whole numbers to blocks in ``ORDER``; returns the folder that says what each spans."""
    spark = placed.sparkSession
    stored, reach = new_folder(spark, "hard-negative-blocks"), new_folder(spark, "hard-negative-reach")
    (placed.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
           .select("id", "label", *(F.col("vector")[i].alias(f"x{i}") for i in range(width)))
           .write.option("parquet.block.row.count.limit", BLOCK).parquet(stored))
    files = spark.createDataFrame([(f,) for f in spark.read.parquet(stored).inputFiles()], "file string")
    files.repartition("file").mapInArrow(_reach, "file string, block int, low array<long>, high array<long>").write.parquet(reach)
    return reach


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100),
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``is_anchor`` marks.

    A component ``x`` becomes ``floor(scale * x)``, and a score is the exact
    inner product of two such vectors.  An anchor's positives are the
    highest scoring rows of its own label, ``positives`` at most.  For each
    of them the ``negatives`` highest scoring rows of other labels follow
    whose score is within ``percent`` of the positive's.  Ties go to the
    smaller id.

    Labels are whole numbers.  Rows without id, label or vector take no part,
    nor do vectors with a null or non-finite component, of another length
    than most, or so large that scores could pass 2 ** 56.  Of rows that
    share an id, that with the smallest label and vector counts.
    """
    spark = vectors.sparkSession
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usual = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"), is_anchor.alias("asks"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    lengths = usual.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    width = lengths.width
    largest = int((2 ** 56 / width) ** 0.5)
    fitting = usual.where((F.size("vector") == width) & F.forall("vector", lambda x: x.between(-largest, largest)))
    rows = saved(fitting.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select(
        "id", "row.label", "row.asks", F.col("row.vector").cast("array<int>").alias("vector")), "hard-negative-rows")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    spread, asking = rows.agg(F.sqrt(F.avg(squares) / width), F.count_if("asks")).first()
    if not asking:
        return spark.createDataFrame([], schema)
    bits = max(2, -(-32 // width)) if width < 32 else 2

    @F.arrow_udf("binary")
    def place(vectors: pa.Array) -> pa.Array:
        points = vectors.flatten().to_numpy().reshape(len(vectors), width).T
        levels = np.clip((points / max(spread, 1) + 2) / 4 * (1 << bits), 0, (1 << bits) - 1)
        return pa.array([p.tobytes() for p in curve_position(levels, bits)], pa.binary())

    placed = rows.withColumn("place", place("vector")).withColumn("lot", F.xxhash64("id"))
    reach = store(placed, width)

    def search(batches):
        blocks = Blocks(reach)
        for batch in chain.from_iterable((b.slice(i, ANCHORS) for i in range(0, len(b), ANCHORS)) for b in batches):
            anchors = batch["vector"].flatten().to_numpy().reshape(len(batch), width).astype(np.int64)
            yield from mine(batch["id"].to_numpy(), batch["label"].to_numpy(), anchors, blocks, positives, negatives, percent).to_batches()

    tasks = max(min(spark.sparkContext.defaultParallelism, asking), -(-asking // ANCHORS))
    near = placed.where("asks").repartitionByRange(tasks, *ORDER).sortWithinPartitions(*ORDER)
    return near.select("id", "label", "vector").mapInArrow(search, schema)
