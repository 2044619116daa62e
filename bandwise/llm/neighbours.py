"""Nearest vectors by largest inner product: lists of alike vectors, scanned a few dimensions at a time.

One more component makes all vectors equally long, so the largest inner
product is the smallest distance. A random rotation then spreads what tells
vectors apart over all dimensions. Each vector belongs to the list of its
nearest centre, and a query looks at the lists nearest to it. Within a list
the distance grows block by block of dimensions. After each block a test
compares what a candidate has gathered so far, scaled to all dimensions, with
the distance of the nearest ones known: candidates that are very unlikely to
stay below it are dropped without reading their other dimensions. Scores of
what is left are computed in full on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.llm.tables import column_names, read_table, saved

#: Rows that the centres are fitted to, at least two for each; every row is indexed.
SAMPLE = 8192
#: Vectors per list aimed at, and the most vectors or queries of a list in one task.
LIST_ROWS, BLOCK = 8192, 8192
#: Dimensions added between tests, and how cautious a test is (larger: fewer wrong drops).
STEP, CAUTION = 16, 2.1
#: Queries scanned at once.
TOGETHER = 32


class Space(NamedTuple):
    """The rotated space and the centres of the lists."""

    longest: float
    rotation: np.ndarray
    centres: np.ndarray

    def place(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        extra = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)) * (not query)
        return np.column_stack([vectors, extra]) @ self.rotation

    def nearest_lists(self, placed: np.ndarray, count: int) -> np.ndarray:
        lengths, found = (self.centres**2).sum(axis=1), [np.zeros((0, count), np.int64)]
        for i in range(0, len(placed), 1024):
            far = lengths - 2 * placed[i : i + 1024] @ self.centres.T
            found.append(far.argmin(axis=1)[:, None] if count == 1 else np.argsort(far, axis=1, kind="stable")[:, :count])
        return np.concatenate(found)


def fit_space(sample: np.ndarray, longest: float, lists: int) -> Space:
    """Random rotation and k-means centres of a sample."""
    random = np.random.default_rng(7)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1] + 1,) * 2))[0]
    placed = Space(longest, rotation, sample).place(sample)
    centres = placed[random.choice(len(placed), min(lists, len(placed)), replace=False)]
    for _ in range(10):
        own = Space(longest, rotation, centres).nearest_lists(placed, 1)[:, 0]
        centres = np.array([placed[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
    return Space(longest, rotation, centres)


def probes_for(space: Space, sample: np.ndarray, wanted: int, recall: float) -> int:
    """Lists to look at so that ``recall`` of the sample's own nearest pairs are found.

    In the whole table neighbours are closer than in a sample, so this errs on the safe side.
    """
    asked = sample[:256]
    ranks = np.argsort(space.nearest_lists(space.place(asked, True), len(space.centres)), axis=1)
    own = space.nearest_lists(space.place(sample), 1)[:, 0]
    scores = asked @ sample.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores, axis=1)[:, :wanted]
    needed = np.take_along_axis(ranks, own[nearest], axis=1) + 1
    return int(np.quantile(needed, recall, method="higher"))


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data = [np.asarray(v, np.float64).tobytes() for v in batch["vector"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(data, pa.binary())], ["id", "vector"])


def _assign(space, count: int, query: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = space.value.nearest_lists(space.value.place(_vectors(batch["vector"]), query), count)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["vector"], pa.array(lists.tolist(), pa.list_(pa.int32()))],
                    ["id", "vector", "lists"])
    return run


def scan_list(queries: np.ndarray, placed: np.ndarray, wanted: int) -> list[np.ndarray]:
    """For each query, the candidates that may be among its ``wanted`` nearest."""
    total = placed.shape[1]
    rows, far = np.arange(len(placed)), np.zeros((len(queries), len(placed)))
    alive, limit = np.ones(far.shape, bool), None
    for seen in range(0, total, STEP):
        asked, block = queries[:, seen : seen + STEP], placed[rows, seen : seen + STEP]
        far += (asked**2).sum(axis=1)[:, None] + (block**2).sum(axis=1) - 2 * asked @ block.T
        if len(placed) <= wanted:
            continue
        if limit is None:  # the nearest so far, measured in full, set the limit
            first = np.argpartition(far, wanted - 1, axis=1)[:, :wanted]
            limit = ((placed[first] - queries[:, None]) ** 2).sum(axis=2).max(axis=1)
        done = min(seen + STEP, total)
        slack = (1 + CAUTION / np.sqrt(done)) ** 2 if done < total else 1
        alive &= far * (total / done) <= (limit * slack + 1e-9)[:, None]
        used = alive.any(axis=0)
        rows, far, alive = rows[used], far[:, used], alive[:, used]
    return [rows[own] for own in alive]


def _once(rows: pa.Table) -> pa.Table:
    """The rows without those that repeat an id."""
    return rows.take(np.unique(rows["id"].to_numpy(), return_index=True)[1])


def _search(space, wanted: int):
    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if candidates.num_rows and queries.num_rows:
            candidates, queries = _once(candidates), _once(queries)
            ids, vectors = candidates["id"].to_numpy(), _vectors(candidates["vector"])
            placed, asked = space.value.place(vectors), _vectors(queries["vector"])
            at = space.value.place(asked, True)
            near = [rows for i in range(0, len(at), TOGETHER)
                    for rows in scan_list(at[i : i + TOGETHER], placed, wanted + 1)]  # the query itself may be one
            for query_id, query, rows in zip(queries["id"].to_pylist(), asked, near, strict=True):
                rows = rows[ids[rows] != query_id]
                score = (vectors[rows] * query).sum(axis=1)
                best = np.lexsort((ids[rows], -score))[:wanted]
                found += zip([query_id] * len(best), ids[rows][best].tolist(), score[best].tolist(), strict=True)
        names = ["query_id", "vec_id", "score"]
        types = [pa.int64(), pa.int64(), pa.float64()]
        columns = zip(*found, strict=True) if found else [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, wanted: int = 20, recall: float = 0.97, *,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``wanted`` vectors of the largest inner product with each query, its own id left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the
    smaller id. Each query looks at as many lists as ``recall`` takes on a
    sample. Vectors that are null,
    zero, or hold null or non-finite components take no part, nor do those of
    another length than most. A row delivered several times counts once.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))

    def clean(df: DataFrame) -> DataFrame:
        return column_names(df, {"id": id_column, "vector": vector_column}) \
            .select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")) \
            .where(usable & F.exists("vector", lambda x: x != 0))

    rows = clean(vectors)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("longest")) \
        .orderBy(F.desc("n"), "size").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], empty)
    whole = F.size("vector") == sizes["size"]
    rows = rows.where(whole)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    lists = max(1, min(len(sample) // 2, sizes["n"] // LIST_ROWS))
    sample = np.stack(sample)
    fitted = fit_space(sample, sizes["longest"], lists)
    probes = probes_for(fitted, sample, wanted, recall)
    space = vectors.sparkSession.sparkContext.broadcast(fitted)

    def listed(df: DataFrame, count: int, query: bool) -> DataFrame:
        return saved(df.mapInArrow(_pack_vectors, "id long, vector binary")
                     .mapInArrow(_assign(space, count, query), "id long, vector binary, lists array<int>")
                     .select("id", "vector", F.explode("lists").alias("list")))

    stored, asked = listed(rows, 1, False), listed(clean(queries).where(whole), probes, True)
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    parts = F.broadcast(saved(blocks(stored, "blocks").join(blocks(asked, "turns"), "list")))  # a row for each list

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Rows of a list in blocks; each block of vectors meets each block of queries."""
        return df.join(parts, "list").withColumn(own, F.pmod(F.xxhash64("id"), own).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))) \
            .select("list", "blocks", "turns", "id", "vector")

    keys = ["list", "blocks", "turns"]
    found = dealt(stored, "blocks", "turns").groupBy(*keys).cogroup(dealt(asked, "turns", "blocks").groupBy(*keys)) \
        .applyInArrow(_search(space, wanted), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted) \
        .select("query_id", "rank", "vec_id", "score")


def neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
