"""Near-duplicate documents by one-permutation MinHash, confirmed on full texts.

A document is the set of its distinct shingles (runs of successive words).
Two documents are linked when their sets are similar enough; linked ones form
components, of which one document stays.

1. One hash per shingle fills every bin of a signature: the hash space is cut
   into bins and the smallest hash in a bin is its value. An empty bin takes
   the value of a full one that it picks in an order of its own (optimal
   densification).
2. Groups of successive bins (bands) are bucket keys. Each document of a
   bucket is paired with the bucket's smallest id only: a star, as many pairs
   as documents.
3. Pairs are confirmed on the full shingle sets. The comparison also yields
   what sets a document apart from the centre of its star.
4. Two documents of one star may be similar to each other although one is not
   similar to the centre. Their differences from the centre give the exact
   similarity of both, so each document not linked with the centre is compared
   with the others, in blocks of bounded size. Only the links found leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.components import connected_components
from bandwise.llm.tables import column_names, read_table, saved, spread
from bandwise.llm.words import SPACED, chunks, mix, run_hashes, word_hashes
from bandwise.operators.sizing import broadcast_if_small

BANDS, ROWS = 28, 5
#: Documents of a star that one task compares with as many others.
BLOCK = 512


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes per text; fewer words than ``size`` are one shingle, none an empty set."""
    words = word_hashes(texts, SPACED)
    runs = run_hashes(words.hashes, size)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        else:
            sets.append(run_hashes(words.hashes[a:b], b - a) if b > a else runs[:0])
    return sets


def _bin_edges(bins: int) -> np.ndarray:
    return np.array([(i << 64) // bins for i in range(bins)], np.uint64)


def _donors(bins: int) -> np.ndarray:
    """Row i: the order in which bin i, when empty, looks for a full bin."""
    orders = np.random.default_rng(20240607)
    return np.array([orders.permutation(bins) for _ in range(bins)])


def signature(shingles: np.ndarray, edges: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Smallest hash per bin of a sorted, non-empty set; empty bins borrow."""
    begin = np.searchsorted(shingles, edges)
    full = np.append(begin[1:], len(shingles)) > begin
    values = shingles[np.minimum(begin, len(shingles) - 1)]
    empty = np.flatnonzero(~full)
    if len(empty):
        order = donors[empty]
        values[empty] = values[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    return values


def _sketch(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, donors = _bin_edges(bands * rows), _donors(bands * rows)
        salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in batches:
            for part in chunks(batch, "text"):
                counts, keys, found = [], [], []
                for shingles in shingle_sets(part["text"], size):
                    counts.append(len(shingles))
                    if not len(shingles):
                        keys.append(None)
                        found.append(None)
                        continue
                    both = np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)])
                    keys.append(both.tobytes() + len(shingles).to_bytes(8, "little"))
                    bins = signature(shingles, edges, donors).reshape(bands, rows)
                    found.append((run_hashes(bins.ravel(), rows)[::rows] ^ salt).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(found, pa.list_(pa.int64()))], ["id", "size", "same", "bands"])
    return run


def _enough(shared, union, percent: int):
    return 100 * shared >= percent * union


def _confirm(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centre = None, np.zeros(0, np.uint64)
        for batch in batches:
            for part in chunks(batch, "text"):
                shared, sizes, apart = [], [], []
                centres = part["c_id"].to_pylist()
                for i, shingles in enumerate(shingle_sets(part["text"], size)):
                    if centres[i] != last:  # rows of one centre mostly follow each other
                        last, centre = centres[i], shingle_sets(part["c_text"].slice(i, 1), size)[0]
                    difference = np.setxor1d(shingles, centre, assume_unique=True)
                    shared.append((len(shingles) + len(centre) - len(difference)) // 2)
                    sizes.append(len(shingles))
                    apart.append(difference.view(np.int64))
                    union = len(shingles) + len(centre) - shared[-1]
                    shared[-1] = bool(_enough(shared[-1], union, percent))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["c_id"], pa.array(sizes, pa.int64()), pa.array(shared, pa.bool_()),
                     pa.array(apart, pa.list_(pa.int64()))], ["id", "centre", "size", "linked", "apart"])
    return run


def common_counts(asked: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Matrix of the intersection sizes of each set asked about with each of the others."""
    sets = asked + others
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    often = np.bincount(column, minlength=len(values))[column] > 1  # a value of one set is common to none
    row, column = row[often], column[often]
    total = np.zeros((len(asked), len(others)), np.float32)
    start, width = 0, 2048
    while start < len(column):  # some columns at a time, so that memory does not grow with the vocabulary
        end = np.searchsorted(column, column[start] + width)
        block = np.zeros((len(sets), width), np.float32)
        block[row[start:end], column[start:end] - column[start]] = 1
        total += block[: len(asked)] @ block[len(asked) :].T
        start = end
    return total


def _block_links(percent: int):
    def run(members: pd.DataFrame) -> pd.DataFrame:
        asked, others = members[members["asks"]], members[~members["asks"]]
        if asked.empty or others.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sets = [[np.asarray(x, np.int64) for x in side["apart"]] for side in (asked, others)]
        apart = [np.array([len(s) for s in side]) for side in sets]
        size = [side["size"].to_numpy() for side in (asked, others)]
        different = apart[0][:, None] + apart[1][None, :] - 2 * common_counts(*sets)
        both = size[0][:, None] + size[1][None, :]
        shared = (both - different) / 2
        linked = _enough(shared, both - shared, percent)
        ids = [side["id"].to_numpy() for side in (asked, others)]
        far, (left, right), before = np.iinfo(np.int64).max, ids, None
        while before is None or (left != before).any():  # smallest id within reach
            before = left
            right = np.minimum(right, np.where(linked, left[:, None], far).min(axis=0))
            left = np.minimum(left, np.where(linked, right[None, :], far).min(axis=1))
        found = pd.DataFrame({"a": np.concatenate(ids), "b": np.concatenate([left, right])})
        return found[found["a"] != found["b"]].drop_duplicates()
    return run


def _star_links(stars: DataFrame, percent: int) -> DataFrame:
    """Links of the documents that are not linked with the centre of their star with its other documents.

    Linked ones reach each other through the centre, so they are not compared with each other.
    """
    open_stars = saved(stars.groupBy("centre").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("members"),
        F.ceil(F.count_if(~F.col("linked")) / BLOCK).cast("int").alias("turns"))
        .where("members > 1 and turns > 0").drop("members"))

    def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), own).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))) \
            .select("centre", "turns", "blocks", F.lit(asks).alias("asks"), "id", "size", "apart")

    rows = stars.join(broadcast_if_small(open_stars), "centre")
    return dealt(rows.where("not linked"), "turns", "blocks", True) \
        .union(dealt(rows, "blocks", "turns", False)) \
        .groupBy("centre", "turns", "blocks").applyInPandas(_block_links(percent), "a long, b long")


def near_copies(documents: DataFrame, shingle_words: int = 5, percent: int = 80, *, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have ``percent`` of their union in common, directly or in steps.

    Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id of its group) and ``kept`` (true for
    that one document). Ids are integers, each on one row. A null, empty or
    blank text has no shingles and forms a group of its own. Repeated texts
    are one group at no extra cost: one of them stands for all.
    """
    docs = column_names(documents, {"id": id_column, "text": text_column})
    sketches = saved(docs.mapInArrow(_sketch(shingle_words, BANDS, ROWS),
                                     "id long, size long, same binary, bands array<long>"))
    classes = saved(sketches.where("size > 0").groupBy("same").agg(F.min("id").alias("rep")))
    rows = sketches.join(spread(classes.select(F.col("rep").alias("id"))), "id", "left_semi") \
        .select("id", F.explode("bands").alias("key"))
    centres = rows.groupBy("key").agg(F.min("id").alias("c_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = saved(rows.join(spread(centres), "key").where("id <> c_id").select("id", "c_id").distinct())
    ends = broadcast_if_small(pairs.select(F.explode(F.array("id", "c_id")).alias("id")).distinct())
    texts = saved(docs.join(ends, "id", "left_semi"))
    stars = saved(pairs.join(texts, "id").join(texts.toDF("c_id", "c_text"), "c_id")
                  .mapInArrow(_confirm(shingle_words, percent),
                              "id long, centre long, size long, linked boolean, apart array<long>"))
    links = stars.where("linked").select(F.col("id").alias("a"), F.col("centre").alias("b")) \
        .union(_star_links(stars, percent))
    groups = connected_components(links)
    roots = classes.join(groups, classes["rep"] == groups["id"], "left") \
        .select("same", F.coalesce("component", "rep").alias("component_id"))
    return sketches.join(spread(roots), "same", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, 85% of the union in common."""
    return near_copies(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
