"""Toxicity of texts from their nearest labelled examples.

Texts are TF-IDF vectors over all terms of the examples: whole words and the
beginnings of words, which also catch inflected and compound forms. Most words
of a text say nothing about toxicity, so each term also weighs by how far the
toxic share of the examples with it is from that of all examples. No term is
left out, however rare. The nearest examples by cosine are found exactly with
an inverted index in blocks, of which only those are compared that may hold one
of them. They vote by similarity and are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.language import fold
from bandwise.llm.tables import column_names, read_table, saved
from bandwise.llm.words import ALPHANUMERIC, chunks, mix, prefix_hashes, span_hashes, word_hashes

#: Labelled examples kept at most; the sample takes the ids whose hash comes first.
EXAMPLES = 8192
NEAREST = 15
#: Examples of the overall toxic share that every term is taken to have besides its own.
PRIOR = 5
#: Terms in most examples, whose weights are kept as a full matrix, and texts compared at once.
FREQUENT, TEXTS = 4096, 256
#: Texts whose rare terms are added up at once, so that the sums stay in the processor's cache.
FEW = 4
#: Examples of a block, at least ``NEAREST``.
BLOCK = 64
#: Cosines that differ by less count as equal.
ROUNDING = 1e-5
#: Bytes of the word beginnings that are terms of their own.
BEGINNINGS = (4, 6)


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of all texts, and the text each one is of; a word counts once for itself and each beginning."""
    words = word_hashes(texts, ALPHANUMERIC)
    of = np.repeat(np.arange(len(texts)), np.diff(words.first))
    hashes, texts_of = [words.hashes], [of]
    sums = prefix_hashes(words.data)
    for size in BEGINNINGS:
        long = words.ends - words.starts >= size
        hashes.append(mix(span_hashes(sums, words.starts[long], words.starts[long] + size)))
        texts_of.append(of[long])
    return np.concatenate(hashes), np.concatenate(texts_of)


def known_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, position in the sorted ``vocabulary`` and count of each distinct term that is in it."""
    size = len(vocabulary)
    if not size:
        return (np.zeros(0, np.int64),) * 3
    hashes, of = text_terms(texts)
    at = np.minimum(np.searchsorted(vocabulary, hashes), size - 1)
    hit = vocabulary[at] == hashes
    keys, counts = np.unique(of[hit] * size + at[hit], return_counts=True)
    return keys // size, keys % size, counts


def tf_idf(text: np.ndarray, counts: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """Entries of the texts' unit vectors, from the count and weight of each text's terms."""
    entries = np.log1p(counts) * weights
    norm = np.sqrt(np.bincount(text, entries**2, texts))
    return (entries / np.maximum(norm, 1e-12)[text]).astype(np.float32)


def term_contrast(examples: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Divergence of the toxic share of the examples with a term from the overall ``share``."""
    if not 0 < share < 1:
        return np.ones(len(examples))
    own = (toxic + PRIOR * share) / (examples + PRIOR)
    return own * np.log(own / share) + (1 - own) * np.log((1 - own) / (1 - share))


class ExampleIndex:
    """Inverted index of labelled examples in blocks, with the largest entry of each frequent term per block.

    Examples with the same strongest term stand together, so that most blocks have nothing for a text.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, example: np.ndarray, term: np.ndarray,
                 entries: np.ndarray, terms: int):
        strongest = np.full(len(ids), -1)
        rising = np.argsort(entries, kind="stable")
        strongest[example[rising]] = term[rising]
        placed = np.argsort(strongest, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[placed] = np.arange(len(ids))
        order = np.argsort(term, kind="stable")
        self.ids, self.labels = ids[placed], labels[placed]
        self.examples, self.entries = place[example[order]].astype(np.int32), entries[order]
        self.first = np.searchsorted(term[order], np.arange(terms + 1))
        self.frequent = np.argsort(-np.diff(self.first), kind="stable")[:FREQUENT]
        self.blocks = -(-len(ids) // BLOCK)
        plain = np.bincount(example, minlength=len(ids)) == 0
        self.plain_rate = (labels[plain].sum() + 0.5 * labels.mean()) / (plain.sum() + 0.5) if len(ids) else 0.0

    @cached_property
    def matrix(self) -> np.ndarray:
        """Entries of the frequent terms in the examples of each block."""
        out = np.zeros((self.blocks, len(self.frequent), BLOCK), np.float32)
        for row, term in enumerate(self.frequent):
            own = slice(self.first[term], self.first[term + 1])
            out[self.examples[own] // BLOCK, row, self.examples[own] % BLOCK] = self.entries[own]
        return out

    @cached_property
    def most(self) -> np.ndarray:
        """Largest entry of each frequent term in each block."""
        return self.matrix.max(axis=2, initial=0).T

    @cached_property
    def place(self) -> np.ndarray:
        """Row of each term in ``matrix``, or -1."""
        out = np.full(len(self.first) - 1, -1)
        out[self.frequent] = np.arange(len(self.frequent))
        return out

    def similarities(self, text: np.ndarray, term: np.ndarray, entries: np.ndarray, texts: int) -> np.ndarray:
        """Cosine of every text with every example that may be among its ``NEAREST``, 0 for others.

        Rare terms, which make up most of a cosine, are added up first. That gives a
        cosine that ``NEAREST`` examples reach at least, and together with the largest
        entries of the frequent terms a bound for each block. Only blocks that may
        reach that cosine are compared in full.
        """
        shape = texts, self.blocks, BLOCK
        place = self.place[term]
        dense = np.zeros((texts, len(self.frequent)), np.float32)
        often = place >= 0
        dense[text[often], place[often]] = entries[often]
        out = np.zeros(shape, np.float32)
        if not self.blocks:
            return out.reshape(texts, 0)
        rest = self._rare(text[~often], term[~often], entries[~often], texts).reshape(shape)
        bounds = dense @ self.most + rest.max(axis=2)
        floor = np.partition(rest.reshape(texts, -1), -NEAREST, axis=1)[:, -NEAREST, None]
        opened = bounds >= np.maximum(floor - 2 * ROUNDING, ROUNDING / 2)
        for block in np.flatnonzero(opened.any(axis=0)):
            rows = np.flatnonzero(opened[:, block])
            out[rows, block] = dense[rows] @ self.matrix[block] + rest[rows, block]
        return out.reshape(texts, -1)[:, : len(self.ids)]

    def _rare(self, text: np.ndarray, term: np.ndarray, entries: np.ndarray, texts: int) -> np.ndarray:
        """What rare terms add to each cosine, for a few texts at a time; ``text`` is in order."""
        width = self.blocks * BLOCK
        out = np.empty((texts, width), np.float32)
        for begin in range(0, texts, FEW):
            some = slice(*np.searchsorted(text, (begin, begin + FEW)))
            rows = out[begin : begin + FEW]
            low = self.first[term[some]]
            count = self.first[term[some] + 1] - low
            at = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            rows[:] = np.bincount(np.repeat((text[some] - begin) * width, count) + self.examples[at],
                                  np.repeat(entries[some], count) * self.entries[at], rows.size).reshape(rows.shape)
        return out

    def nearest(self, similar: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` examples of the largest cosine and all that tie with the last, best first."""
        floor = np.partition(similar, -k)[-k] if len(similar) > k else 0.0
        found = np.flatnonzero(similar >= max(floor, ROUNDING))
        return found[np.lexsort((self.ids[found], -similar[found]))]

    def score(self, similar: np.ndarray) -> tuple[float, list[int]]:
        """Share of toxic votes, weighted by similarity, and the ids of the closest examples."""
        rows = self.nearest(similar, NEAREST)
        votes = similar[rows] ** 2
        score = (votes @ self.labels[rows] + 0.5 * self.plain_rate) / (votes.sum() + 0.5)
        return float(min(1.0, score)), self.ids[rows[:3]].tolist()


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            hashes, of = text_terms(part["text"])
            order = np.lexsort((hashes, of))
            hashes, of = hashes[order], of[order]
            new = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]).astype(bool) | (np.diff(of, prepend=-1) != 0))
            bounds = pa.array(np.searchsorted(of[new], np.arange(part.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                part["id"], part["toxic"], pa.ListArray.from_arrays(bounds, pa.array(hashes[new].view(np.int64))),
                pa.ListArray.from_arrays(bounds, pa.array(np.diff(new, append=len(of)), pa.int32()))],
                ["id", "toxic", "terms", "counts"])


def _document_frequency(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.value), np.int64)
        for batch in batches:
            for part in chunks(batch, "text"):
                total += np.bincount(known_terms(part["text"], vocabulary.value)[1], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])
    return run


def _score(vocabulary, model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, index = model.value
        for batch in batches:
            for chunk in chunks(batch, "text"):
                for start in range(0, chunk.num_rows, TEXTS):
                    part = chunk.slice(start, TEXTS)
                    text, term, counts = known_terms(part["text"], vocabulary.value)
                    entries = tf_idf(text, counts, weights[term], part.num_rows)
                    found = [index.score(s) for s in
                             np.round(index.similarities(text, term, entries, part.num_rows), 5)]
                    yield pa.RecordBatch.from_arrays([
                        part["id"], pa.array([f[0] for f in found], pa.float64()),
                        pa.array([f[1] for f in found], pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])
    return run


def toxicity_scores(documents: DataFrame, examples: DataFrame, *, id_column: str = "doc_id",
                    text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """Score every text against ``examples`` (id and 0/1 label of some of the documents).

    Returns one row per document row: ``doc_id``, ``score`` (0 to 1) and
    ``evidence`` (ids of the closest examples). Null and empty texts, and
    texts without any term of an example, get the toxic share of such examples
    and no evidence. Examples without a label are ignored; without any example
    every score is 0. At most ``EXAMPLES`` labelled rows are used.
    """
    docs = column_names(documents, {"id": id_column, "text": text_column})
    sample = column_names(examples, {"id": id_column, "toxic": label_column}).where("toxic is not null").distinct() \
        .orderBy(F.xxhash64("id"), "id", "toxic").limit(EXAMPLES)
    rows = docs.join(F.broadcast(saved(sample)), "id").select(
        F.col("id").cast("long").alias("id"), "text", F.col("toxic").cast("long").alias("toxic")) \
        .mapInArrow(_example_terms, "id long, toxic long, terms array<long>, counts array<int>") \
        .toArrow().sort_by([("id", "ascending"), ("toxic", "ascending")]).combine_chunks()
    ids, labels = rows["id"].to_numpy(), rows["toxic"].to_numpy().astype(np.float64)
    example = np.repeat(np.arange(len(ids)), pc.list_value_length(rows["terms"]).to_numpy())
    vocabulary, term = np.unique(pc.list_flatten(rows["terms"]).to_numpy().view(np.uint64), return_inverse=True)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    found = docs.select("text").mapInArrow(_document_frequency(shared), "term long, n long") \
        .groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(vocabulary))
    frequency[found["term"].to_numpy()] = found["n"].to_numpy()
    weights = (np.log((docs.count() + 1) / (frequency + 1)) + 1) * term_contrast(
        np.bincount(term, minlength=len(vocabulary)), np.bincount(term, labels[example], len(vocabulary)),
        labels.mean() if len(labels) else 0.0)
    entries = tf_idf(example, pc.list_flatten(rows["counts"]).to_numpy(), weights[term], len(ids))
    index = ExampleIndex(ids, labels, example, term, entries, len(vocabulary))
    model = docs.sparkSession.sparkContext.broadcast((weights, index))
    return docs.mapInArrow(_score(shared, model), "doc_id long, score double, evidence array<long>")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four folds of five."""
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    return toxicity_scores(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
