"""Ranked search for many queries over all documents, term by term.

The score of a document adds up what each term of the query gives: more for a
term that few documents hold, more where it occurs often, less in a long
document. All of it is integer arithmetic, so ranks do not depend on the order
of additions.

Each task indexes its own documents, some megabytes at a time, and answers all
queries from that index. Terms are taken from the rarest to the most frequent,
and every document met gets an accumulator. As soon as the terms still to come
cannot lift a new document to the k-th place, no accumulator is added; those
that exist go on exactly. The k-th score of earlier documents serves later ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.llm.tables import column_names, read_table
from bandwise.llm.words import ALPHANUMERIC, chunks, word_hashes

#: Bytes of query texts that are searched in one run over the documents.
QUERY_BYTES = 4 << 20
#: Occurrences of query terms that a task indexes at once.
INDEXED = 1 << 20

#: The same ranks in DuckDB SQL over ``documents`` and ``benchmark``.
RANKED_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
items AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words
           WHERE term IN (SELECT term FROM items) GROUP BY doc_id, term),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
            FROM counts, totals GROUP BY term),
scores AS (
  SELECT item_id, doc_id,
    sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // totals.words))))::BIGINT AS score
  FROM items JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY item_id, doc_id),
ranked AS (
  SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
    doc_id, score FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""


def _query_terms(texts: list[str | None]) -> list[np.ndarray]:
    words = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC)
    return [np.unique(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def _occurrences(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text; then text, vocabulary place and count of each term that a text holds."""
    words = word_hashes(texts, ALPHANUMERIC)
    lengths = np.diff(words.first)
    place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    known = vocabulary[place] == words.hashes
    text = np.repeat(np.arange(len(lengths)), lengths)[known]
    keys, counts = np.unique(text * len(vocabulary) + place[known], return_counts=True)
    return lengths, keys // len(vocabulary), keys % len(vocabulary), counts


def _statistics(vocabulary: np.ndarray):
    """Sums of each task: texts with words (-1), words (-2), and texts that hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, words, holding = 0, 0, np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for part in chunks(batch, "text"):
                lengths, _, term, _ = _occurrences(part["text"], vocabulary)
                texts += int((lengths > 0).sum())
                words += int(lengths.sum())
                holding += np.bincount(term, minlength=len(vocabulary))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append([-1, -2], held)), pa.array(np.append([texts, words], holding[held]))], ["term", "n"])
    return run


class Index:
    """Occurrences of query terms in some documents, by term."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray,
                 terms: int):
        order = np.argsort(term, kind="stable")  # documents stay in order within a term
        self.ids, self.doc = ids, doc[order]
        self.gain = (1_000_000_000 * count[order]) // (1000 * count[order] + 8 * norms[self.doc])
        self.first = np.searchsorted(term[order], np.arange(terms + 1))
        self.most = np.zeros(terms, np.int64)
        held = np.flatnonzero(np.diff(self.first))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gain, self.first[held])

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores that may be among the ``k`` best, for terms from rare to frequent.

        ``floor`` is a score that the ``k`` best known so far reach.
        """
        here = self.first[terms + 1] > self.first[terms]
        terms, weights = terms[here], weights[here]
        rest = np.append(np.cumsum((weights * self.most[terms])[::-1])[::-1], 0)  # what terms from i on can add
        scores, used = np.zeros(len(self.ids), np.int64), 0
        while used < len(terms):
            if rest[used] < rest[0] - rest[used] and len(scores) > k:  # else no partial score exceeds the rest
                floor = max(floor, int(np.partition(scores, -k)[-k]))
            if rest[used] < floor:
                break
            span = slice(self.first[terms[used]], self.first[terms[used] + 1])
            scores[self.doc[span]] += weights[used] * self.gain[span]
            used += 1
        alive = np.flatnonzero((scores > 0) & (scores + rest[used] >= floor))
        scores = scores[alive]
        for term, weight in zip(terms[used:], weights[used:], strict=True):
            span = slice(self.first[term], self.first[term + 1])
            docs, gain = self.doc[span], self.gain[span]
            at = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
            scores += np.where(docs[at] == alive, weight * gain[at], 0)
        return self.ids[alive], scores


def _search(vocabulary: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]], texts: int, words: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        ids, norms, held, docs, size = [], [], [], 0, 0

        def answer() -> None:
            index = Index(np.concatenate(ids), np.concatenate(norms),
                          *[np.concatenate(column) for column in zip(*held, strict=True)], len(vocabulary))
            for i, (terms, weights) in enumerate(queries):
                floor = int(found[i][1][-1]) if len(found[i][1]) == k else 1
                new, scores = index.best(terms, weights, k, floor)
                new, scores = np.append(found[i][0], new), np.append(found[i][1], scores)
                first = np.lexsort((new, -scores))[:k]
                found[i] = new[first], scores[first]

        for batch in batches:
            for part in chunks(batch.filter(batch["id"].is_valid()), "text"):
                lengths, doc, term, count = _occurrences(part["text"], vocabulary)
                ids.append(part["id"].to_numpy())
                norms.append(10 + (90 * lengths * texts) // max(words, 1))
                held.append((doc + docs, term, count))
                docs, size = docs + len(lengths), size + len(doc) + len(lengths)
                if size > INDEXED:
                    answer()
                    ids, norms, held, docs, size = [], [], [], 0, 0
        if held:
            answer()
        for i, (doc_ids, scores) in enumerate(found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(scores), i)), pa.array(doc_ids), pa.array(scores)], ["query", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search for some queries, few enough to send to every task."""
    rows = queries.collect()
    by_id: dict[object, list[str]] = {}
    for row in rows:
        by_id.setdefault(row["id"], []).append(row["text"] or "")
    terms = _query_terms([" ".join(texts) for texts in by_id.values()])
    vocabulary = np.unique(np.concatenate([*terms, np.zeros(1, np.uint64)]))
    sums = docs.mapInArrow(_statistics(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    known = {row["term"]: row["n"] for row in sums.collect()}
    texts, words = known.get(-1, 0), known.get(-2, 0)
    frequency = np.array([known.get(i, 0) for i in range(len(vocabulary))])
    weight = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * int(n) + 1))) for n in frequency])
    ordered = []
    for some in terms:
        places = np.searchsorted(vocabulary, some)
        places = places[np.argsort(frequency[places], kind="stable")]
        ordered.append((places, weight[places]))
    found = docs.mapInArrow(_search(vocabulary, ordered, texts, words, k), "query long, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(
        [(i, name) for i, name in enumerate(by_id)], f"query long, item_id {queries.schema['id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 10, *, id_column: str = "doc_id",
                  text_column: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents for each query, equal scores by id.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Terms
    are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
    as a-z. Null, empty and blank texts have no terms, and a query without
    terms, or whose terms no document holds, has no rows. Rows with the same
    query id are searched as one text. A document that is there twice counts
    and ranks twice; one without an id counts, but is not returned.

    Queries go to the tasks in portions of ``QUERY_BYTES``, and the documents are
    read anew for each portion.
    """
    docs = column_names(documents, {"id": id_column, "text": text_column})
    asked = column_names(queries, {"id": query_id, "text": query_text})
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = max(1, -(-size // QUERY_BYTES))
    blocks = [asked.where(F.pmod(F.xxhash64("id"), F.lit(portions)) == i) for i in range(portions)]
    return reduce(DataFrame.unionByName, [_search_block(docs, block, k) for block in blocks])


def ranked_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
