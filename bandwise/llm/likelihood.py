"""Likelihood of texts under a unigram model that sums over all subword segmentations.

A word is known by its count in the training text, or spelled from pieces of
an existing subword vocabulary. The spelled probability is the sum over every
way to cut the word (and the space before it) into pieces, computed by a
forward recursion in log space over the lattice of pieces. Piece scores start
from the vocabulary's own order and are fitted to the distinct training words
by expectation-maximisation. Both parts add up to one distribution: counts
are lowered by a constant discount, and what that frees goes to spelling.

The lattice never crosses a space, so each distinct word is scored once. Most
running words are among the most frequent ones, whose scores every task
holds; the rest is joined.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.language import fold
from bandwise.llm.tables import column_names, read_table, saved, spread
from bandwise.llm.words import CHUNK_BYTES, SPACED, chunks, prefix_hashes, span_hashes, word_hashes

#: Longest piece, and the bytes of a word whose lattice is held at once.
LONGEST_PIECE, STRETCH = 16, 4096
#: Most frequent words that every task holds (20 bytes each).
FREQUENT = 400_000


def vocabulary_pieces(path: str) -> list[bytes]:
    """Distinct lower-case pieces of a byte-level BPE file, in its order, all single bytes included."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shown = {chr(b): b for b in plain}  # the format shows other bytes as characters from 256 on
    shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    pieces = dict.fromkeys(bytes([b]) for b in range(256))
    for text in sorted(vocabulary, key=vocabulary.get):
        if all(c in shown for c in text) and len(text) <= LONGEST_PIECE:
            piece = bytes(shown[c] for c in text).lower()
            if piece.strip() and not piece[1:].count(b" "):
                pieces[piece] = None
    return list(pieces)


class Lattice:
    """Pieces with log probabilities, and the sums over all segmentations of words."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray | None = None):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        hashes = span_hashes(prefix_hashes(data), ends - [len(p) for p in pieces], ends)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True
        if scores is None:
            scores = 1 / (np.arange(len(pieces)) + 100.0)
            scores = np.log(scores / scores.sum())
        self.scores = scores

    def arcs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece found in words: start byte, length, number of the piece."""
        sums = prefix_hashes(data)
        room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        found = []
        for length in range(1, LONGEST_PIECE + 1):
            start = np.flatnonzero(room >= length)
            hashes = span_hashes(sums, start, start + length)
            likely = self.seen[hashes >> np.uint64(44)]
            start, hashes = start[likely], hashes[likely]
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hit = self.hashes[at] == hashes
            found.append((start[hit], np.full(hit.sum(), length), self.order[at[hit]]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def sums(self, data: np.ndarray, offsets: np.ndarray, weights: np.ndarray | None = None):
        """Log probability of each word; with ``weights``, also the expected count of each piece."""
        start, length, piece = self.arcs(data, offsets)
        word = np.searchsorted(offsets, start, "right") - 1
        begin = start - offsets[word]
        node = start + word  # each word has one node more than bytes
        score = self.scores[piece]
        nodes = np.full(len(data) + len(offsets), -np.inf)
        forward, backward = nodes.copy(), nodes
        forward[offsets[:-1] + np.arange(len(offsets) - 1)] = 0.0
        self._pass(node, node + length, begin + length, score, forward)
        last = offsets[1:] + np.arange(len(offsets) - 1)
        total = forward[last]
        if weights is None:
            return total
        backward[last] = 0.0
        self._pass(node + length, node, np.diff(offsets)[word] - begin, score, backward)
        share = np.exp(forward[node] + score + backward[node + length] - total[word]) * weights[word]
        return total, np.bincount(piece, share, len(self.scores))

    def long_sum(self, word: bytes) -> float:
        """Log probability of a word of any length: what reaches the end of a stretch carries on into the next."""
        data = np.frombuffer(word, np.uint8)
        carried = np.full(LONGEST_PIECE, -np.inf)
        carried[0] = 0.0
        for at in range(0, len(data), STRETCH):
            size = min(STRETCH, len(data) - at)
            part = data[at : at + size + LONGEST_PIECE - 1]  # a piece may end in the next stretch
            start, length, piece = self.arcs(part, np.array([0, len(part)]))
            own = start < size
            start, end = start[own], (start + length)[own]
            reach = np.append(carried, np.full(size, -np.inf))
            self._pass(start, end, end, self.scores[piece[own]], reach)
            carried = reach[size:]
        return float(carried[0])

    @staticmethod
    def _pass(source, target, step, score, reach) -> None:
        """Add to ``reach`` the log sums over all paths from what it holds; arcs into a node have equal ``step``."""
        order = np.lexsort((target, step))
        source, target, step, score = source[order], target[order], step[order], score[order]
        bounds = np.searchsorted(step, np.arange(1, step.max(initial=0) + 2))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if a < b:
                groups = np.flatnonzero(np.append(True, np.diff(target[a:b]) != 0))
                into = target[a:b][groups]
                paths = np.logaddexp.reduceat(reach[source[a:b]] + score[a:b], groups)
                reach[into] = np.logaddexp(reach[into], paths)


def _stretches(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the words, each after a space, cut in stretches; the word each stretch is of."""
    texts = [b" " + word for word in words]
    size = np.array([len(t) for t in texts], np.int64)
    count = -(-size // STRETCH)
    of = np.repeat(np.arange(len(texts)), count)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    lengths = np.minimum(size[of] - nth * STRETCH, STRETCH)
    return np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum(lengths)), of


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text", 8 * CHUNK_BYTES):
            words = word_hashes(part["text"], SPACED)
            learn = np.repeat(part["learn"].to_numpy(zero_copy_only=False).astype(bool), np.diff(words.first))
            distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(distinct.view(np.int64)), pa.array([words.word(i) for i in first], pa.binary()),
                pa.array(np.bincount(inverse, learn, len(distinct)).astype(np.int64))], ["hash", "word", "n"])


def _expected(lattice):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Lattice = lattice.value
        total = np.zeros(len(model.scores))
        for batch in batches:
            for part in chunks(batch, "word", CHUNK_BYTES // 4):
                data, offsets, of = _stretches(part["word"].to_pylist())
                total += model.sums(data, offsets, np.ones(len(of)))[1]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])
    return run


class Smoothing(NamedTuple):
    """What the training text says as a whole: tokens, distinct tokens, texts, and the discount of counts."""

    tokens: int
    distinct: int
    texts: int
    discount: float

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 1) / (self.tokens + self.distinct + 1))

    def log10(self, count: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Log probability of a token with this count, or spelled with this natural log probability."""
        free = math.log(self.discount * self.distinct / self.tokens) if self.tokens else 0.0
        with np.errstate(divide="ignore"):
            known = np.log(np.maximum(count - self.discount, 0) / max(self.tokens, 1))
        return np.logaddexp(known, free + spelled) / math.log(10)


def _score_words(lattice, smoothing: Smoothing):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Lattice = lattice.value
        for batch in batches:
            for part in chunks(batch, "word", CHUNK_BYTES // 4):
                words = part["word"].to_pylist()
                data, offsets, of = _stretches([w if len(w) < STRETCH else b"" for w in words])
                spelled = model.sums(data, offsets)
                for i in (i for i, w in enumerate(words) if len(w) >= STRETCH):
                    spelled[i] = model.long_sum(b" " + words[i])
                count = part["n"].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [part["hash"], part["n"], pa.array(smoothing.log10(count, spelled))], ["hash", "n", "score"])
    return run


class Frequent(NamedTuple):
    hashes: np.ndarray
    counts: np.ndarray
    scores: np.ndarray


def _score_texts(frequent, smoothing: Smoothing):
    end = np.array([smoothing.texts])
    end_score = math.log10(max(smoothing.texts - smoothing.discount, 0.5) / max(smoothing.tokens, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Frequent = frequent.value
        base = smoothing.base(known.counts)
        for batch in batches:
            for part in chunks(batch, "text"):
                words = word_hashes(part["text"], SPACED)
                size, rows = np.diff(words.first), part.num_rows
                of = np.repeat(np.arange(rows), size)
                at = np.minimum(np.searchsorted(known.hashes, words.hashes), max(len(known.hashes) - 1, 0))
                held = known.hashes[at] == words.hashes if len(known.hashes) else np.zeros(len(of), bool)
                at, own = at[held], of[held]
                sums = [np.bincount(own, x[at], rows) for x in (known.counts > 0, base, known.scores)]
                ids = part["id"].to_numpy()
                # What is not held, once for each text; then a row with the sums of each text under a key of its own.
                rest = np.stack([of[~held].astype(np.uint64), words.hashes[~held]], axis=1)
                order = np.lexsort((rest[:, 1], rest[:, 0]))
                rest = rest[order]
                new = np.flatnonzero(np.append(True, (rest[1:] != rest[:-1]).any(axis=1))) if len(rest) else order
                count = np.diff(np.append(new, len(rest)))
                zeros = np.zeros(len(new))
                own_key = span_hashes(prefix_hashes(ids.view(np.uint8)), np.arange(rows) * 8, np.arange(rows) * 8 + 8)
                columns = [
                    np.append(ids[rest[new, 0].astype(np.int64)], ids), np.append(rest[new, 1], own_key).view(np.int64),
                    np.append(count, np.zeros(rows, np.int64)), np.append(zeros, size + 1).astype(np.int64),
                    np.append(zeros, sums[0] + (end[0] > 0)).astype(np.int64),
                    np.append(zeros, sums[1] + smoothing.base(end)[0]), np.append(zeros, sums[2] + end_score)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                 ["id", "hash", "times", "tokens", "known", "base", "score"])
    return run


def text_likelihood(documents: DataFrame, learn: Column, vocabulary_path: str, *, id_column: str = "doc_id",
                    text_column: str = "text", rounds: int = 2) -> DataFrame:
    """Score every text by a model learnt from the rows where ``learn`` holds.

    A token's probability sums over all segmentations of its word, where a
    word seen in training is one more piece, as probable as its discounted count.

    Returns per id (repeated ids are scored as one text): ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by add-one token counts) and ``score`` (log10
    probability by the lattice model). A null text counts as empty: only its
    end is scored. Without training rows every word is spelled.
    """
    docs = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"),
                            F.coalesce(learn, F.lit(False)).alias("learn"))
    words = saved(docs.mapInArrow(_count_words, "hash long, word binary, n long")
                  .groupBy("hash", "word").agg(F.sum("n").alias("n")))
    texts = docs.where("learn").count()
    facts = words.agg(F.sum("n").alias("tokens"), F.count_if(F.expr("n > 0")).alias("distinct"),
                      F.count_if(F.expr("n = 1")).alias("once"), F.count_if(F.expr("n = 2")).alias("twice"),
                      *[F.count_if(F.col("n") >= 1 << i).alias(f"over{i}") for i in range(48)]).first()
    smoothing = Smoothing((facts["tokens"] or 0) + texts, facts["distinct"] + (texts > 0), texts,
                          (facts["once"] + 1) / (facts["once"] + 2 * facts["twice"] + 2))
    context = documents.sparkSession.sparkContext
    pieces = vocabulary_pieces(vocabulary_path)
    lattice = Lattice(pieces)
    for _ in range(rounds):
        expected = np.full(len(pieces), 0.01)
        for row in words.where("n > 0").mapInArrow(_expected(context.broadcast(lattice)), "piece long, n double") \
                .groupBy("piece").agg(F.sum("n").alias("n")).collect():
            expected[row["piece"]] += row["n"]
        lattice = Lattice(pieces, np.log(expected / expected.sum()))
    scored = saved(words.mapInArrow(_score_words(context.broadcast(lattice), smoothing),
                                    "hash long, n long, score double"))
    least = next(1 << i for i in range(48) if facts[f"over{i}"] <= FREQUENT)
    held = scored.where(F.col("n") >= least).toPandas()
    hashes = held["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    frequent = Frequent(hashes[order], held["n"].to_numpy(np.int64)[order], held["score"].to_numpy(np.float64)[order])
    rows = docs.select("id", "text").mapInArrow(
        _score_texts(context.broadcast(frequent), smoothing),
        "id long, hash long, times long, tokens long, known long, base double, score double")
    rare = spread(scored.where(F.col("n") < least).toDF("hash", "n", "word_score"))
    count, times = F.coalesce("n", F.lit(0)), F.col("times")
    base = F.log10((count + 1) / F.lit(float(smoothing.tokens + smoothing.distinct + 1)))
    return rows.join(rare, "hash", "left").groupBy(F.col("id").alias("doc_id")).agg(
        F.sum(F.col("tokens")).alias("n_tokens"),
        F.sum(F.col("known") + F.when(count > 0, times).otherwise(0)).alias("n_known"),
        F.lit(smoothing.tokens).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + times * base).alias("base_score"),
        F.sum(F.col("score") + times * F.coalesce("word_score", F.lit(0.0))).alias("score"))


def likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document, learnt from six folds of seven."""
    scores = text_likelihood(read_table(spark, data_dir, "documents"), fold("doc_id", 7) != 2,
                             os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return scores.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
