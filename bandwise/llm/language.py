"""Language of a text by cross-parsing with suffix automata.

Each language is known by a sample of labelled text. A suffix automaton
accepts exactly the substrings of its sample. A text is parsed against it by
taking the longest match again and again: the more a text resembles the
sample, the longer its matches and the fewer phrases it needs. The language
with the fewest phrases per letter wins.

Only letters count: A-Z in lower case, everything else that is not beyond
ASCII separates words. Texts are parsed in pieces of fixed length, all pieces
of a batch in step, which costs at most one phrase more per piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.tables import column_names, read_table
from bandwise.llm.words import chunks, text_bytes

UNKNOWN = "und"
#: Bytes of labelled text learnt per language, from this many documents at most.
SAMPLE_BYTES, SAMPLE_DOCUMENTS = 48_000, 200
#: Bytes parsed in step as one piece.
PIECE = 512
#: Byte that fills the last piece of a text; it is in no text, as only letters and spaces are compared.
PADDING = 0

_LETTER = np.zeros(256, np.uint8)
_LETTER[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[_LETTER == 0] = ord(" ")


def letters(data: np.ndarray) -> np.ndarray:
    """Letters in lower case; each run of anything else as one space."""
    data = _LETTER[data]
    space = data == ord(" ")
    return data[~(space & np.roll(space, 1))] if len(data) else data


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in sample:
        state, current = last, len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = current
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                target = copy
            link[current] = target
        last = current
    return moves


class Parser(NamedTuple):
    """An automaton as a table: ``step[state, code]`` is twice the next state, plus one where a phrase ends."""

    codes: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> Parser:
        moves = suffix_automaton(sample)
        codes = np.zeros(256, np.int32)
        symbols = sorted(set(sample))
        codes[symbols] = np.arange(1, len(symbols) + 1)
        codes[PADDING] = len(symbols) + 1
        step = np.full((len(moves), len(symbols) + 2), -1, np.int32)
        for state, targets in enumerate(moves):
            for symbol, target in targets.items():
                step[state, codes[symbol]] = 2 * target
        start = np.where(step[0] < 0, 0, step[0]) + 1  # a new phrase begins with this symbol
        step = np.where(step < 0, start[None, :], step)
        step[:, codes[PADDING]] = 2 * np.arange(len(moves))  # nothing happens after the end of a text
        return cls(codes, step)

    def phrases(self, pieces: np.ndarray) -> np.ndarray:
        """Longest-match phrases of each column of ``pieces``."""
        width = self.step.shape[1]
        step, codes = self.step.ravel(), self.codes[pieces]
        state, ended = np.zeros(pieces.shape[1], np.int32), np.ones(pieces.shape[1], np.int32)
        for row in codes:
            found = step[state * width + row]
            ended += found & 1
            state = found >> 1
        return ended


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsers: dict[str, Parser] = model.value
        names = list(parsers)
        for batch in batches:
            for part in chunks(batch, "text"):
                data, offsets = text_bytes(part["text"])
                texts = [letters(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                length = np.array([len(t) for t in texts])
                count = -(-length // PIECE)
                pieces = np.full((count.sum(), PIECE), PADDING, np.uint8)
                flat, at = pieces.ravel(), np.cumsum(count) - count
                for text, begin in zip(texts, at * PIECE, strict=True):
                    flat[begin : begin + len(text)] = text
                of = np.repeat(np.arange(len(texts)), count)
                columns = np.ascontiguousarray(pieces.T)
                phrases = np.array([np.bincount(of, parsers[n].phrases(columns), len(texts)) for n in names])
                rate = phrases / np.maximum(length, 1)
                best = rate.argmin(axis=0)
                closeness = (1 / np.maximum(rate, 1e-9)) ** 4
                score = closeness.max(axis=0) / closeness.sum(axis=0)
                known = part["lettered"].to_numpy(zero_copy_only=False).astype(bool) & (length > 0)
                yield pa.RecordBatch.from_arrays([
                    part["id"], pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]),
                    pa.array(np.where(known, score, 0.0))], ["doc_id", "lang_pred", "score"])
    return run


def learn_languages(labelled: DataFrame, *, text_column: str = "text", lang_column: str = "lang") -> dict[str, Parser]:
    """One parser per label, from a sample of its texts bounded by ``SAMPLE_DOCUMENTS`` and ``SAMPLE_BYTES``.

    The sample does not depend on how the rows are dealt or how often a text
    is repeated: it takes the distinct texts whose hash comes first, and of
    each a stretch at a place given by the hash, as many texts of one source may
    begin alike. Rows without a label or text are left out.
    """
    rows = column_names(labelled, {"text": text_column, "lang": lang_column}).where(
        "lang is not null and text is not null")
    hashed = F.xxhash64("text")
    sizes = {r["lang"]: r["n"] for r in rows.select("lang", hashed.alias("order")).distinct()
             .groupBy("lang").agg(F.count("*").alias("n")).collect()}
    last = F.lit(-(1 << 63))
    for lang, n in sizes.items():  # twice as many as needed are drawn, so that chance leaves enough
        drawn = min((1 << 64) - 1, (2 * SAMPLE_DOCUMENTS << 64) // n)
        last = F.when(F.col("lang") == lang, F.lit(drawn - (1 << 63))).otherwise(last)
    begin = F.pmod(hashed, F.greatest(F.length("text") - 4000, F.lit(0)) + 1) + 1
    stretch = F.col("text").substr(begin.cast("int"), F.lit(4000))
    drawn = rows.where(hashed <= last) \
        .select("lang", hashed.alias("order"), stretch.alias("text")).distinct().collect()
    samples: dict[str, list[tuple[int, bytes]]] = {lang: [] for lang in sorted(sizes)}
    for row in sorted(drawn, key=lambda r: (r["lang"], r["order"], r["text"])):
        if len(samples[row["lang"]]) < SAMPLE_DOCUMENTS:
            text = letters(np.frombuffer(row["text"].encode(), np.uint8)).tobytes()
            samples[row["lang"]].append((row["order"], text))
    out = {}
    for lang, texts in samples.items():
        each = max(200, SAMPLE_BYTES // max(1, len(texts)))
        places = [(order % max(1, len(t) - each + 1), t) for order, t in texts]
        if sample := b" ".join(t[at : at + each] for at, t in places)[:SAMPLE_BYTES]:
            out[lang] = Parser.of(sample)
    return out


def identify_language(documents: DataFrame, parsers: dict[str, Parser], *, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row, from its whole text.

    A null text, or one without any letter, is ``und`` with score 0; so is
    every text when no language was learnt.
    """
    docs = column_names(documents, {"id": id_column, "text": text_column}) \
        .withColumn("lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    if not parsers:
        return docs.select(F.col("id").alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(parsers)),
                           "doc_id long, lang_pred string, score double")


def fold(column: str, folds: int) -> Column:
    """Fold of a row, 0 to ``folds - 1``, by the CRC-32 of an id written as text."""
    return F.crc32(F.col(column).cast("string")) % folds


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three folds of four."""
    documents = read_table(spark, data_dir, "documents")
    parsers = learn_languages(documents.where(fold("doc_id", 4) != 2))
    return identify_language(documents, parsers).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
