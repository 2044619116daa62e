"""Benchmark passages in training documents, found by winnowing.

A passage counts when it repeats a whole window of successive words of a
benchmark item. Winnowing keeps, of every stretch of ``window - GRAM + 1``
successive word runs, the one with the smallest hash. Two texts that share a
window therefore share a kept fingerprint inside it, so looking up only kept
fingerprints finds every shared window. Each fingerprint in common is then
extended word by word to both sides; the passage counts if it reaches the
window's length.

Items shorter than the window have no such stretch. They are one window as a
whole, and every run of that length in the documents is looked up.

Documents stay where they are: each task compares them with one block of
benchmark items at a time. A larger benchmark takes more passes, not more
memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.tables import column_names, read_table, saved
from bandwise.llm.words import ALPHANUMERIC, chunks, mix, run_hashes, word_hashes

#: Words in a fingerprint.
GRAM = 5
#: Bytes of benchmark text that tasks hold at once.
BLOCK_BYTES = 8 << 20


def winnow(grams: np.ndarray, stretch: int) -> np.ndarray:
    """Mark the smallest hash of every ``stretch`` successive ones (all of them if equal)."""
    kept = np.zeros(len(grams), bool)
    n = len(grams) - stretch + 1
    if n > 0:
        smallest = np.minimum.reduce([grams[i : i + n] for i in range(stretch)])
        for i in range(stretch):
            kept[i : i + n] |= grams[i : i + n] == smallest
    return kept


class Lookup:
    """Positions of hashes; a bit table answers most misses at once."""

    BITS = 22

    def __init__(self, hashes: np.ndarray, positions: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.positions = hashes[order], positions[order]

    @cached_property
    def seen(self) -> np.ndarray:
        seen = np.zeros(1 << self.BITS, bool)
        seen[self.hashes >> np.uint64(64 - self.BITS)] = True
        return seen

    def find(self, hashes: np.ndarray, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (index into ``hashes``, position) with equal hashes."""
        likely = self.seen[hashes >> np.uint64(64 - self.BITS)]
        at = np.flatnonzero(likely if among is None else likely & among)
        low = np.searchsorted(self.hashes, hashes[at], "left")
        count = np.searchsorted(self.hashes, hashes[at], "right") - low
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), self.positions[np.repeat(low, count) + step]


class Items:
    """One block of benchmark items, ready for lookups."""

    def __init__(self, names: list[list[str]], texts: list[str], window: int):
        words = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC)
        length = np.diff(words.first)
        self.names, self.window = names, window
        self.words = words.hashes
        self.item = np.repeat(np.arange(len(texts)), length)
        grams = run_hashes(self.words, GRAM)
        inside = self.item[: len(grams)] == self.item[len(self.item) - len(grams) :]
        inside &= length[self.item[: len(grams)]] >= window
        kept = self._distinct(np.flatnonzero(winnow(grams, window - GRAM + 1) & inside))
        self.fingerprints = Lookup(grams[kept], kept)
        self.short = {}
        for n in np.unique(length[(length > 0) & (length < window)]):
            at = words.first[:-1][length == n]
            self.short[int(n)] = Lookup(run_hashes(self.words, int(n))[at], at)

    def _distinct(self, kept: np.ndarray) -> np.ndarray:
        """One position of those with the same words within reach in one item: a repeated word has very many."""
        reach = self.window - GRAM
        around = self.item[kept].astype(np.uint64)
        for offset in range(-reach, GRAM + reach):
            at = np.clip(kept + offset, 0, len(self.words) - 1)
            inside = (at == kept + offset) & (self.item[at] == self.item[kept])
            around = mix(around * np.uint64(3) + np.where(inside, self.words[at], np.uint64(offset + reach)))
        return kept[np.sort(np.unique(around, return_index=True)[1])]

    def hits(self, words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages ``(first word, word after the last, item)``; ``text`` tells which text each word is of."""
        grams = run_hashes(words, GRAM)
        here, there = self.fingerprints.find(grams, winnow(grams, self.window - GRAM + 1))
        left, right = np.zeros(len(here), np.int64), np.full(len(here), GRAM)
        same = text[here] == text[here + GRAM - 1]
        here, there, left, right = here[same], there[same], left[same], right[same]
        for reach, sign in ((left, -1), (right, 1)):
            going = np.ones(len(here), bool)
            for _ in range(self.window - GRAM):
                a, b = here + sign * (reach + (sign < 0)), there + sign * (reach + (sign < 0))
                going &= (a >= 0) & (a < len(words)) & (b >= 0) & (b < len(self.words))
                a, b = np.where(going, a, here), np.where(going, b, there)
                going &= (words[a] == self.words[b]) & (text[a] == text[here]) & (self.item[b] == self.item[there])
                reach += going
        long = left + right >= self.window
        found = [((here - left)[long], (here + right)[long], self.item[there[long]])]
        for n, lookup in self.short.items():
            here, there = lookup.find(run_hashes(words, n))
            whole = text[here] == text[here + n - 1]
            found.append((here[whole], here[whole] + n, self.item[there[whole]]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _compare(items, first: bool, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: Items = items.value
        for batch in batches:
            for part in chunks(batch, "text"):
                words = word_hashes(part["text"], ALPHANUMERIC)
                text = np.repeat(np.arange(part.num_rows), np.diff(words.first))
                start, end, item = block.hits(words.hashes, text)
                of = text[start]
                order = np.lexsort((start, of))
                start, end, item, of = start[order], end[order], item[order], of[order]
                bounds = np.searchsorted(of, np.arange(part.num_rows + 1))
                spans, names = [], []
                earlier = None if first else (part["spans"].to_pylist(), part["items"].to_pylist())
                for i in range(part.num_rows):
                    a, b = bounds[i], bounds[i + 1]
                    offset = words.first[i]
                    own = list(zip((start[a:b] - offset).tolist(), (end[a:b] - offset).tolist(), strict=True))
                    own_names = {n for k in set(item[a:b].tolist()) for n in block.names[k]}
                    if earlier:
                        own += [(s["start"], s["end"]) for s in earlier[0][i]]
                        own_names |= set(earlier[1][i])
                    spans.append(merge_spans(own))
                    names.append(sorted(own_names))
                text_left = pa.nulls(part.num_rows, pa.string()) if last else part["text"]
                yield pa.RecordBatch.from_arrays([
                    part["id"], text_left, pa.array(np.diff(words.first), pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(names, pa.list_(pa.string()))], ["id", "text", "n_words", "spans", "items"])
    return run


def merge_spans(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping or touching spans as one, in order."""
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, *, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id",
                       item_text_column: str = "text") -> DataFrame:
    """Find the passages that documents share with benchmark items.

    Returns one row per document row: ``doc_id``, ``n_words``, ``spans`` (merged
    ``start``, ``end`` word positions inside shared windows) and ``items``
    (sorted ids, as strings, of the items concerned). Words are runs of
    letters, digits and characters beyond ASCII, A-Z in lower case. Null and
    empty texts have no words and match nothing; items with a null id are
    reported as ``null``. Repeated items are compared once and all reported.
    """
    if window <= GRAM:
        raise ValueError(f"window must be over {GRAM} words")
    docs = column_names(documents, {"id": id_column, "text": text_column})
    items = column_names(benchmark, {"name": item_column, "text": item_text_column}) \
        .select(F.coalesce(F.col("name").cast("string"), F.lit("null")).alias("name"), "text") \
        .where("text is not null").groupBy("text").agg(F.sort_array(F.collect_set("name")).alias("names"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    out = docs
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).orderBy("text").collect()
        block = Items([r["names"] for r in rows], [r["text"] for r in rows], window)
        out = saved(out) if i else out  # one block at a time in memory
        out = out.mapInArrow(_compare(docs.sparkSession.sparkContext.broadcast(block), i == 0, i == blocks - 1),
                             "id long, text string, n_words long, spans array<struct<start:long,end:long>>, "
                             "items array<string>")
    return out.select(F.col("id").alias("doc_id"), "n_words", "spans", "items")


def contamination_report(passages: DataFrame) -> DataFrame:
    """Counts per document, and a digest of the items found."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return passages.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                           F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                           (F.size("spans") > 0).alias("contaminated"))


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    return contamination_report(benchmark_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")))
