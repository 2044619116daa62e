"""Pack tokenized documents into training sequences of fixed length.

Each task packs its own documents as they come. A document first fills whole
sequences; what remains goes into a sequence that is still open. Of all fill
levels with room for it, the sum-of-squares rule picks the one that leaves
the smallest sum of squared counts of open sequences per level. That keeps
many different levels open, so later remainders find a place that fits.

Sequences still open at the end are closed without padding: their pieces are
laid end to end, cut anew at the sequence length, and the last part is stored
as sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from bandwise.llm.tables import column_names, read_table
from bandwise.llm.words import chunks

WIDTH = 4  # bytes of a token id, little-endian
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class WordTokenizer:
    """Token ids of whole texts by a byte-level BPE file, which sees each distinct word about once.

    Byte-level BPE never merges across the borders of its split pattern. One
    border lies before every space or line break that follows a visible
    character. So texts are cut there and the ids of each part are remembered.
    Texts with several white-space characters in a row are encoded as a whole.
    """

    def __init__(self, path: str, remembered: int):
        self.remembered = remembered
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        if type(self.tokenizer.pre_tokenizer).__name__ != "ByteLevel" or self.tokenizer.normalizer:
            raise ValueError("a byte-level BPE tokenizer without a normalizer is needed")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line = self._whole("\n")
        if len(self.line) != WIDTH:
            raise ValueError("the vocabulary needs a token for the line break")
        self.parts: dict[str, bytes] = {}
        self.uncut: set[str] = set()

    def _whole(self, text: str) -> bytes:
        encoded, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)  # ids alone, no offsets
        return np.array(encoded.ids, "<u4").tobytes()

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of each part: a word with the space or line break before it."""
        self.uncut.update(part for part in new if not part or part[-1].isspace())
        self.parts.update(dict.fromkeys(self.uncut, b""))
        if not (new := [part for part in new if part not in self.uncut]):
            return
        words = [part[1:] if part[0] == "\n" else " " + part for part in new]
        text = "\n".join(words)  # one call for all; line breaks stay tokens of their own
        ids = np.frombuffer(self._whole(text), "<u4")
        ends = np.append(np.flatnonzero(ids == np.frombuffer(self.line, "<u4")), len(ids)).tolist()
        data, start = ids.tobytes(), 0
        for part, end in zip(new, ends, strict=True):
            found = data[start * WIDTH : end * WIDTH]
            self.parts[part] = self.line + found if part[0] == "\n" else found
            start = end + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        if len(self.parts) > self.remembered:
            self.parts.clear()
        cut = [text.replace("\n", " \n").split(" ") for text in texts]
        if new := set().union(*cut).difference(self.parts):
            self._learn(list(new))
        out = []
        for text, parts in zip(texts, cut, strict=True):
            if not self.uncut.isdisjoint(parts) or any(s in text for s in self.special):
                out.append(self._whole(text))
            else:
                first = self._whole(parts[0])
                out.append(first + b"".join([self.parts[part] for part in parts[1:]]))
        return out


class Packer:
    """Open sequences by fill level; closed ones leave as rows."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id = length, first_id
        self.open: list[list[list[tuple]]] = [[] for _ in range(length)]
        self.count = np.zeros(length + 1, np.int64)
        self.rows: list[tuple] = []

    def add(self, doc: int, ids: bytes) -> None:
        tokens = len(ids) // WIDTH
        whole = tokens - tokens % self.length
        for start in range(0, whole, self.length):
            self._close([(doc, start, tokens, ids[start * WIDTH : (start + self.length) * WIDTH])])
        if whole < tokens:
            self._place((doc, whole, tokens, ids[whole * WIDTH :]))

    def level_for(self, size: int) -> int:
        """Fill level that the rule picks for a piece; 0 opens a sequence. The fullest wins a tie."""
        leave = np.where(self.count > 0, 1 - 2 * self.count, np.iinfo(np.int64).max // 2)
        leave[0] = 0
        enter = 2 * self.count + 1
        enter[self.length] = 0
        change = leave[: self.length + 1 - size] + enter[size:]
        return len(change) - 1 - int(change[::-1].argmin())

    def _place(self, piece: tuple) -> None:
        size = len(piece[3]) // WIDTH
        level = self.level_for(size)
        pieces = self.open[level].pop() if level else []
        self.count[level] -= bool(level)
        pieces.append(piece)
        if level + size == self.length:
            self._close(pieces)
        else:
            self.open[level + size].append(pieces)
            self.count[level + size] += 1

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, tokens, ids in pieces:
            self.rows.append((doc, start, len(ids) // WIDTH, zlib.crc32(ids), tokens, self.next_id, offset))
            offset += len(ids) // WIDTH
        self.next_id += 1

    def finish(self) -> None:
        """Close all open sequences without padding."""
        pieces = [piece for level in reversed(self.open) for sequence in level for piece in sequence]
        left = sum(len(p[3]) for p in pieces) // WIDTH
        pieces.reverse()
        while left:
            room = size = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            sequence = []
            while room:
                doc, start, tokens, ids = pieces.pop()
                sequence.append((doc, start, tokens, ids[: room * WIDTH]))
                if len(ids) > room * WIDTH:
                    pieces.append((doc, start + room, tokens, ids[room * WIDTH :]))
                room -= len(sequence[-1][3]) // WIDTH
            self._close(sequence)
            left -= size

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = zip(*rows, strict=True) if rows else [[]] * 7
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


@lru_cache(maxsize=1)
def tokenizer_at(path: str, remembered: int) -> WordTokenizer:
    """The tokenizer of this Python process, with what it remembers."""
    return WordTokenizer(path, remembered)


def _pack(path: str, length: int, end_id: int, remembered: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = tokenizer_at(path, remembered), np.array([end_id], "<u4").tobytes()
        packer = Packer(length, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = [text or "" for text in part["text"].to_pylist()]
                for doc, ids in zip(part["id"].to_pylist(), tokenizer.encode(texts), strict=True):
                    packer.add(doc, ids + end)
                yield packer.take()
        packer.finish()
        yield packer.take()
    return run


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0, *,
                   remembered: int = 1_200_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place the tokens of every document, with ``end_id`` after them, in sequences of ``length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    A null text counts as empty: one piece with the end token. The file at
    ``tokenizer_path`` must be readable on every executor. A Python worker keeps the
    ids of up to ``remembered`` words (about 200 bytes each) for its next task.
    """
    docs = column_names(documents, {"id": id_column, "text": text_column})
    return docs.mapInArrow(_pack(tokenizer_path, length, end_id, remembered), SCHEMA)


def default_tokenizer() -> str:
    """Byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
