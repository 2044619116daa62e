"""Near copies by SimHash fingerprints that differ in few bits.

Every shingle (run of successive words) votes with the bits of its hash, and
the majority of each bit makes the fingerprint of a text. Similar texts get
fingerprints that differ in few places.

To find all fingerprints within a radius of each other without comparing
pairs, each one emits every variant within half the radius. Two fingerprints
are within the radius exactly when they have a variant in common: they meet in
the middle. The fingerprints around one variant are no more than the variants
around one fingerprint, so no group grows with the table. Texts with the same
fingerprint are one node from the start and cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bandwise.llm.components import connected_components
from bandwise.llm.tables import column_names, read_table, saved, spread
from bandwise.llm.words import chunks

BITS = 64
SEED = 42
#: Shingles whose votes are counted at once.
COUNTED = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Majority of each bit over the hashes of all shingles, repeats included; 0 without words."""
    words = (text or b"").lower().split()
    size = min(shingle_words, len(words))
    votes, total = np.zeros(BITS, np.int64), 0
    for some in batched(zip(*(words[i:] for i in range(size))), COUNTED):
        hashes = np.array([xxh64_intdigest(b" ".join(shingle), SEED) for shingle in some], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(some)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = part["text"].cast(pa.large_binary()).to_pylist()
                found = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(found.view(np.int64))], ["id", "bits"])
    return run


def masks_within(distance: int) -> list[int]:
    """Every set of at most ``distance`` of the 64 bits, as a signed integer."""
    masks = [sum(1 << bit for bit in chosen)
             for n in range(distance + 1) for chosen in combinations(range(BITS), n)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def fingerprint_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all ``nodes(id, bits)`` within ``radius`` bits, directly or in steps.

    Around each variant the nodes are linked with the smallest id there.
    """
    masks = F.lit(masks_within(radius // 2))
    variants = nodes.select("id", "bits", F.explode(
        F.transform(masks, lambda mask: F.col("bits").bitwiseXOR(mask))).alias("variant"))
    centre = F.min(F.struct("id", "bits")).over(Window.partitionBy("variant"))
    pairs = variants.withColumn("centre", centre).where("id <> centre.id") \
        .select("id", "bits", "centre").distinct()
    return pairs.where(F.bit_count(F.col("bits").bitwiseXOR(F.col("centre.bits"))) <= radius) \
        .select(F.col("id").alias("a"), F.col("centre.id").alias("b"))


def similar_fingerprints(documents: DataFrame, shingle_words: int = 5, radius: int = 2, *,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or in steps.

    Returns one row per row of ``documents``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id of its group.
    Words are separated by white space, and A-Z count as a-z. A text with
    fewer words than a shingle is one shingle. Null, empty and blank texts
    have fingerprint zero and are grouped like any other. Repeated ids each
    keep their row; a null id never names a group. ``radius`` must be even:
    both fingerprints go half the way.
    """
    if radius % 2 or radius < 0:
        raise ValueError("the radius must be an even number of bits")
    docs = column_names(documents, {"id": id_column, "text": text_column})
    prints = saved(docs.mapInArrow(_fingerprints(shingle_words), "id long, bits long"))
    nodes = saved(prints.where("id is not null").groupBy("bits").agg(F.min("id").alias("id")))
    groups = connected_components(fingerprint_links(nodes, radius))
    roots = nodes.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(spread(roots), "bits", "left").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents by fingerprints of three-word shingles, two bits apart at most."""
    return similar_fingerprints(read_table(spark, data_dir, "documents"), shingle_words=3, radius=2)
