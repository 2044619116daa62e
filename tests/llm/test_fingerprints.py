"""Fingerprint groups against all pairs, on texts made up for these tests."""

import random

import pytest
import xxhash

from bandwise.llm import fingerprints

ODD = [None, "", " \t\n", "one", "One  two", "é ß \U0001F600 x", "a " * 70_000, "ONE", "yes " * 3]


def brute_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    shingles = [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] if size else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(prints: list[int], radius: int) -> list[int]:
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= radius)
    return group


def test_texts_are_grouped_as_by_all_pairs(spark):
    draw = random.Random(5)
    words = ["ka", "lo", "mi", "tu", "re", "so", "Pe"]
    base = [" ".join(draw.choice(words) for _ in range(300)) for _ in range(8)]
    texts = ODD + base + base[:2] + [t + " new words" for t in base] + [t.replace("ka", "lo", 1) for t in base]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    rows = fingerprints.similar_fingerprints(table, 3, 2).orderBy("doc_id").collect()
    expected = [brute_fingerprint(text) for text in texts]
    assert [row.fingerprint for row in rows] == [f"{value:016x}" for value in expected]
    assert [row.component_id for row in rows] == brute_groups(expected, 2)
    assert len({row.component_id for row in rows}) < len(set(expected))


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_links_reach_all_fingerprints_within_the_radius(spark, radius):
    from bandwise.llm.components import connected_components
    draw = random.Random(radius)
    prints = [0, (1 << 64) - 1]
    for _ in range(60):
        flipped = draw.choice(prints)
        for bit in draw.sample(range(64), draw.randint(1, 5)):
            flipped ^= 1 << bit
        prints.append(flipped)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    nodes = spark.createDataFrame(signed, "id long, bits long").dropDuplicates(["bits"])
    found = dict(connected_components(fingerprints.fingerprint_links(nodes, radius)).collect())
    assert [found.get(i, i) for i in range(len(prints))] == brute_groups(prints, radius) or radius == 0 and not found


def test_repeated_and_missing_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (None, "a b c"), (None, "other")], schema)
    found = sorted(fingerprints.similar_fingerprints(rows).select("doc_id", "component_id").collect(), key=str)
    assert found == [(3, 3), (3, 3), (None, 3), (None, None)]
    assert fingerprints.similar_fingerprints(spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(ValueError):
        fingerprints.similar_fingerprints(rows, radius=3)
