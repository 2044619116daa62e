"""Ranked search against scoring every document, on texts made up for these tests."""

import math
import os
import random
import re
from collections import Counter

import pytest

from bandwise.llm import ranked_search
from tests.conftest import data_root
from tests.helpers import canonical_rows, duck

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_search(documents, queries, k):
    found = {i: Counter(terms(text)) for i, text in documents}
    docs = sum(1 for counts in found.values() if counts)
    words = sum(sum(counts.values()) for counts in found.values())
    held = Counter(term for counts in found.values() for term in counts)
    rows = []
    for query, text in queries:
        scores = []
        for i, counts in found.items():
            m = 10 + 90 * sum(counts.values()) * docs // words if words else 10
            score = sum(math.floor(1000 * math.log((2 * docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in set(terms(text)) if counts[t])
            scores.append((-score, i))
        rows += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score]
    return rows


@pytest.mark.parametrize("indexed", [1, 400, 1 << 20])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, indexed):
    monkeypatch.setattr(ranked_search, "INDEXED", indexed)
    draw = random.Random(indexed)
    words = [f"w{i}" for i in range(60)] + ["Été", "x-Y", "kK"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(draw.choices(words, weights, k=n))
    documents = [(i, text(draw.randint(1, 60))) for i in range(300)]
    documents += [(900, None), (901, ""), (902, "... !"), (903, "w1 " * 9000), (904, documents[7][1]), (905, documents[7][1])]
    queries = [(f"q{i}", text(draw.randint(1, 12))) for i in range(20)] + [("none", None), ("new", "unseen"), ("two", "w1"), ("all", " ".join(words))]
    found = ranked_search.ranked_search(spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
                                        spark.createDataFrame(queries, "item_id string, text string"), k=7)
    assert sorted(found.collect()) == sorted(brute_search(documents, queries, 7))


def test_queries_go_out_in_portions_and_repeats_are_one_query(spark, monkeypatch):
    documents = [(i, f"a{i % 3} b{i % 5} c") for i in range(20)]
    queries = [(i, f"a{i % 3} b{i % 4}") for i in range(12)]
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 16)
    parts = [(i, part) for i, text in queries for part in text.split()]
    found = ranked_search.ranked_search(spark.createDataFrame(documents, "doc_id long, text string"),
                                        spark.createDataFrame(parts, "item_id long, text string"), k=4)
    assert sorted(found.collect()) == sorted(brute_search(documents, queries, 4))


def test_missing_ids_and_empty_tables(spark):
    schema, asked = "doc_id long, text string", "item_id long, text string"
    queries = spark.createDataFrame([(1, "a")], asked)
    documents = spark.createDataFrame([(None, "a b"), (5, "a"), (6, "b"), (5, "a")], schema)
    assert [(r.rank, r.doc_id) for r in ranked_search.ranked_search(documents, queries).orderBy("rank").collect()] == [
        (1, 5), (2, 5)]
    assert ranked_search.ranked_search(documents.limit(0), queries).count() == 0
    assert ranked_search.ranked_search(documents, queries.limit(0)).count() == 0


def test_given_tables_match_the_sql(spark):
    folder = os.path.join(data_root(), "sf0.001")
    with duck(folder, ["documents", "benchmark"]) as con:
        expected = con.execute(ranked_search.RANKED_SEARCH_SQL).fetchall()
    found = ranked_search.ranked_search_job(spark, folder)
    assert canonical_rows(map(tuple, found.collect())) == canonical_rows(expected)
