"""Vectors, web archives and URL lists, on small rows made up for these tests."""

import datetime as dt
import gzip
import hashlib

import numpy as np
import pyarrow as pa

from bandwise.llm import archives, neighbours, url_rules
from bandwise.session import fresh_shared_path


def test_nearest_vectors_match_all_pairs(spark):
    random_state = np.random.default_rng(1)
    vectors = (random_state.normal(size=(3000, 24)) * random_state.uniform(0.5, 2, (3000, 1))).round(3)
    vectors[50:80] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (5080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_vectors(table, table.where("vec_id % 60 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(found) == set(range(0, 3000, 60))
    hits = 0
    for query, ids in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
    assert hits >= 0.95 * 10 * len(found)
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0


def test_many_lists_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 120)
    random_state = np.random.default_rng(5)
    middles = random_state.normal(size=(30, 16)) * 3
    vectors = middles[random_state.integers(0, 30, 3600)] + random_state.normal(size=(3600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_vectors(table, table.where("vec_id % 40 = 0"), 10).collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for query, ids in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert len(ids) == len(set(ids)) == 10
        hits += len(set(ids) & set(np.argsort(-scores)[:10].tolist()))
    assert len(found) == 90 and hits >= 0.9 * 900


def test_archives_are_an_exact_round_trip(spark):
    bodies = ["x" * 2000, "x" * 2000, None, "", "é\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n", "y" * 999, "y" * 999]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://h/{i} ", b) for i, b in enumerate(bodies)],
                                  "page_id long, url string, html string")
    folder = fresh_shared_path(spark, "archives")
    archives.write_archives(archives.page_records(pages), f"{folder}/a")
    index = archives.normalise_archives(spark, f"{folder}/a", f"{folder}/b")
    rows = {r["page_id"]: r for r in archives.read_records(index).collect()}
    assert len(rows) == len(bodies)
    for i, body in enumerate(bodies):
        data = (body or "").encode()
        assert (rows[i]["payload_bytes"], rows[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert rows[i]["payload"] == (None if i == 0 else data)
    assert rows[0]["record_type"] == "revisit" and rows[0]["refers_to"] == 1


def test_records_are_cut_by_their_stated_length():
    data = b"WARC/1.1\r\nContent-Length: 7\r\n\r\nabc\r\n\r\n" + archives.END + b"WARC/1.1\r\n\r\n" + archives.END
    found = list(archives.split_records(iter((data + b"WARC/1.1\r\nContent-Length: 99\r\n\r\nx").split(archives.END))))
    assert found == [b"WARC/1.1\r\nContent-Length: 7\r\n\r\nabc\r\n\r\n", b"WARC/1.1\r\n\r\n"]


def test_url_lists_hold_as_of_the_fetch(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = spark.createDataFrame([
        ("spam.org", "block", "spam", day(2)), ("spam.org", "unlist", None, day(5)), ("ok.spam.org", "allow", "x", day(3)),
        ("spam.org", "block", "spam", day(2)), (None, "block", "x", day(1)), ("Late.net.", "block", "y", day(9))],
        "domain string, action string, category string, listed_at timestamp")
    captures = [("http://a.spam.org/x", 1, False), ("http://a.spam.org/x", 2, True), ("//u@SPAM.org:80", 4, True),
                ("http://ok.spam.org", 2, True), ("http://ok.spam.org", 4, False), ("http://spam.org", 5, False),
                ("http://notspam.org", 3, False), ("http://late.net./", 9, True), (None, 3, False), ("junk", 3, False)]
    table = spark.createDataFrame([(i, u, day(d), "clash") for i, (u, d, _) in enumerate(captures)]
                                  + [(99, "http://spam.org", None, "clash")],
                                  "page_id long, url string, fetched_at timestamp, domain string")
    found = {r["page_id"]: r["blocked"] for r in url_rules.apply_url_lists(table, entries).collect()}
    assert found == {i: blocked for i, (_, _, blocked) in enumerate(captures)} | {99: False}
    assert url_rules.apply_url_lists(table.limit(0), entries).count() == 0


def test_records_cut_off_are_listed_and_harm_no_other_file(spark, tmp_path):
    def record(name, size, body):
        return f"WARC/1.1\r\nWARC-Record-ID: {name}\r\nContent-Length: {size}\r\n\r\n{body}\r\n\r\n".encode()
    for name, data in {"a": record("<1>", 3, "abc") + record("<2>", 900, "x" * 50), "b": record("<3>", 2, "ok")}.items():
        (tmp_path / f"{name}.gz").write_bytes(gzip.compress(data))
    index = archives.normalise_archives(spark, str(tmp_path), fresh_shared_path(spark, "archives"))
    assert {(r["record"], r["file"] is not None) for r in index.collect()} == {("<1>", True), ("<2>", False), ("<3>", True)}


def test_payloads_are_passed_on_in_portions(spark, monkeypatch):
    pages = spark.createDataFrame([(i, None, str(i) * 3000) for i in range(10)], "page_id long, url string, html string")
    folder = fresh_shared_path(spark, "archives")
    archives.write_archives(archives.page_records(pages.coalesce(1)), f"{folder}/a")
    index = archives.normalise_archives(spark, f"{folder}/a", f"{folder}/b").toPandas()
    monkeypatch.setattr(archives, "PORTION", 5000)
    sizes = [b.num_rows for b in archives._read(True)(iter([pa.RecordBatch.from_pandas(index)]))]
    assert sizes == [2] * 5 + [0]
    assert archives.read_records(archives.normalise_archives(spark, f"{folder}/a", f"{folder}/c"), payloads=False) \
        .where("payload is null").count() == 10
