"""Keyed tables: merges that fail, repeat or bring nothing."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from bandwise.session import fresh_shared_path
from bandwise.sources import keyed

SCHEMA = StructType().add("year", IntegerType()).add("name", StringType()).add("version", IntegerType())


def _merge(spark, path, rows):
    keyed.merge_latest(spark, path, spark.createDataFrame(rows, SCHEMA), SCHEMA, ["year", "name"], ["version"],
                       "part", F.col("year"))


def _rows(spark, path):
    return {tuple(r) for r in keyed.read_keyed_table(spark, path, SCHEMA, "part").collect()}


def test_a_merge_shows_as_a_whole_or_not_at_all(spark, monkeypatch):
    path = fresh_shared_path(spark, "keyed")
    keyed.create_keyed_table(spark, path)
    assert _rows(spark, path) == set()
    _merge(spark, path, [(1, "a", 1), (1, "b", 1), (2, "a", 1), (None, "c", 1)])
    first = {(1, "a", 1), (1, "b", 1), (2, "a", 1), (None, "c", 1)}
    assert _rows(spark, path) == first

    def lost(*_):
        raise OSError("lost before the last step")

    batch = [(1, "a", 2), (2, "a", 0), (3, "a", 1)]
    with monkeypatch.context() as patched:
        patched.setattr(keyed, "_publish", lost)
        with pytest.raises(OSError):
            _merge(spark, path, batch)
    assert _rows(spark, path) == first
    for _ in range(2):
        _merge(spark, path, batch)
        assert _rows(spark, path) == first - {(1, "a", 1)} | {(1, "a", 2), (3, "a", 1)}
    _merge(spark, path, [])
    keyed.create_keyed_table(spark, path)
    assert len(_rows(spark, path)) == 5


def test_a_merge_stores_its_batch_only_in_the_table(spark, monkeypatch):
    path = fresh_shared_path(spark, "keyed")
    keyed.create_keyed_table(spark, path)

    def stored_apart(*_, **__):
        raise AssertionError("the batch was written a second time")

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", stored_apart)
    _merge(spark, path, [(1, "a", 1), (1, "a", 2)])
    _merge(spark, path, [(1, "a", 1), (2, "b", 1)])
    assert _rows(spark, path) == {(1, "a", 2), (2, "b", 1)}
