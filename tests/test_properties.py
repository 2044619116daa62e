"""Property checks of the generic operators against brute force, and plan checks."""

import inspect

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bandwise.operators.ids import sequential_ids
from bandwise.operators.latest import latest_per_key

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
small_int = st.one_of(st.none(), st.integers(-20, 200))


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "B", None]), small_int), max_size=40),
       parts=st.integers(1, 5))
def test_sequential_ids_follow_the_sort_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v int").repartition(parts)
    got = [tuple(r) for r in sequential_ids(df, ["k", "v"], "id", partitions=3).orderBy("id").collect()]
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))

    def key(row):
        return tuple((x is not None, x) for x in row)
    assert [g[1:] for g in got] == sorted(rows, key=key)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y"]), small_int, st.sampled_from(["p", "q", None])),
                     max_size=30))
def test_latest_per_key_is_the_greatest_row(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, other string")
    got = {r["k"]: (r["t"], r["other"]) for r in latest_per_key(df, ["k"], ["t"]).collect()}

    def key(row):
        return tuple((x is not None, x) for x in row[1:])
    want = {}
    for row in rows:
        if row[0] not in want or key(row) > key(want[row[0]]):
            want[row[0]] = row
    assert got == {k: v[1:] for k, v in want.items()}


def _jobs():
    from bandwise.plans import approx, matches, scorers, segments
    for module in (segments, matches, scorers, approx):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                yield pytest.param(fn, id=name)


@pytest.mark.parametrize("job", list(_jobs()))
def test_plans_have_no_cartesian_product_or_python(spark, data_dir, job, capsys):
    job(spark, data_dir).explain(mode="formatted")
    plan = capsys.readouterr().out
    for node in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan


def _window_inputs(plan: str) -> list[str]:
    """For each Window node, the first exchange in its subtree (its input shuffle)."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        indent = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1:]:
            if len(below) - len(below.lstrip(" :+-")) <= indent:
                break
            if "Exchange" in below:
                found.append(below.strip())
                break
    return found


@pytest.mark.parametrize("job", list(_jobs()))
def test_no_window_without_partitioning(spark, data_dir, job, capsys):
    """A window with no partition spec would move its whole input into one task."""
    job(spark, data_dir).explain()
    for exchange in _window_inputs(capsys.readouterr().out):
        assert "SinglePartition" not in exchange, exchange


def test_window_check_sees_a_global_window(spark, capsys):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    spark.range(10).withColumn("rn", F.row_number().over(Window.orderBy("id"))).explain()
    assert any("SinglePartition" in e for e in _window_inputs(capsys.readouterr().out))


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.floats(-50, 50, allow_nan=False)),
                     min_size=1, max_size=60),
       width=st.sampled_from([0.5, 3.0, 100.0]))
def test_exact_lower_median_matches_sorting(spark, rows, width):
    import math

    from bandwise.plans.quality import exact_lower_median
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["records"], r["median"]) for r in exact_lower_median(df, ["g"], "v", width).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        values = sorted(v for k, v in rows if k == g)
        want[g] = (len(values), values[math.ceil(len(values) / 2) - 1])
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 30), st.integers(-3, 3)),
                     max_size=40),
       depth=st.integers(1, 4))
def test_position_lookbacks_match_brute_force(spark, rows, depth):
    from bandwise.operators.sequences import ordered_positions, over_preceding, previous_row
    df = spark.createDataFrame([(k, t, v, i) for i, (k, t, v) in enumerate(rows)],
                               "k string, t int, v int, rid int")
    positioned = ordered_positions(df, ["k"], ["t", "rid"])
    ordered = {}
    for i, (k, t, v) in enumerate(rows):
        ordered.setdefault(k, []).append((t, i, v))
    for k in ordered:
        ordered[k].sort()
    want_prev, want_sums = {}, {}
    for k, seq in ordered.items():
        for j, (_, rid, _) in enumerate(seq):
            want_prev[rid] = seq[j - 1][2] if j else None
            earlier = [seq[j - d][2] for d in range(1, depth + 1) if j - d >= 0]
            want_sums[rid] = (sum(earlier) if earlier else None, len(earlier))
    got_prev = {r["rid"]: r["prev_v"] for r in previous_row(positioned, ["k"], "pos", ["v"]).collect()}
    assert got_prev == want_prev
    sums = over_preceding(positioned, ["k"], "pos", depth, {"s": F.sum("v"), "n": F.count("v")}, block=5)
    got_sums = {r["rid"]: (r["s"], r["n"]) for r in sums.collect()}
    assert got_sums == want_sums


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y"]), small_int, st.sampled_from(["p", None])),
                     max_size=30))
def test_latest_with_versions_counts_distinct_records(spark, rows):
    from bandwise.operators.latest import latest_with_versions
    df = spark.createDataFrame(rows, "k string, t int, other string")
    got = {r["k"]: r["versions"] for r in latest_with_versions(df, ["k"], ["t"]).collect()}
    assert got == {k: len({r for r in rows if r[0] == k}) for k in {r[0] for r in rows}}


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None]), small_int),
                     max_size=40))
def test_group_row_number_matches_the_window(spark, rows):
    from bandwise.operators.ids import group_row_number, window_row_number
    df = spark.createDataFrame([(g, h, v, i) for i, (g, h, v) in enumerate(rows)],
                               "g string, h int, v int, rid int")
    by_position = {r["rid"]: r["n"] for r in group_row_number(df, ["g", "h"], ["v", "rid"], "n").collect()}
    by_window = {r["rid"]: r["n"] for r in window_row_number(df, ["g", "h"], ["v", "rid"], "n").collect()}
    assert by_position == by_window and len(by_position) == len(rows)


def _bound(piece, default):
    if piece is None:
        return default
    text = piece.strip(" ")
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all(ch in "0123456789" for ch in body):
        return default
    value = int(text)
    return value if -2**31 <= value < 2**31 else default


@SETTINGS
@given(labels=st.lists(st.one_of(st.none(), st.text(alphabet="0123456789-+ .a", max_size=14)),
                       min_size=1, max_size=20))
def test_label_bounds_follow_the_rule(spark, labels):
    from bandwise.plans.football import segment_dimension
    df = spark.createDataFrame([(label,) for label in labels], "segment string")
    got = [(r["lower_bound"], r["upper_bound"]) for r in segment_dimension(df).collect()]
    want = []
    for label in labels:
        parts = None if label is None else label.split("-")
        lower = _bound(parts[0] if parts else None, 90)
        upper = _bound(parts[1] if parts and len(parts) > 1 else None, 180)
        want.append((lower, upper))
    assert got == want
