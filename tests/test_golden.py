"""Hand-worked cases for the flagship report and the range-label parser.

All teams, tournaments and rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bandwise.functions.columns import split_bounds
from bandwise.plans import segments
from bandwise.plans.football import segment_dimension
from bandwise.sources import csv as csvsrc
from bandwise.sources.schemas import GOALSCORERS, MATCH_RESULTS, MINUTE_SEGMENTS, TOURNAMENT_COMPETITIONS
from bandwise.sources.sinks import save_table

SEGMENTS = ["0-15", "15-30", "30-45", "45-60", "60-75", "75-90", "90+"]
COMPETITIONS = [("African Cup", "African"), ("All-Africa Games", "Africa"),
                ("Copa América", "South America")]
RESULTS = [  # date, home, away, tournament
    ("1957-02-10", "A", "B", "African Cup"),
    ("1959-12-31", "C", "D", "African Cup"),
    ("1955-07-01", "A", "C", "All-Africa Games"),
    ("1949-12-31", "E", "F", "Copa América"),
    ("1950-01-01", "E", "F", "Copa América"),
    ("1950-01-01", "E", "G", "Île Cup"),
]
GOALS = [  # date, home, away, minute, goals, expected goals
    ("1957-02-10", "A", "B", 0, 1, "0.10"), ("1957-02-10", "A", "B", 7, 1, "0.20"),
    ("1957-02-10", "A", "B", 14, 1, "0.30"), ("1957-02-10", "A", "B", 15, 1, "0.40"),
    ("1955-07-01", "A", "C", 3, 1, "0.50"), ("1949-12-31", "E", "F", 20, 1, "0.10"),
    ("1950-01-01", "E", "F", 90, 1, "0.10"), ("1950-01-01", "E", "F", 179, 1, "0.10"),
    ("1950-01-01", "E", "F", 180, 1, "0.10"), ("1950-01-01", "E", "F", None, 1, "0.10"),
    ("1950-01-01", "E", "F", 45, None, "0.10"), ("1950-01-01", "E", "G", 10, 1, "0.10"),
]
EXPECTED = {
    ("Africa", "0-15", 1950, 3, 1), ("Africa", "15-30", 1950, 1, 0), ("Africa", "0-15", 1950, 1, 1),
    ("South America", "90+", 1950, 2, 2), ("South America", "45-60", 1950, None, None),
}
LOADED = dt.datetime(2020, 1, 1)


def _frames(spark):
    import decimal
    seg = spark.createDataFrame([(s,) for s in SEGMENTS], MINUTE_SEGMENTS)
    comp = spark.createDataFrame(COMPETITIONS, TOURNAMENT_COMPETITIONS)
    res = spark.createDataFrame(
        [(dt.date.fromisoformat(d), h, a, None, None, t, None, None, None, None, None, None, LOADED)
         for d, h, a, t in RESULTS], MATCH_RESULTS)
    goals = spark.createDataFrame(
        [(dt.date.fromisoformat(d), h, a, h, "X", m, False, False, g, decimal.Decimal(x), LOADED)
         for d, h, a, m, g, x in GOALS], GOALSCORERS)
    return goals, res, comp, seg


def test_flagship_golden_case(spark):
    goals, res, comp, seg = _frames(spark)
    report = segments.goal_segment_report_from_tables(goals, res, comp, seg)
    assert report.columns == segments.REPORT_COLUMNS
    assert {tuple(r) for r in report.collect()} == EXPECTED


def test_flagship_from_csv_to_table_and_back(spark, tmp_path):
    frames = dict(zip(["goalscorers", "match_results", "tournament_competitions", "minute_segments"],
                      _frames(spark)))
    paths = {}
    for name, df in frames.items():
        paths[name] = str(tmp_path / name)
        csvsrc.write_csv(df, paths[name], quoteAll=True, timestampFormat=csvsrc.ISO_TIMESTAMP)
    loaded = csvsrc.load_sources(spark, paths, timestampFormat=csvsrc.ISO_TIMESTAMP)
    report = segments.goal_segment_report_from_tables(
        loaded["goalscorers"], loaded["match_results"], loaded["tournament_competitions"],
        loaded["minute_segments"])
    for _ in range(2):
        saved = save_table(report, "golden_goal_segment_report")
        assert {tuple(r) for r in saved.collect()} == EXPECTED


def test_flagship_without_goals_keeps_its_schema(spark):
    goals, res, comp, seg = _frames(spark)
    report = segments.goal_segment_report_from_tables(goals.where(F.lit(False)), res, comp, seg)
    assert report.columns == segments.REPORT_COLUMNS and report.count() == 0


LABELS = [  # label, parsed bounds, bounds with defaults
    ("0-15", (0, 15), (0, 15)), ("15 - 30", (15, 30), (15, 30)), ("90+", (None, None), (90, 180)),
    ("45+", (None, None), (90, 180)), ("75-", (75, None), (75, 180)), ("1-2-3", (1, 2), (1, 2)),
    ("-5-10", (None, 5), (90, 5)), ("7.5-15", (None, 15), (90, 15)), (None, (None, None), (90, 180)),
    ("+5-99999999999", (5, None), (5, 180)),
]


@pytest.mark.parametrize("label,parsed,defaulted", LABELS)
def test_label_bounds(spark, label, parsed, defaulted):
    df = spark.createDataFrame([(label,)], MINUTE_SEGMENTS)
    row = split_bounds(df, "segment").first()
    assert (row["lower_bound"], row["upper_bound"]) == parsed
    row = segment_dimension(df).first()
    assert (row["lower_bound"], row["upper_bound"]) == defaulted


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_and_ratio_do_not_depend_on_ansi_mode(spark, ansi):
    from bandwise.functions.columns import truncated_ratio
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        labels = spark.createDataFrame([(label,) for label, _, _ in LABELS], MINUTE_SEGMENTS)
        got = [(r["lower_bound"], r["upper_bound"]) for r in segment_dimension(labels).collect()]
        assert got == [d for _, _, d in LABELS]
        pairs = spark.createDataFrame([(7, 2), (-7, 2), (1, 2), (1, 0), (1, None), (2**31 - 1, 1)],
                                      "n int, d int")
        ratios = [r["r"] for r in truncated_ratio(pairs, "n", "d", "r").collect()]
        assert ratios == [3, -3, 0, None, None, 2**31 - 1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_disjoint_segments_conserve_goals(spark, data_dir):
    """Segments that tile [0, 180) hand every in-range goal to exactly one segment."""
    from bandwise.sources.tables import Tables
    goals = Tables(spark, data_dir).goals
    tiling = spark.createDataFrame([(f"{lo}-{lo + 15}",) for lo in range(0, 180, 15)], MINUTE_SEGMENTS)
    by_segment = segments.goals_by_segment(goals, tiling).agg(
        F.sum("goal_rows").alias("rows"), F.sum("goals").alias("goals")).first()
    in_range = goals.distinct().where(F.col("minute").between(0, 179)).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("goals").alias("goals")).first()
    assert (by_segment["rows"], by_segment["goals"]) == (in_range["rows"], in_range["goals"])


def test_csv_scan_types_and_na(spark, tmp_path):
    # A made-up two-row export whose numeric column holds the text NA.
    path = tmp_path / "scores.csv"
    path.write_text("team,goals\nA,3\nB,NA\n")
    inferred = csvsrc.csv_scan(spark, str(path))
    assert dict(inferred.dtypes)["goals"] == "string"
    typed = csvsrc.csv_scan(spark, str(path), nullValue="NA")
    assert dict(typed.dtypes)["goals"] == "int"
    assert [r["goals"] for r in typed.orderBy("team").collect()] == [3, None]


def test_load_sources_fails_as_a_whole(spark, tmp_path):
    present = tmp_path / "minute_segments.csv"
    present.write_text("segment\n0-15\n")
    with pytest.raises(Exception):
        csvsrc.load_sources(spark, {"minute_segments": str(present),
                                    "goalscorers": str(tmp_path / "missing.csv")})


def test_load_sources_rejects_a_malformed_row(spark, tmp_path):
    # Made-up exports: the second has a text value in an int column.
    segs = tmp_path / "minute_segments.csv"
    segs.write_text("segment\n0-15\n")
    comps = tmp_path / "tournament_competitions.csv"
    comps.write_text("tournament,competition\nCup,World\n")
    results = tmp_path / "match_results.csv"
    results.write_text("date,home_team,away_team,home_score,away_score,tournament,city,country,neutral,"
                       "date_1,home_team_1,away_team_1,loaded_at\n"
                       "2020-01-01,A,B,two,1,Cup,X,A,false,,,,2020-01-02T00:00:00.000000Z\n")
    paths = {"minute_segments": str(segs), "tournament_competitions": str(comps),
             "match_results": str(results)}
    with pytest.raises(Exception):
        csvsrc.load_sources(spark, paths, timestampFormat=csvsrc.ISO_TIMESTAMP)
    results.write_text(results.read_text().replace(",two,", ",2,"))
    frames = csvsrc.load_sources(spark, paths, timestampFormat=csvsrc.ISO_TIMESTAMP)
    assert {r["source"]: r["row_count"] for r in csvsrc.source_summary(frames).collect()} == {
        "minute_segments": 1, "tournament_competitions": 1, "match_results": 1}


def test_shuffle_partition_sizing():
    from bandwise.session import shuffle_partitions_for
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024 ** 4) == 409_600
    assert shuffle_partitions_for(256 * 1024 ** 2 + 1, minimum=1) == 2
