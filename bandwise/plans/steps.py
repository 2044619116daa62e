"""One job per generic operator, run over the whole football tables.

These are the building blocks of the flagship report and the match
enrichment, exposed on their own so that each operator can be run and
checked in isolation.  None of them shuffles except where noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions.columns import (decade_bucket, derive_columns, drop_columns, extract_token,
                                        fill_nulls, filter_min, recode_values, select_columns,
                                        split_bounds, truncated_ratio)
from bandwise.operators.ids import window_row_number
from bandwise.plans.football import (LEFTOVER_COPIES, MATCHES_SQL, competition_lookup,
                                     matches_from_tables)
from bandwise.plans.segments import COMPETITION_RECODES, MIN_DECADE
from bandwise.sources.sinks import save_table, table_overwrite
from bandwise.sources.schemas import MATCH_RESULTS
from bandwise.sources.tables import Tables

RESULT_COLUMNS = [f.name for f in MATCH_RESULTS.fields]
# Order inside a (date, home_team) group for the per-group match number:
# the away side, then the remaining columns, so only exact repeats tie.
MATCH_NUMBER_ORDER = ["away_team", "loaded_at", "tournament", "home_score", "away_score", "city",
                      "country", "neutral"]
ASSOCIATION_PATTERN = "([A-Za-z]+)"


def drop_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match results without the leftover copies of the key columns."""
    return drop_columns(Tables(spark, data_dir).results, LEFTOVER_COPIES)


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (date_1, home_team_1, away_team_1) FROM match_results"


def derive_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal rows with an appended ``late`` flag and ``goals`` replaced in place."""
    return derive_columns(Tables(spark, data_dir).goals,
                          {"goals": F.col("goals") * 2, "late": F.col("minute") >= 90})


DERIVE_COLUMNS_SQL = "SELECT * REPLACE (goals * 2 AS goals), minute >= 90 AS late FROM goalscorers"


def fill_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal rows whose unknown minute takes the stoppage-time default 90."""
    return fill_nulls(Tables(spark, data_dir).goals, {"minute": 90})


FILL_NULLS_SQL = "SELECT * REPLACE (coalesce(minute, 90) AS minute) FROM goalscorers"


def filter_min_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches of the flagship decades (1950 on)."""
    t = Tables(spark, data_dir)
    return filter_min(matches_from_tables(t.results, t.competitions), "decade", MIN_DECADE)


FILTER_MIN_SQL = "WITH" + MATCHES_SQL + "\nSELECT * FROM matches WHERE decade >= 1950"


def recode_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches with the competition spelling recode of the flagship applied."""
    t = Tables(spark, data_dir)
    return recode_values(matches_from_tables(t.results, t.competitions), "competition",
                         COMPETITION_RECODES)


RECODE_VALUES_SQL = "WITH" + MATCHES_SQL + """
SELECT * REPLACE (CASE WHEN competition = 'African' THEN 'Africa' ELSE competition END AS competition)
FROM matches"""

RESULT_HEADINGS = {"date": "Match Date", "home_team": "Home", "away_team": "Away",
                   "home_score": "Home Goals", "away_score": "Away Goals",
                   "tournament": "Tournament"}


def select_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match results projected to report headings."""
    return select_columns(Tables(spark, data_dir).results, RESULT_HEADINGS)


SELECT_COLUMNS_SQL = """
SELECT date AS "Match Date", home_team AS "Home", away_team AS "Away", home_score AS "Home Goals",
       away_score AS "Away Goals", tournament AS "Tournament" FROM match_results"""


def split_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment labels split into int bounds; unreadable pieces stay null."""
    return split_bounds(Tables(spark, data_dir).segments, "segment")


SPLIT_BOUNDS_SQL = r"""
SELECT segment,
       TRY_CAST(regexp_extract(split_part(segment, '-', 1), '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
         AS lower_bound,
       TRY_CAST(regexp_extract(split_part(segment, '-', 2), '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
         AS upper_bound
FROM minute_segments"""


def extract_token_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match results with the football association token of the tournament."""
    return extract_token(Tables(spark, data_dir).results, "tournament", "Football Association",
                         ASSOCIATION_PATTERN)


EXTRACT_TOKEN_SQL = """
SELECT *, regexp_extract(tournament, '([A-Za-z]+)', 1) AS "Football Association" FROM match_results"""


def truncated_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal rows with goals per minute truncated toward zero (zero or null minute: null)."""
    return truncated_ratio(Tables(spark, data_dir).goals, "goals", "minute", "ratio")


TRUNCATED_RATIO_SQL = """
SELECT *, CAST(trunc(goals / nullif(minute, 0)) AS INTEGER) AS ratio FROM goalscorers"""


def decade_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match results with the decade of their date."""
    return decade_bucket(Tables(spark, data_dir).results, "date", "decade")


DECADE_BUCKET_SQL = """
SELECT *, CAST(year(date) - year(date) % 10 AS INTEGER) AS decade FROM match_results"""


def competition_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match result row with each competition of its tournament.

    Unlisted tournaments drop out; a tournament listed under two
    competitions yields two rows.
    """
    t = Tables(spark, data_dir)
    return t.results.join(competition_lookup(t.competitions), "tournament", "inner") \
        .select(*RESULT_COLUMNS, "competition")


COMPETITION_LOOKUP_SQL = """
SELECT m.*, l.competition FROM match_results m
JOIN (SELECT DISTINCT tournament, competition FROM tournament_competitions) l
  ON m.tournament = l.tournament"""


def group_row_number_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match results numbered 1, 2, ... within each (date, home side)."""
    return window_row_number(Tables(spark, data_dir).results, ["date", "home_team"],
                            MATCH_NUMBER_ORDER + LEFTOVER_COPIES, "Match ID")


MATCH_NUMBER_SQL = """row_number() OVER (PARTITION BY date, home_team ORDER BY away_team NULLS FIRST,
    loaded_at NULLS FIRST, tournament NULLS FIRST, home_score NULLS FIRST, away_score NULLS FIRST,
    city NULLS FIRST, country NULLS FIRST, neutral NULLS FIRST)"""

GROUP_ROW_NUMBER_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY date, home_team ORDER BY away_team NULLS FIRST,
    loaded_at NULLS FIRST, tournament NULLS FIRST, home_score NULLS FIRST, away_score NULLS FIRST,
    city NULLS FIRST, country NULLS FIRST, neutral NULLS FIRST, date_1 NULLS FIRST,
    home_team_1 NULLS FIRST, away_team_1 NULLS FIRST) AS INTEGER) AS "Match ID"
FROM match_results"""


def match_enrichment(results: DataFrame) -> DataFrame:
    """Clean match results: copies dropped, association token, per-group number.

    The number restarts for each (date, home side), so it identifies a
    match only together with those two columns; see
    :func:`bandwise.plans.matches.unique_match_id` for a table-wide id.
    One shuffle, on (date, home_team), for the window.
    """
    cleaned = drop_columns(results, LEFTOVER_COPIES)
    tokened = extract_token(cleaned, "tournament", "Football Association", ASSOCIATION_PATTERN)
    return window_row_number(tokened, ["date", "home_team"], MATCH_NUMBER_ORDER, "Match ID")


def match_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_enrichment(Tables(spark, data_dir).results)


MATCH_ENRICHMENT_SQL = f"""
SELECT * EXCLUDE (date_1, home_team_1, away_team_1),
       regexp_extract(tournament, '([A-Za-z]+)', 1) AS "Football Association",
       CAST({MATCH_NUMBER_SQL} AS INTEGER) AS "Match ID"
FROM match_results"""


def table_overwrite_job(spark: SparkSession, data_dir: str,
                        table: str = "match_results_since_1950") -> DataFrame:
    """Save all match results as a table, then replace its rows with those
    from 1950 on, and read it back: the second write leaves no old row."""
    results = Tables(spark, data_dir).results
    table_overwrite(results, table)
    return save_table(results.where(F.year("date") >= MIN_DECADE), table)


TABLE_OVERWRITE_SQL = "SELECT * FROM match_results WHERE year(date) >= 1950"
