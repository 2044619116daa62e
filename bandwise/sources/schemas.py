"""Declared schemas of the four football sources.

Reading with a declared schema skips inference (a full pass over CSV, a
footer read per file for Parquet) and makes a malformed export fail loudly.
"""

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               StringType, StructField, StructType, TimestampType)

MINUTE_SEGMENTS = StructType([
    StructField("segment", StringType()),
])

TOURNAMENT_COMPETITIONS = StructType([
    StructField("tournament", StringType()),
    StructField("competition", StringType()),
])

MATCH_RESULTS = StructType([
    StructField("date", DateType()),
    StructField("home_team", StringType()),
    StructField("away_team", StringType()),
    StructField("home_score", IntegerType()),
    StructField("away_score", IntegerType()),
    StructField("tournament", StringType()),
    StructField("city", StringType()),
    StructField("country", StringType()),
    StructField("neutral", BooleanType()),
    StructField("date_1", DateType()),
    StructField("home_team_1", StringType()),
    StructField("away_team_1", StringType()),
    StructField("loaded_at", TimestampType()),
])

GOALSCORERS = StructType([
    StructField("date", DateType()),
    StructField("home_team", StringType()),
    StructField("away_team", StringType()),
    StructField("team", StringType()),
    StructField("scorer", StringType()),
    StructField("minute", IntegerType()),
    StructField("own_goal", BooleanType()),
    StructField("penalty", BooleanType()),
    StructField("goals", IntegerType()),
    StructField("expected_goals", DecimalType(4, 2)),
    StructField("loaded_at", TimestampType()),
])

SCHEMAS = {
    "minute_segments": MINUTE_SEGMENTS,
    "tournament_competitions": TOURNAMENT_COMPETITIONS,
    "match_results": MATCH_RESULTS,
    "goalscorers": GOALSCORERS,
}
