import pytest

from bandwise.plans import segments
from bandwise.plans import steps as s
from tests.helpers import assert_matches_sql

CASES = [
    (s.drop_columns_job, s.DROP_COLUMNS_SQL),
    (s.derive_columns_job, s.DERIVE_COLUMNS_SQL),
    (s.fill_nulls_job, s.FILL_NULLS_SQL),
    (s.filter_min_job, s.FILTER_MIN_SQL),
    (s.recode_values_job, s.RECODE_VALUES_SQL),
    (s.select_columns_job, s.SELECT_COLUMNS_SQL),
    (s.split_bounds_job, s.SPLIT_BOUNDS_SQL),
    (s.extract_token_job, s.EXTRACT_TOKEN_SQL),
    (s.truncated_ratio_job, s.TRUNCATED_RATIO_SQL),
    (s.decade_bucket_job, s.DECADE_BUCKET_SQL),
    (s.competition_lookup_job, s.COMPETITION_LOOKUP_SQL),
    (s.group_row_number_job, s.GROUP_ROW_NUMBER_SQL),
    (s.match_enrichment_job, s.MATCH_ENRICHMENT_SQL),
    (s.table_overwrite_job, s.TABLE_OVERWRITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_command_line_saves_a_report(spark, data_dir):
    from bandwise.__main__ import available_reports, main
    assert "goal_segment_report" in available_reports()
    main(["goal_segment_report", data_dir, "--table", "cli_goal_segment_report"])
    saved = spark.table("cli_goal_segment_report")
    main(["goals_by_segment", data_dir, "--explain"])
    assert_matches_sql(saved, data_dir, segments.GOAL_SEGMENT_REPORT_SQL)


def test_saving_a_table_again_in_a_new_catalog_entry_replaces_it(spark, data_dir):
    from bandwise.sources.sinks import save_table
    df = spark.range(3)
    save_table(df, "resaved_table")
    spark.sql("DROP TABLE resaved_table")
    assert save_table(spark.range(7), "resaved_table").count() == 7
