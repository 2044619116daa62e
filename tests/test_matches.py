import pytest

from bandwise.plans import matches as m
from tests.helpers import assert_matches_sql

CASES = [
    (m.unique_match_id_job, m.UNIQUE_MATCH_ID_SQL),
    (m.latest_result_per_match_job, m.LATEST_RESULT_PER_MATCH_SQL),
    (m.result_version_history_job, m.RESULT_VERSION_HISTORY_SQL),
    (m.home_advantage_by_decade_job, m.HOME_ADVANTAGE_BY_DECADE_SQL),
    (m.scoreline_frequencies_job, m.SCORELINE_FREQUENCIES_SQL),
    (m.association_goal_totals_job, m.ASSOCIATION_GOAL_TOTALS_SQL),
    (m.match_outcome_counts_job, m.MATCH_OUTCOME_COUNTS_SQL),
    (m.head_to_head_records_job, m.HEAD_TO_HEAD_RECORDS_SQL),
    (m.team_season_records_job, m.TEAM_SEASON_RECORDS_SQL),
    (m.team_rest_days_job, m.TEAM_REST_DAYS_SQL),
    (m.team_form_last_five_job, m.TEAM_FORM_LAST_FIVE_SQL),
    (m.team_scoring_streaks_job, m.TEAM_SCORING_STREAKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_ids_do_not_depend_on_partitioning(spark, data_dir):
    from bandwise.sources.tables import Tables
    results = Tables(spark, data_dir).results
    a = m.unique_match_id(results.repartition(3)).collect()
    b = m.unique_match_id(results.repartition(11, "home_team")).collect()
    ids = sorted(r["match_id"] for r in a)
    assert ids == list(range(1, len(ids) + 1))
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
