import pytest

from bandwise.plans import segments as s
from tests.helpers import assert_matches_sql

CASES = [
    (s.segment_dimension_job, s.SEGMENT_DIMENSION_SQL),
    (s.goal_segment_assignment_job, s.GOAL_SEGMENT_ASSIGNMENT_SQL),
    (s.goals_by_segment_job, s.GOALS_BY_SEGMENT_SQL),
    (s.goal_match_join_job, s.GOAL_MATCH_JOIN_SQL),
    (s.match_counts_job, s.MATCH_COUNTS_SQL),
    (s.segment_goal_sums_job, s.SEGMENT_GOAL_SUMS_SQL),
    (s.goal_segment_report_job, s.GOAL_SEGMENT_REPORT_SQL),
    (s.segment_goal_share_job, s.SEGMENT_GOAL_SHARE_SQL),
    (s.segment_report_rollup_job, s.SEGMENT_REPORT_ROLLUP_SQL),
    (s.penalty_own_goal_share_by_segment_job, s.PENALTY_OWN_GOAL_SHARE_SQL),
    (s.team_goals_by_segment_job, s.TEAM_GOALS_BY_SEGMENT_SQL),
    (s.goals_per_match_exact_job, s.GOALS_PER_MATCH_EXACT_SQL),
    (s.late_goal_share_by_decade_job, s.LATE_GOAL_SHARE_BY_DECADE_SQL),
    (s.goal_minute_histogram_job, s.GOAL_MINUTE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_partitioned_export_round_trip(spark, data_dir, tmp_path):
    from bandwise.plans import exports
    from bandwise.sources.tables import Tables
    goals = Tables(spark, data_dir).goals
    path = str(tmp_path / "goals_by_decade")
    exports.export_goals_by_decade(goals.limit(50), path)
    result = exports.export_goals_by_decade(goals, path)
    assert_matches_sql(result, data_dir, exports.GOALS_PARTITIONED_EXPORT_SQL)
    decades = {p.name for p in (tmp_path / "goals_by_decade").iterdir() if p.name.startswith("decade=")}
    assert decades == {f"decade={r['decade']}" for r in result.select("decade").distinct().collect()}
