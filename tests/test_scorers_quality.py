import pytest

from bandwise.plans import quality as q
from bandwise.plans import revisions as r
from bandwise.plans import scorers as s
from tests.helpers import assert_matches_sql

CASES = [
    (s.scorer_career_summary_job, s.SCORER_CAREER_SUMMARY_SQL),
    (s.hat_tricks_job, s.HAT_TRICKS_SQL),
    (s.top_scorers_by_competition_decade_job, s.TOP_SCORERS_BY_COMPETITION_DECADE_SQL),
    (s.scorer_name_normalization_job, s.SCORER_NAME_NORMALIZATION_SQL),
    (s.expected_vs_actual_by_team_job, s.EXPECTED_VS_ACTUAL_BY_TEAM_SQL),
    (s.first_goal_minute_job, s.FIRST_GOAL_MINUTE_SQL),
    (s.match_goal_timeline_job, s.MATCH_GOAL_TIMELINE_SQL),
    (s.comeback_wins_job, s.COMEBACK_WINS_SQL),
    (s.result_by_lead_and_minute_job, s.RESULT_BY_LEAD_AND_MINUTE_SQL),
    (r.goal_match_repair_job, r.GOAL_MATCH_REPAIR_SQL),
    (r.match_completion_times_job, r.MATCH_COMPLETION_TIMES_SQL),
    (r.segment_report_revisions_job, r.SEGMENT_REPORT_REVISIONS_SQL),
    (q.goal_row_audit_job, q.GOAL_ROW_AUDIT_SQL),
    (q.result_row_audit_job, q.RESULT_ROW_AUDIT_SQL),
    (q.orphan_goal_rows_job, q.ORPHAN_GOAL_ROWS_SQL),
    (q.unmapped_tournaments_job, q.UNMAPPED_TOURNAMENTS_SQL),
    (q.score_goal_reconciliation_job, q.SCORE_GOAL_RECONCILIATION_SQL),
    (q.goal_row_dedupe_job, q.GOAL_ROW_DEDUPE_SQL),
    (q.feed_latency_by_year_job, q.FEED_LATENCY_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
