"""Every job with a fixed result returns what its SQL statement says."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchdesk.plans import (
    diagnostics,
    loading,
    maintenance,
    rankings,
    reports,
    scores,
    statistics,
    streams,
)
from matchdesk.plans.sql import load_statement
from tests.support import assert_same_rows, run_sql

JOBS = [
    (loading.scripts_to_ranking, "ranking_from_scripts"),
    (loading.load_agents, "loaded_agents"),
    (loading.load_assignments, "loaded_assignments"),
    (loading.load_bookings, "loaded_bookings"),
    (loading.load_tuple_rows, "tuple_fields"),
    (loading.script_rejects, "script_rejects"),
    (loading.constraint_violations, "constraint_violations"),
    (loading.replace_base_tables, "base_table_counts"),
    (loading.validate_requests, "request_checks"),
    (loading.link_audit, "link_audit"),
    (loading.value_spelling_audit, "value_spelling_audit"),
    (statistics.overall_stats, "overall_stats"),
    (statistics.destination_stats, "destination_stats"),
    (statistics.communication_stats, "communication_stats"),
    (statistics.lead_source_stats, "lead_source_stats"),
    (statistics.launch_location_stats, "launch_location_stats"),
    (statistics.register_stats_views, "stats_view_summaries"),
    (statistics.stats_snapshot, "stats_snapshot"),
    (statistics.folded_stats_snapshot, "folded_stats_snapshot"),
    (statistics.agent_history, "agent_history"),
    (statistics.booked_assignments, "booked_assignments"),
    (statistics.point_in_time_stats, "point_in_time_stats"),
    (statistics.recency_weighted_stats, "recency_weighted_stats"),
    (statistics.smoothed_conversion_rates, "smoothed_conversion_rates"),
    (scores.dimension_scores, "dimension_scores"),
    (scores.baseline_scores, "baseline_scores"),
    (scores.dimension_maxima, "dimension_maxima"),
    (scores.maxima_holders, "maxima_holders"),
    (scores.baseline_maxima, "baseline_maxima"),
    (scores.top_agents_per_value, "top_agents_per_value"),
    (rankings.rank_agents, "rank_agents"),
    (rankings.rank_from_snapshot, "rank_agents"),
    (rankings.rank_request_profiles, "rank_request_profiles"),
    (rankings.best_agents, "best_agents"),
    (rankings.best_agent_folded, "best_agent_folded"),
    (rankings.best_available_agent, "best_available_agent"),
    (rankings.assign_requests, "new_assignments"),
    (maintenance.nightly_refresh, "refreshed_shortlists"),
    (maintenance.merge_agent_changes, "merged_agents"),
    (maintenance.merge_assignment_changes, "merged_assignments"),
    (maintenance.merge_booking_changes, "merged_bookings"),
    (maintenance.refresh_stats, "refreshed_stats"),
    (maintenance.rerank_after_changes, "winner_changes"),
    (maintenance.refresh_agent_ratings, "refreshed_ratings"),
    (streams.stream_best_agents, "best_agents"),
    (streams.stream_dimension_stats, "dimension_stats"),
    (streams.stream_booking_changes, "overall_stats_after_booking_changes"),
    (streams.stream_request_demand, "hourly_demand"),
    (streams.stream_assignment_outcomes, "assignment_outcomes"),
    (streams.stream_customer_sessions, "customer_sessions"),
    (diagnostics.cold_start_scores, "cold_start_scores"),
    (diagnostics.unseen_value_scores, "unseen_value_scores"),
    (diagnostics.explain_best_agent, "winning_margins"),
    (diagnostics.weight_set_winners, "weight_set_winners"),
    (diagnostics.agent_request_load, "agent_request_load"),
    (diagnostics.backtest_scores, "backtest_scores"),
    (diagnostics.backtest_auc, "backtest_auc"),
    (diagnostics.backtest_calibration, "backtest_calibration"),
    (diagnostics.routing_regret, "routing_regret"),
    (reports.monthly_agent_trend, "monthly_agent_trend"),
    (reports.team_rollup, "team_rollup"),
    (reports.conversion_cube, "conversion_cube"),
    (reports.package_upsell_stats, "package_upsell_stats"),
]

DATASET_FIXTURES = ["sample_dir", "messy_dir", "empty_dir"]


@pytest.fixture(scope="module")
def sessions(spark):
    """One session per set of tables, so that their views do not clash."""
    return {tables: spark.newSession() for tables in DATASET_FIXTURES}


@pytest.fixture(scope="module", params=JOBS, ids=[job.__name__ for job, _ in JOBS])
def comparisons(request, sessions):
    """A job's rows and its statement's rows on each set of tables. Small jobs mostly wait, so they run side by side."""
    job, sql = request.param

    def compare(session, data_dir):
        return job(session, data_dir).toArrow(), run_sql(data_dir, load_statement(sql))

    with ThreadPoolExecutor() as pool:
        return {
            tables: pool.submit(
                compare, sessions[tables], request.getfixturevalue(tables)
            )
            for tables in sessions
        }


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_job_matches_its_statement(comparisons, tables):
    actual, expected = comparisons[tables].result()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
