"""Jobs that rank agents for customers and assign them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchdesk.config import (
    EXAMPLE_REQUEST,
    SCORE_COLUMNS,
    DEFAULT_WEIGHTS,
    Request,
    Weights,
)
from matchdesk.operators import (
    availability,
    backlog,
    capacity,
    recording,
    serving,
    shortlist,
)
from matchdesk.operators.folding import (
    normalize_request,
    normalize_requests,
    build_normalized_snapshot_rows,
)
from matchdesk.operators.relational import number_rows, union_all
from matchdesk.operators.requests import distinct_profiles
from matchdesk.operators.scorebook import Scorebook, read_scorebook_and_requests
from matchdesk.operators.single_request import rank_for_request, rank_from_snapshot_rows
from matchdesk.operators.stats import select_public_stats
from matchdesk.operators.upkeep import read_recorded_assignments
from matchdesk.schemas import AGENT_ABSENCES, ASSIGNMENTS
from matchdesk.sources.scratch import run_in_parallel, materialize, output_dir
from matchdesk.sources.store import StoredTable
from matchdesk.sources.tables import read_history, read_requests, read_table


def rank_agents(
    spark: SparkSession,
    data_dir: str,
    request: Request = EXAMPLE_REQUEST,
    weights: Weights = DEFAULT_WEIGHTS,
    ignore_case_and_accents: bool = False,
) -> DataFrame:
    """Rank all agents for one customer, best first, with the five sub-scores and the final score."""
    history = read_history(spark, data_dir)
    if ignore_case_and_accents:
        return rank_from_snapshot_rows(
            build_normalized_snapshot_rows(history)[0],
            history.agents,
            normalize_request(request),
            weights,
        )
    return rank_for_request(history, request, weights)


def rank_from_snapshot(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    request: Request = EXAMPLE_REQUEST,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Rank all agents for one customer from the latest snapshot in ``target``, creating one if none exists."""
    release = serving.get_or_create_release(spark, data_dir, output_dir(spark, target))
    request = normalize_request(request) if release.is_folded else request
    return rank_from_snapshot_rows(release.rows, release.agents, request, weights)


def rank_request_profiles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Write a lookup table with the full agent ranking for each distinct request profile."""
    rankings = serving.build_profile_rankings(
        *read_scorebook_and_requests(spark, data_dir), weights
    )
    return serving.rankings_table(spark, output_dir(spark, target)).replace(rankings)


def best_agents(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    k: int = 3,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Write the top ``k`` agents for each request, with their score breakdown."""
    top_agents = shortlist.best_agents(
        *read_scorebook_and_requests(spark, data_dir), k, weights
    )
    return StoredTable(spark, f"{output_dir(spark, target)}/best_agents").replace(
        top_agents
    )


def approx_best_agent(
    spark: SparkSession, data_dir: str, margin: float = 1.0
) -> DataFrame:
    """Return an agent within ``margin`` of the top score for each request. The margin allows more pruning."""
    top_agents = shortlist.best_agents(
        *read_scorebook_and_requests(spark, data_dir), 1, margin=margin
    )
    return top_agents.select("request_id", "agent_id", "final_score")


def best_agent_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best agent for each request, ignoring case and accents in dimension values and statuses."""
    history = read_history(spark, data_dir)
    stats, requests = run_in_parallel(
        spark,
        lambda: materialize(
            select_public_stats(build_normalized_snapshot_rows(history)[0])
        ),
        lambda: normalize_requests(read_requests(spark, data_dir)),
    )
    scorebook = Scorebook.from_snapshot(
        stats, history.agents, materialize(distinct_profiles(requests))
    )
    top_agents = shortlist.best_agents(scorebook, requests, 1)
    return top_agents.select("request_id", "agent_id", *SCORE_COLUMNS)


def best_available_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best agent for each request, excluding agents who are absent at the request time."""
    absences = read_table(spark, data_dir, AGENT_ABSENCES)
    return availability.find_best_available_agents(
        *read_scorebook_and_requests(spark, data_dir), absences
    )


def capacity_assignment(
    spark: SparkSession,
    data_dir: str,
    daily_capacity: int = 2,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Assign requests in arrival order to the best agent with remaining capacity that day."""
    return capacity.assign_in_arrival_order(
        *read_scorebook_and_requests(spark, data_dir), daily_capacity, weights
    )


def optimal_capacity_assignment(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.05,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Distribute the backlog nearly evenly across agents, with a total score within ``tolerance`` of the optimum."""
    return backlog.assign_backlog(
        *read_scorebook_and_requests(spark, data_dir), tolerance, weights
    )


def assign_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign each request to its best agent and append it to the assignment history exactly once.

    The first run on a target initializes the history from the input assignments. Requests that
    exceed the history table's string length limits are quarantined.
    """
    scorebook, store, (valid_requests, _) = _prepare_recording(
        spark, data_dir, output_dir(spark, target)
    )
    top_agents = shortlist.get_top_agents(scorebook, scorebook.profiles, 1)
    recording.record_assignments(
        store,
        shortlist.join_rankings_to_requests(valid_requests, top_agents, "left").select(
            *valid_requests.columns, "agent_id"
        ),
    )
    recorded = read_recorded_assignments(store).join(
        valid_requests.select("request_id"), "request_id", "left_semi"
    )
    return recorded.select("request_id", *ASSIGNMENTS.columns)


def dispatch_requests(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    daily_capacity: int = 2,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Assign each request to the best available agent with capacity that day, and record it exactly once.

    A request's ``outcome`` is ``assigned``, ``quarantined`` if it exceeds the history table's string
    length limits, or ``waiting`` if it has no timestamp or no agent can take it. All stored assignments
    count towards their day's capacity. Waiting requests are stored, and are retried if a later run
    receives them as input.
    """
    target = output_dir(spark, target)
    absences = read_table(spark, data_dir, AGENT_ABSENCES)
    scorebook, store, (valid_requests, quarantined) = _prepare_recording(
        spark, data_dir, target
    )
    version = store.next_number()
    new_requests = materialize(
        recording.filter_unassigned_requests(store, valid_requests)
    )
    has_duplicates = _has_duplicate_ids(new_requests)
    allocations = capacity.assign_in_arrival_order(
        scorebook,
        new_requests,
        daily_capacity,
        weights,
        store.read(),
        absences,
        are_distinct=not has_duplicates,
    )
    selected_agents = materialize(
        allocations.select("request_id", "agent_id").filter("agent_id IS NOT NULL")
    )
    if not has_duplicates:
        # Each row becomes one assignment, so the ids can be numbered without the requests' string columns.
        selected_agents = number_rows(selected_agents, ["request_id"], "position")
    requests_with_agents = materialize(
        new_requests.join(selected_agents, "request_id", "left")
    )
    existing = _join_recorded_assignments(valid_requests, store)
    store.expect_next(version)
    matched = requests_with_agents.filter("agent_id IS NOT NULL")
    appended = recording.record_assignments(
        store, matched, numbered_for=None if has_duplicates else version
    )
    unmatched = requests_with_agents.filter("agent_id IS NULL").select(
        *new_requests.columns
    )
    waiting = StoredTable(spark, f"{target}/waiting_requests").replace(unmatched)

    # Appended rows already include their profile. Only duplicate ids need a join to get each other's assignments.
    recorded = (
        _join_recorded_assignments(valid_requests, store)
        if has_duplicates
        else existing.unionByName(appended)
    )
    assigned = scorebook.score(
        recorded.join(scorebook.cards, "agent_id", "left"), weights
    )
    outcomes = {"assigned": assigned, "waiting": waiting, "quarantined": quarantined}
    labeled = union_all(
        df.withColumn("outcome", F.lit(outcome)) for outcome, df in outcomes.items()
    )
    return labeled.select(
        "request_id",
        "outcome",
        "assignment_id",
        "agent_id",
        "final_score",
        "assigned_at",
    )


def _has_duplicate_ids(requests: DataFrame) -> bool:
    """Return whether any request id is duplicated. Only the id column is shuffled."""
    return not requests.groupBy("request_id").count().filter("count > 1").isEmpty()


def _join_recorded_assignments(requests: DataFrame, store: StoredTable) -> DataFrame:
    """Inner join requests to their recorded assignments."""
    recorded = read_recorded_assignments(store).select(
        "request_id", "assignment_id", "agent_id", "assigned_at"
    )
    return requests.join(recorded, "request_id")


def _prepare_recording(spark: SparkSession, data_dir: str, target: str) -> list:
    """Return the scorebook, the assignment store, and the (valid, quarantined) requests."""
    history = read_history(spark, data_dir)
    requests = read_requests(spark, data_dir)
    return run_in_parallel(
        spark,
        lambda: Scorebook.from_history(history, requests),
        lambda: recording.open_assignments(history.assignments, target),
        lambda: recording.validate_requests(requests, target),
    )
