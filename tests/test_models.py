"""Tests for trained models: holdout accuracy, data leakage and parity with NumPy reference implementations."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchdesk import Scorebook, read_history
from matchdesk.config import COMPONENT_SCORES, HOLDOUT_START, PROFILE_COLUMNS
from matchdesk.functions.times import timestamp_ntz_literal
from matchdesk.models.conversion import ConversionModel
from matchdesk.models.expected_revenue import top_agents_by_expected_revenue
from matchdesk.models.revenue import RevenueModel
from matchdesk.models.weights import minimise_on_simplex
from matchdesk.operators import search
from matchdesk.operators.facts import join_assignments_to_bookings
from matchdesk.operators.grid import with_every_agent
from matchdesk.operators.requests import distinct_profiles
from matchdesk.operators.tallies import compute_profile_metrics
from matchdesk.plans import learning
from matchdesk.plans.sql import load_statement
from matchdesk.plans.statistics import mix_adjusted_conversion
from tests.by_hand import deduplicate_by_request_id, profile_of
from tests.made_up import golden_tables
from tests.support import assert_same_rows, records, run_sql, write_tables


def split_train_holdout(
    data_dir: str, condition: str = "true"
) -> tuple[pd.DataFrame, pd.DataFrame]:
    labelled_pdf = run_sql(
        data_dir,
        f"""SELECT *, coalesce(booking_status = 'Confirmed', false)::INT AS won, total_revenue::DOUBLE AS amount
            FROM ({load_statement("pairs")}) WHERE {condition}""",
    ).to_pandas()
    return (
        labelled_pdf[labelled_pdf.assigned_at < HOLDOUT_START],
        labelled_pdf[labelled_pdf.assigned_at >= HOLDOUT_START],
    )


def is_held_out(assignment: dict) -> bool:
    return (
        assignment["assigned_at"] is not None
        and assignment["assigned_at"] >= HOLDOUT_START
    )


def test_conversion_model_outperforms_base_rate(spark, sample_dir):
    train, holdout = split_train_holdout(sample_dir)
    predictions = learning.conversion_model(spark, sample_dir).toArrow().to_pandas()
    is_confirmed = predictions.is_confirmed == 1
    probabilities = predictions.probability
    assert (
        len(predictions) == len(holdout)
        and probabilities.between(0, 1, inclusive="neither").all()
    )

    def log_loss(probability):
        return -np.where(
            is_confirmed, np.log(probability), np.log1p(-probability)
        ).mean()

    assert (
        probabilities.rank()[is_confirmed].mean() - (is_confirmed.sum() + 1) / 2
    ) / (~is_confirmed).sum() >= 0.72
    assert log_loss(probabilities) <= 0.88 * log_loss(train.won.mean())


def test_revenue_model_outperforms_destination_mean(spark, sample_dir):
    train, holdout = split_train_holdout(
        sample_dir, "booking_status = 'Confirmed' AND total_revenue IS NOT NULL"
    )
    destination_means = train.groupby("destination").amount.mean()
    baseline_mae = (
        (
            holdout.amount
            - holdout.destination.map(destination_means).fillna(train.amount.mean())
        )
        .abs()
        .mean()
    )
    predictions = learning.revenue_model(spark, sample_dir).toArrow().to_pandas()
    assert (
        len(predictions) == len(holdout)
        and np.isfinite(predictions.predicted_revenue).all()
    )
    assert (
        predictions.total_revenue.astype(float) - predictions.predicted_revenue
    ).abs().mean() <= 0.95 * baseline_mae


def test_affinity_model_outperforms_destination_rate_including_unseen_pairs(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    train, holdout = split_train_holdout(data_dir, "destination IS NOT NULL")
    predictions = (
        learning.destination_affinity_model(spark, data_dir).toArrow().to_pandas()
    )
    assert (
        len(predictions)
        == run_sql(data_dir, "FROM agents").num_rows * train.destination.nunique()
    )
    assert (
        predictions.training_attempts.sum()
        == train.agent_id.isin(predictions.agent_id).sum()
    )
    scored = holdout.merge(predictions, on=["agent_id", "destination"])
    model_error = (scored.won - scored.predicted_rate) ** 2
    baseline_error = (
        scored.won - scored.destination.map(train.groupby("destination").won.mean())
    ) ** 2
    assert model_error.mean() <= 0.9 * baseline_error.mean()
    assert (
        model_error[scored.training_attempts == 0].mean()
        <= 0.95 * baseline_error[scored.training_attempts == 0].mean()
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (learning.conversion_model, ["assignment_id", "booking_id", "probability"]),
        (learning.revenue_model, ["assignment_id", "booking_id", "predicted_revenue"]),
        (
            learning.destination_affinity_model,
            ["agent_id", "destination", "predicted_rate"],
        ),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, tmp_path, messy, messy_dir, job, columns
):
    holdout_ids = {
        row["assignment_id"] for row in messy["assignments"] if is_held_out(row)
    }
    overrides = dict(total_revenue=Decimal(1), package_name="Other", booked_at=None)
    if job is not learning.revenue_model:
        overrides["booking_status"] = "Confirmed"
    bookings = [
        (
            {**row, **overrides}
            if row["assignment_id"] in holdout_ids and row["total_revenue"]
            else row
        )
        for row in messy["bookings"]
    ]
    predictions = records(
        job(spark, write_tables(tmp_path, **{**messy, "bookings": bookings})).select(
            columns
        )
    )
    assert predictions and all(np.isfinite(row[columns[-1]]) for row in predictions)
    assert_same_rows(predictions, job(spark, messy_dir).select(columns))


def test_models_predict_defaults_without_training_data(spark, tmp_path, messy):
    data_dir = write_tables(
        tmp_path,
        **{**messy, "assignments": list(filter(is_held_out, messy["assignments"]))},
    )
    assert {
        row.probability for row in learning.conversion_model(spark, data_dir).collect()
    } == {0.5}
    assert {
        row.predicted_revenue
        for row in learning.revenue_model(spark, data_dir).collect()
    } == {0}


def test_top_agents_by_expected_revenue_match_brute_force(
    spark, messy_dir, messy_requests, monkeypatch
):
    monkeypatch.setattr(search, "_MAX_SPARE_SEEDS", 0)
    agents, assignments, bookings = read_history(spark, messy_dir)
    conversion_model = ConversionModel.fit(
        compute_profile_metrics(assignments, bookings), agents
    )
    revenue_model = RevenueModel.fit(
        join_assignments_to_bookings(assignments, bookings)
    )
    profiles = distinct_profiles(messy_requests)
    revenue_by_profile = {}
    for row in records(
        revenue_model.predict(
            conversion_model.predict(with_every_agent(profiles, agents, agents.count()))
        )
    ):
        revenue_by_profile.setdefault(profile_of(row), {})[row["agent_id"]] = row[
            "probability"
        ] * max(row["predicted_revenue"], 0)
    top_agents = records(
        top_agents_by_expected_revenue(
            conversion_model, revenue_model, agents, profiles, 3
        )
    )
    assert (
        len({(*profile_of(row), row["agent_id"]) for row in top_agents})
        == len(top_agents)
        == 3 * len(revenue_by_profile)
    )
    for row in top_agents:
        revenue_by_agent = revenue_by_profile[profile_of(row)]
        assert row["expected_revenue"] == pytest.approx(
            revenue_by_agent[row["agent_id"]]
        )
        assert row["expected_revenue"] == pytest.approx(
            sorted(revenue_by_agent.values())[-row["agent_rank"]]
        )


def test_expected_revenue_ranks_holdout_revenue_better_than_heuristic_score(
    spark, sample_dir
):
    history = read_history(spark, sample_dir)
    is_train = F.col("assigned_at") < timestamp_ntz_literal(HOLDOUT_START)
    agents, train_assignments, bookings = train_history = history._replace(
        assignments=history.assignments.where(is_train)
    )
    conversion_model = ConversionModel.fit(
        compute_profile_metrics(train_assignments, bookings), agents
    )
    revenue_model = RevenueModel.fit(
        join_assignments_to_bookings(train_assignments, bookings)
    )
    holdout_df = Scorebook.from_history(train_history).score_agents(
        join_assignments_to_bookings(history.assignments.where(~is_train), bookings)
    )
    revenue_expr = "double(if(booking_status = 'Confirmed', coalesce(total_revenue, 0), 0)) AS earned"
    predictions_df = revenue_model.predict(
        conversion_model.predict(
            holdout_df.selectExpr(
                *PROFILE_COLUMNS, "agent_id", "final_score", revenue_expr
            )
        )
    )
    predictions_pdf = (
        predictions_df.selectExpr("*", "probability * predicted_revenue AS expected")
        .toArrow()
        .to_pandas()
    )
    # Rank within each destination so the model cannot win just by learning which destinations are expensive.
    by_destination = predictions_pdf.dropna(subset="final_score").groupby(
        "destination"
    )[["earned", "expected", "final_score"]]
    rank_correlation = by_destination.rank(pct=True).corr()["earned"]
    assert rank_correlation["expected"] > rank_correlation["final_score"] > 0


def test_expected_revenue_ranking_returns_k_agents_per_request(spark, messy, messy_dir):
    ranking_df = learning.expected_revenue_ranking(spark, messy_dir, k=2)
    assert not set(PROFILE_COLUMNS) & set(ranking_df.columns)
    expected = [
        dict(request_id=row["request_id"], agent_rank=rank)
        for row in deduplicate_by_request_id(messy["requests"])
        for rank in (1, 2)
    ]
    assert_same_rows(ranking_df.select("request_id", "agent_rank"), expected)


def assert_optimal(
    weights: np.ndarray, quadratic: np.ndarray, linear: np.ndarray
) -> None:
    """Assert that the weights minimise a convex loss on the simplex: no vertex gives a descent direction."""
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    gradient = quadratic @ weights - linear
    assert gradient @ weights <= gradient.min() + 1e-6


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_learned_weights_are_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = run_sql(
        data_dir,
        f"FROM ({load_statement('backtest_scores')}) WHERE final_score IS NOT NULL",
    ).to_pandas()
    covariance = np.cov(
        scores[list(COMPONENT_SCORES.values())].T, 100 * scores.is_confirmed, bias=True
    )
    weight_rows = {
        row.component: row
        for row in learning.learn_score_weights(spark, data_dir).collect()
    }
    assert {row.training_rows for row in weight_rows.values()} == {len(scores)}
    assert_optimal(
        np.array([weight_rows[name].learned_weight for name in COMPONENT_SCORES]),
        covariance[:5, :5],
        covariance[:5, 5],
    )


@pytest.mark.parametrize("seed", range(20))
def test_weights_are_optimal_with_constant_and_duplicate_features(seed):
    scores = np.random.default_rng(seed).uniform(0, 100, (6, 2 + seed))
    scores[0], scores[1] = 30, scores[2]
    covariance = np.cov(scores, bias=True)
    assert_optimal(
        minimise_on_simplex(covariance[:5, :5], covariance[:5, 5]),
        covariance[:5, :5],
        covariance[:5, 5],
    )


def test_weights_are_unchanged_without_training_data(spark, empty_dir):
    rows = learning.learn_score_weights(spark, empty_dir).collect()
    assert [
        (row.current_weight, row.learned_weight, row.training_rows) for row in rows
    ] == [(weight, weight, 0) for weight in (0.25, 0.20, 0.15, 0.15, 0.25)]


def get_agents_with_history(data_dir: str) -> pd.DataFrame:
    agent_stats = run_sql(data_dir, load_statement("overall_stats")).to_pandas()
    return agent_stats[agent_stats.total_assignments > 0].dropna(
        subset=["rating", "years_of_service"]
    )


def test_cold_start_predictions_match_least_squares(spark, messy_dir):
    train = get_agents_with_history(messy_dir)
    coefficients = np.linalg.lstsq(
        np.c_[np.ones(len(train)), train.rating, train.years_of_service],
        train.conversion_rate,
    )[0]
    expected_sql = f"""SELECT agent_id, rating, years_of_service,
                          {coefficients[0]} + {coefficients[1]} * rating + {coefficients[2]} * years_of_service AS predicted_rate,
                          {len(train)} AS training_agents
                   FROM agents ANTI JOIN assignments USING (agent_id)"""
    assert_same_rows(
        learning.cold_start_model(spark, messy_dir), run_sql(messy_dir, expected_sql)
    )


@pytest.mark.parametrize(
    "ratings",
    [(4.1, 4.0, 4.3), (3.9, 3.9, 3.9), (5.0, 4.0, None)],
    ids=["line", "constant", "few"],
)
def test_cold_start_predictions_are_null_without_unique_fit(spark, tmp_path, ratings):
    tables = golden_tables()
    for agent, rating in zip(tables["agents"], ratings):
        agent["rating"] = rating
    predictions_df = learning.cold_start_model(spark, write_tables(tmp_path, **tables))
    assert [row.predicted_rate for row in predictions_df.collect()] == [None, None]


def test_clustering_converges_to_compact_segments(spark, sample_dir):
    features = get_agents_with_history(sample_dir).set_index("agent_id")[
        ["rating", "years_of_service", "conversion_rate", "avg_revenue"]
    ]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    segments = (
        learning.agent_segments(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("agent_id")
    )
    assert sorted(segments.index) == sorted(z_scores.index) and set(
        segments.segment
    ) == {1, 2, 3, 4, 5}
    segments = segments.loc[z_scores.index]
    distances = np.linalg.norm(
        z_scores.to_numpy()[:, None]
        - z_scores.groupby(segments.segment).mean().to_numpy(),
        axis=2,
    )
    assert segments.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(segments)), segments.segment - 1]
    )
    assert (distances.argmin(axis=1) == segments.segment - 1).mean() >= 0.98
    assert (segments.distance**2).sum() <= 0.6 * (z_scores**2).to_numpy().sum()


@pytest.mark.parametrize("agent_count", [0, 1, 3])
def test_one_segment_per_agent_with_fewer_agents_than_clusters(
    spark, tmp_path, agent_count
):
    tables = golden_tables()
    segments_df = learning.agent_segments(
        spark,
        write_tables(tmp_path, **{**tables, "agents": tables["agents"][:agent_count]}),
    )
    assert sorted((row.segment, row.distance) for row in segments_df.collect()) == [
        (i + 1, 0) for i in range(agent_count)
    ]


def test_mix_adjustment_matches_python_reference(spark, messy_dir):
    sql = f"FROM ({load_statement('destination_stats')}) SEMI JOIN agents USING (agent_id) WHERE destination IS NOT NULL"
    rows = records(run_sql(messy_dir, sql))

    def sum_by(key: str, value_fn) -> Counter:
        totals = Counter()
        for row in rows:
            totals[row[key]] += value_fn(row)
        return totals

    def fit_factors(key: str, fixed_key: str, fixed_factors: dict) -> dict:
        expected = sum_by(
            key, lambda row: row["attempts"] * fixed_factors[row[fixed_key]]
        )
        return {
            group: expected[group] and observed / expected[group]
            for group, observed in sum_by(key, lambda row: row["confirmed"]).items()
        }

    destination_factors = {row["destination"]: 1 for row in rows}
    for _ in range(10):
        agent_factors = fit_factors("agent_id", "destination", destination_factors)
        destination_factors = fit_factors("destination", "agent_id", agent_factors)
    mean_destination_factor = np.average(
        [destination_factors[row["destination"]] for row in rows],
        weights=[row["attempts"] for row in rows],
    )
    attempts = sum_by("agent_id", lambda row: row["attempts"])
    confirmed = sum_by("agent_id", lambda row: row["confirmed"])
    expected = [
        dict(
            agent_id=agent_id,
            attempts=attempts[agent_id],
            confirmed=confirmed[agent_id],
            adjusted_rate=float(100 * factor * mean_destination_factor),
        )
        for agent_id, factor in agent_factors.items()
    ]
    assert_same_rows(mix_adjusted_conversion(spark, messy_dir), expected)
