"""Roster-level models: cold-start conversion rate prediction and agent segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchdesk.operators.relational import with_summary
from matchdesk.sources.scratch import materialize, materialize_with_count

_IS_TRAINING_ROW = (
    "total_assignments > 0 AND rating IS NOT NULL AND years_of_service IS NOT NULL"
)
_SEGMENT_FEATURES = ("rating", "years_of_service", "conversion_rate", "avg_revenue")
_SEEDS = range(10)


def predict_cold_start_rates(agent_stats: DataFrame) -> DataFrame:
    """Predict conversion rates for agents with no assignments by regressing on other agents' rating and tenure.

    The prediction is null if the least-squares fit is not unique: either feature is constant or they are collinear.
    """
    agent_stats = materialize(agent_stats).selectExpr(
        "*", "years_of_service AS years", "conversion_rate AS rate"
    )
    moments = agent_stats.filter(_IS_TRAINING_ROW).selectExpr(
        "count(*) AS training_agents",
        "min(rating) < max(rating) AND min(years) < max(years) AS both_vary",
        "avg(rating) AS mean_rating",
        "avg(years) AS mean_years",
        "avg(rate) AS mean_rate",
        "var_pop(rating) AS rating_rating",
        "var_pop(years) AS years_years",
        "covar_pop(rating, years) AS rating_years",
        "covar_pop(rating, rate) AS rating_rate",
        "covar_pop(years, rate) AS years_rate",
    )
    determinant = "(rating_rating * years_years - rating_years * rating_years)"
    has_unique_fit = f"training_agents >= 3 AND both_vary AND {determinant} > 1e-12 * rating_rating * years_years"
    rating_coef = (
        f"(rating_rate * years_years - years_rate * rating_years) / {determinant}"
    )
    tenure_coef = (
        f"(years_rate * rating_rating - rating_rate * rating_years) / {determinant}"
    )
    prediction = f"mean_rate + {rating_coef} * (rating - mean_rating) + {tenure_coef} * (years - mean_years)"
    return with_summary(
        agent_stats.filter("total_assignments = 0"), moments
    ).selectExpr(
        "agent_id",
        "rating",
        "years_of_service",
        f"if({has_unique_fit}, {prediction}, NULL) AS predicted_rate",
        "training_agents",
    )


def segments(agent_stats: DataFrame, max_segments: int) -> DataFrame:
    """Cluster agents with history by k-means on standardised features, returning segment and centroid distance."""
    training_agents = materialize(
        agent_stats.filter(_IS_TRAINING_ROW).select("agent_id", *_SEGMENT_FEATURES)
    )
    feature_stats = training_agents.selectExpr(
        *(f"avg({c}) AS mean_{c}" for c in _SEGMENT_FEATURES),
        *(
            f"if(min({c}) < max({c}), stddev_pop({c}), 0) AS deviation_{c}"
            for c in _SEGMENT_FEATURES
        ),
    )
    z_scores = ", ".join(
        f"coalesce(try_divide({c} - mean_{c}, deviation_{c}), 0)"
        for c in _SEGMENT_FEATURES
    )
    points = materialize(
        with_summary(training_agents, feature_stats).selectExpr(
            "agent_id", f"array({z_scores}) AS point"
        )
    )

    cluster_count = points.select("point").distinct().limit(max_segments).count()
    if cluster_count < 2:
        return points.selectExpr("agent_id", "1 AS segment", "0D AS distance")
    features = points.withColumn("features", array_to_vector("point"))
    centroid = F.array(
        *(F.avg(F.col("point")[axis]) for axis in range(len(_SEGMENT_FEATURES)))
    ).alias("centre")
    # In rare cases an initialisation leaves a cluster empty, so retry with the next seed.
    for seed in _SEEDS:
        model = KMeans(
            k=cluster_count,
            seed=seed,
            initSteps=3,
            maxIter=100,
            tol=0.002,
            predictionCol="segment",
        ).fit(features)
        clustered = model.transform(features)
        centroids, non_empty_count = materialize_with_count(
            clustered.groupBy("segment").agg(centroid)
        )
        if non_empty_count == cluster_count:
            break
    distance = "sqrt(aggregate(zip_with(point, centre, (p, c) -> (p - c) * (p - c)), 0D, (total, x) -> total + x))"
    return clustered.join(F.broadcast(centroids), "segment").selectExpr(
        "agent_id", "segment + 1 AS segment", f"{distance} AS distance"
    )
