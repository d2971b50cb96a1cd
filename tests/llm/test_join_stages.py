import random
import uuid
from collections.abc import Callable

import pytest

from matchdesk.llm import joins
from matchdesk.llm.components import connected_components
from matchdesk.llm.jaccard import find_near_duplicate_texts
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    reference_connected_components,
)
from tests.llm.test_jaccard import assert_equals_brute_force, apply_random_edits


def run_and_count_jobs(spark, action: Callable[[], dict]) -> tuple[dict, int]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # Adaptive query execution runs each stage as a separate job.
    return result, len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def make_near_duplicate_texts() -> list[str]:
    rng, texts = random.Random(4), []
    for num_words in (30, 60, 150):
        variants = [generate_text(rng, num_words)] * 3
        for _ in range(40):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(1, 4), 3)
            )
        texts += variants
    return texts


def test_near_duplicate_stage_count_is_bounded_for_small_input(spark, with_settings):
    # Allow explicit broadcasts but prevent automatic ones, so the stage count does not depend on timing.
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    texts = make_near_duplicate_texts()
    actual, num_stages = run_and_count_jobs(
        spark,
        lambda: collect_by_id(
            find_near_duplicate_texts(make_documents_df(spark, texts))
        ),
    )
    assert_equals_brute_force(actual, dict(enumerate(texts)), 5, 80)
    assert 0 < num_stages <= 100


@pytest.mark.parametrize("small_rows", [0, 100])
def test_near_duplicates_match_brute_force_above_broadcast_limit(
    spark, monkeypatch, small_rows
):
    monkeypatch.setattr(joins, "MAX_SMALL_ROWS", small_rows)
    texts = make_near_duplicate_texts()
    actual = collect_by_id(
        find_near_duplicate_texts(make_documents_df(spark, texts), block_tokens=3000)
    )
    assert_equals_brute_force(actual, dict(enumerate(texts)), 5, 80)


def test_connected_components_with_broadcast_disabled(spark, many_partitions):
    nodes = random.Random(1).sample(range(-500, 500), 100)
    path, star = nodes[:8], nodes[8:]
    edges = [*zip(path, path[1:]), *((max(star), node) for node in star)] * 2
    expected = {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
    assert (
        dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )


def test_broadcasts_only_when_enabled_and_within_row_limit(spark, with_settings):
    assert joins.materialize_for_joins(spark.range(joins.MAX_SMALL_ROWS))[1]
    assert not joins.materialize_for_joins(spark.range(joins.MAX_SMALL_ROWS + 1))[1]
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not joins.materialize_for_joins(spark.range(1))[1]
