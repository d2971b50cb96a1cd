import numpy as np
import pytest

from matchdesk.llm.embeddings import PStableLSH, find_near_duplicate_vectors
from tests.llm.support import (
    collect_by_id,
    reference_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<float>"


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)


def test_degrees_and_components_match_brute_force_with_split_buckets(spark):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((150, 24))
    cluster = centroids[0] + 0.1 * rng.standard_normal((120, 24))
    borderline = np.repeat(centroids[1:20], 4, axis=0) + 0.22 * rng.standard_normal(
        (76, 24)
    )
    vectors = rng.permutation(
        np.vstack([centroids, cluster, borderline, cluster[:9], 3 * cluster[:5]])
    ).astype(np.float32)
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    actual = collect_by_id(
        find_near_duplicate_vectors(with_conflicting_columns(df), block_vectors=16),
        "vec_id",
    )
    assert {vec_id: row["n_links"] for vec_id, row in actual.items()} == dict(
        enumerate(adjacency.sum(axis=1) - 1)
    )
    expected = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    assert {vec_id: row["component_id"] for vec_id, row in actual.items()} == expected
    assert all(
        row["kept"] == (vec_id == expected[vec_id]) for vec_id, row in actual.items()
    )


@pytest.mark.parametrize("corpus_size", [100, 1_000_000])
def test_lsh_recall_at_similarity_threshold(corpus_size):
    anchors, unrelated = (
        l2_normalize(vectors)
        for vectors in np.random.default_rng(1).standard_normal((2, 2000, 64))
    )
    orthogonal = l2_normalize(
        unrelated - anchors * (anchors * unrelated).sum(axis=1, keepdims=True)
    )
    lsh = PStableLSH.tuned(corpus_size, 0.95, 0.99)
    neighbours = 0.95 * anchors + np.sqrt(1 - 0.95**2) * orthogonal
    buckets = [
        lsh.buckets(vectors, lsh.tables) for vectors in (anchors, neighbours, unrelated)
    ]
    assert (buckets[0] == buckets[1]).any(axis=0).mean() >= 0.975
    assert (buckets[0] == buckets[2]).mean() <= 5 / corpus_size


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [3e38, 3e38]),
        (21, [1e-40, 1e-40]),
        (21, [1e-40, 1e-40]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])], SCHEMA
    )
    singletons = {
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 22, 23, None)
    }
    actual = list(map(tuple, find_near_duplicate_vectors(df).collect()))
    assert len(actual) == len(singletons) + 2 and set(actual) == singletons | {
        (20, 1, 20, True),
        (21, 1, 20, False),
    }


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
