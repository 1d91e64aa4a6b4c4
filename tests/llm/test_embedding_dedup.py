import numpy as np
import pytest

from matricula.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    measure_recall,
    find_near_duplicate_vectors,
)
from matricula.llm.itq import Quantiser, learn_rotation, l2_normalize
from tests.llm.texts import find_connected_components
from tests.support import to_multiset, make_df

SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(points, cosine, rng):
    noise = rng.normal(size=points.shape)
    orthogonal = l2_normalize(
        noise - (noise * points).sum(axis=1, keepdims=True) * points
    )
    return cosine * points + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(points):
    return (l2_normalize(points) @ l2_normalize(points).T >= 0.9) & ~np.eye(
        len(points), dtype=bool
    )


def find_near_duplicates(spark, points, **settings):
    vectors = make_df(spark, SCHEMA, enumerate(points.tolist()))
    return sorted(
        find_near_duplicate_vectors(vectors, EmbeddingDedupConfig(**settings)).collect()
    )


def test_learned_rotation_improves_quantisation_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.geomspace(4, 0.2, 16)
    rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16))).Q
    assert rotation @ rotation.T == pytest.approx(np.eye(16), abs=1e-9)
    assert np.abs(points @ rotation).mean() > np.abs(points @ random_rotation).mean()

    shifted = l2_normalize(points + 2)
    bits = np.unpackbits(
        Quantiser.fit(shifted, rng).codes(shifted).view(np.uint8), axis=1
    )
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.1


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    seeds = l2_normalize(rng.normal(size=(1500, 48)) + 0.4)
    near = make_vectors_at_cosine(seeds[:1000], 0.9001, rng)
    far = make_vectors_at_cosine(seeds[1000:], 0.8999, rng)
    points = np.vstack([seeds, near, far])
    actual = np.array(
        [row.n_links for row in find_near_duplicates(spark, points, sample_size=500)]
    )
    expected = brute_force_adjacency(points).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum()


def make_dense_cluster(size, rng):
    return make_vectors_at_cosine(
        np.tile(l2_normalize(rng.normal(size=(1, 32))), (size, 1)), 0.995, rng
    )


def test_recall_stays_high_when_every_hyperplane_splits_one_cluster(spark):
    actual = find_near_duplicates(
        spark, make_dense_cluster(150, np.random.default_rng(2))
    )
    assert {row.component_id for row in actual} == {0}
    assert 0.99 * 150 * 149 <= sum(row.n_links for row in actual) <= 150 * 149


@pytest.mark.parametrize("crowd_points", [20, 1000], ids=["as a clique", "in tiles"])
def test_dense_cluster_with_duplicates_has_exact_edge_counts(spark, crowd_points):
    rng = np.random.default_rng(2)
    cluster = make_dense_cluster(150, rng)
    points = np.vstack(
        [rng.normal(size=(300, 32)), cluster, cluster[:5], cluster[[0] * 40]]
    )
    adjacency = brute_force_adjacency(points)
    roots = find_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    expected = [(n, adjacency[n].sum(), root, n == root) for n, root in roots.items()]
    assert to_multiset(
        find_near_duplicates(spark, points, block_points=40, crowd_points=crowd_points)
    ) == to_multiset(expected)


def test_clique_matches_border_points_without_false_positives(spark):
    rng = np.random.default_rng(3)
    centre = np.tile(l2_normalize(rng.normal(size=(1, 8))), (300, 1))
    cluster = make_vectors_at_cosine(
        centre, 1 - np.geomspace(1e-4, 0.15, 300)[:, None], rng
    )
    points = np.vstack([cluster, rng.normal(size=(300, 8))])
    actual = np.array(
        [row.n_links for row in find_near_duplicates(spark, points, crowd_points=20)]
    )
    expected = brute_force_adjacency(points).sum(axis=1)
    assert (actual <= expected).all()
    assert actual[200:].sum() >= 0.99 * expected[200:].sum()


def test_recall_is_measured_against_all_rows(spark):
    rng = np.random.default_rng(4)
    points = np.vstack([make_dense_cluster(21, rng), rng.normal(size=(40, 32))])
    invalid_rows = [(70, None), (71, [0.0] * 32), (72, [*points[0].tolist(), 0.0])]
    vectors = make_df(spark, SCHEMA, [*enumerate(points.tolist()), *invalid_rows])
    edge_counts = vectors.selectExpr("vec_id", "if(vec_id < 21, 15L, 0L) AS n_links")
    assert (
        measure_recall(vectors, edge_counts)
        == measure_recall(vectors, edge_counts, probes=16)
        == 15 / 20
    )
    assert measure_recall(vectors.filter("vec_id >= 21"), edge_counts) == 1
    assert measure_recall(vectors.limit(0), edge_counts) == 1


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0],
    ]
    invalid_rows = [
        (n, vector) for n, vector in enumerate([*invalid_vectors, [1.0, 1.0, 0.0]])
    ]
    duplicate_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1.1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
    ]
    all_rows = [
        (*row, "x") for row in [*invalid_rows, *duplicate_rows, (None, [1.0, 1.0])]
    ]
    actual = find_near_duplicate_vectors(
        make_df(spark, f"{SCHEMA}, digest string", all_rows)
    )
    expected = [(n, 0, n, True) for n, _ in invalid_rows] + [
        (n, 3, 20, n == 20) for n, _ in duplicate_rows
    ]
    assert to_multiset(actual) == to_multiset([*expected, (None, 0, None, True)])


@pytest.mark.parametrize("rows", [[], [(5, [1.0, 2.0])]])
def test_handles_empty_and_single_row_input(spark, rows):
    actual = find_near_duplicate_vectors(make_df(spark, SCHEMA, rows))
    assert to_multiset(actual) == to_multiset((n, 0, n, True) for n, _ in rows)
