import numpy as np

from martshift.llm.neighbours import Graph, GraphIndex
from tests.llm import plain
from tests.llm.corpora import with_clashing_columns


def make_vectors_df(spark, rows: list):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def test_recall_with_dense_cluster_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 32)).astype(np.float32)
    points[::3] = points[0] + 0.01 * points[::3]
    points[1::15] = points[1]
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
    index = GraphIndex.build(vectors_df, shard_rows=1000)
    result = index.search(vectors_df.where("vec_id % 7 = 0"), block_rows=300).collect()
    assert plain.recall_at_10(points, np.arange(0, 3000, 7), result) >= 0.95
    assert sorted(
        vec_id for node in index.nodes.collect() for vec_id in node.vec_ids
    ) == list(range(3000))


def test_higher_alpha_prunes_fewer_edges_within_max_degree():
    collinear_points = np.arange(200.0)[:, None]
    strict_degrees, relaxed_degrees = (
        (Graph.grow(collinear_points, 16, 32, alpha).edges >= 0).sum(axis=1)
        for alpha in (1.0, 1.5)
    )
    assert (
        strict_degrees.mean() < relaxed_degrees.mean() and relaxed_degrees.max() <= 16
    )


def test_breaks_ties_by_id_and_skips_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (3, [1.0, -1.0]),
        (2, [1.0, 0.0]),
        (5, [7.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    result = (
        GraphIndex.build(vectors_df)
        .search(vectors_df.where("vec_id = 1 OR vec_id >= 5"))
        .collect()
    )
    assert sorted(map(tuple, result)) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 1.0),
        (1, 3, 4, 1.0),
    ]


def test_empty_table(spark):
    assert (
        GraphIndex.build(make_vectors_df(spark, []))
        .search(make_vectors_df(spark, [(1, [1.0])]))
        .collect()
        == []
    )
