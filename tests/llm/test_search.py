"""Tests for top-k inner product search, checked against brute-force all-pairs scoring."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from stintlab.llm import jobs, search
from stintlab.llm.cover_tree import DualTreeSearch, build_tree
from stintlab.llm.jobs_sql import NEAREST_VECTORS_SQL
from stintlab.llm.search import top_inner_products
from stintlab.sources.workspace import create_small_df

SCHEMA = "vec_id bigint, embedding array<float>, score string, block string"


def make_clustered_points(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centers = rng.integers(-200, 200, (30, 6))
    return (
        centers[rng.integers(30, size=count)] + rng.integers(-3, 4, (count, 6))
    ).astype(float)


def test_cover_tree_satisfies_nesting_covering_and_separation():
    tree = build_tree(make_clustered_points(2000), np.arange(2000))
    assert sorted(tree.ids) == list(range(2000))
    for node in np.arange(len(tree.first))[:, None]:
        points = tree.points[tree.rows(node)]
        assert np.linalg.norm(points - points[0], axis=1).max() <= tree.radius[node]
        if len(children := tree.below(node)):
            assert np.array_equal(tree.rows(children), tree.rows(node))
            centers = tree.points[tree.first[children]]
            distances = np.linalg.norm(centers[:, None] - centers, axis=2)
            assert (
                distances[np.triu_indices(len(centers), 1)].min()
                > tree.radius[children].max()
            )


def test_pruning_skips_most_pairs_and_preserves_ties():
    points = make_clustered_points(4000)
    ids = np.arange(4000)
    points[::3] = points[0]
    points[7] = 0
    searcher = DualTreeSearch(build_tree(points[:400], ids[:400]), k=5)
    for batch_ids in (ids[::2], ids[1::2]):
        searcher.search(build_tree(points[batch_ids], batch_ids))
    scores = searcher.queries.points @ points.T
    scores[np.arange(400), searcher.queries.ids] = -np.inf
    assert np.array_equal(searcher.ids, np.argsort(-scores, kind="stable")[:, :5])
    assert searcher.pairs_scored < 0.3 * scores.size


def test_nearest_vectors_matches_reference_sql(spark, data_root, tmp_path):
    embeddings = pq.read_table(data_root / "sf0.001" / "embeddings.parquet")
    base_vector = embeddings["embedding"][0].as_py()
    edge_cases = [
        None,
        [None] * 64,
        [np.nan, *base_vector[1:]],
        [np.inf] * 64,
        [0.0] * 64,
        *[base_vector] * 30,
    ]
    rows = [
        {"vec_id": 1000 + 20 * n, "embedding": vector}
        for n, vector in enumerate(edge_cases)
    ]
    table = pa.concat_tables(
        [embeddings, pa.Table.from_pylist(rows, embeddings.schema)]
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = (
        duckdb.from_arrow(table).query("embeddings", NEAREST_VECTORS_SQL).fetchall()
    )
    result_df = jobs.nearest_vectors(spark, str(tmp_path))
    assert sorted(result_df.collect()) == sorted(expected)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


def test_handles_many_blocks_with_short_vectors_and_duplicate_ids(spark):
    points = make_clustered_points(90)
    rows = list(enumerate(points.tolist()))
    rows += [rows[3], (None, [9.0]), (90, []), (91, [2])]
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    vectors_df = create_small_df(spark, records, SCHEMA)
    actual = top_inner_products(
        vectors_df, vectors_df, 100, block_rows=25, trees_per_task=2
    ).collect()

    points = np.vstack([points, np.zeros(6), [2, 0, 0, 0, 0, 0]])
    expected = []
    for query_id, scores in enumerate(points @ points.T):
        neighbors = [
            neighbor
            for neighbor in np.argsort(-scores, kind="stable")
            if neighbor != query_id
        ]
        expected += [
            (query_id, rank, neighbor, scores[neighbor])
            for rank, neighbor in enumerate(neighbors, 1)
        ]
    assert sorted(actual) == expected


def brute_force_neighbors(points: list[list[int]], k: int) -> list[tuple]:
    results = []
    for query_id, query in enumerate(points):
        scores = [sum(a * b for a, b in zip(query, candidate)) for candidate in points]
        neighbors = sorted(
            set(range(len(points))) - {query_id}, key=lambda i: (-scores[i], i)
        )
        results += [
            (query_id, rank, neighbor, scores[neighbor])
            for rank, neighbor in enumerate(neighbors[:k], 1)
        ]
    return results


def integer_vectors(spark, points: list[list[int]]):
    records = [
        {"vec_id": vec_id, "embedding": point} for vec_id, point in enumerate(points)
    ]
    return create_small_df(spark, records, "vec_id bigint, embedding array<bigint>")


def test_integer_scores_are_exact_beyond_double_precision_and_raise_on_overflow(spark):
    points = [[sign * 2**31, n % 7, n % 3] for sign in (1, -1) for n in range(20)]
    vectors_df = integer_vectors(spark, points)
    assert sorted(
        top_inner_products(vectors_df, vectors_df, 25).collect()
    ) == brute_force_neighbors(points, 25)
    overflow_df = integer_vectors(spark, [[2**32], [2**32]])
    with pytest.raises(PythonException, match="OverflowError"):
        top_inner_products(overflow_df, overflow_df, 1).collect()


def test_prunes_most_block_pairs_before_shuffle_for_clustered_vectors(
    spark, monkeypatch
):
    pair_fractions, original_meet = [], search._meet

    def spy_meet(pairs_df, queries_df, trees_df, *args):
        pair_fractions.append(pairs_df.count() / queries_df.count() / trees_df.count())
        return original_meet(pairs_df, queries_df, trees_df, *args)

    monkeypatch.setattr(search, "_meet", spy_meet)
    points = make_clustered_points(900).astype(int).tolist()
    vectors_df = integer_vectors(spark, points)
    actual = top_inner_products(vectors_df, vectors_df, 3, block_rows=20).collect()
    assert (
        sorted(actual) == brute_force_neighbors(points, 3)
        and sum(pair_fractions) < 0.15
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    single_row_df = create_small_df(spark, [{"vec_id": 1, "embedding": [1.0]}], SCHEMA)
    assert top_inner_products(single_row_df, single_row_df.limit(0), 3).collect() == []
    assert top_inner_products(single_row_df.limit(0), single_row_df, 3).collect() == []
