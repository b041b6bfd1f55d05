"""Exact top-k maximum inner product search, with cover trees on both the queries and the data.

Each side is partitioned into cells by assigning every vector to its nearest centre. Cells are
hash-partitioned by id into blocks, so even a heavily duplicated vector causes no skew, and each
block is indexed once. A query block first probes one block of the cell with the highest score
bound. Its lowest k-th score there prunes whole cells, whose blocks it is never joined with.
Each task then searches one query tree against a few data trees, and Spark merges the candidates.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from stintlab.llm.batches import pack_arrays, unpack
from stintlab.llm.cover_tree import (
    CoverTree,
    DualTreeSearch,
    build_tree,
    inner_product_upper_bounds,
)
from stintlab.llm.tables import store

# These limits cap the data that is collected and broadcast. The sample only affects partitioning.
MAX_CELLS, SAMPLE_PER_CELL = 1024, 16


class CellIndex(NamedTuple):
    """The centre, covering radius and block count of each cell."""

    centres: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray

    def bounds(self, queries: CoverTree) -> np.ndarray:
        """Return an upper bound on any query's score in each cell, or NaN for empty cells."""
        upper_bounds = inner_product_upper_bounds(
            queries.points[:1], queries.radius[:1], self.centres, self.radii
        )
        return np.where(self.blocks > 0, upper_bounds[0], np.nan)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    block_rows: int = 4096,
    trees_per_task: int = 4,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and a numeric array `embedding`. A query never matches its own id,
    ties are broken by the smaller id, and a query with fewer than `k` candidates returns them all.
    If both inputs hold integers, scores are exact bigints and overflow raises an error. Otherwise
    scores are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the vector
    that sorts first. Other columns are ignored, and empty input returns no rows.
    """
    if min(k, block_rows, trees_per_task) < 1:
        raise ValueError("k, block_rows and trees_per_task must be positive")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, data)
    )
    kind = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, data = _filter_valid_vectors(queries, kind), _filter_valid_vectors(
        data, kind
    )
    (query_count, query_width), (data_count, data_width) = _get_shape(
        queries
    ), _get_shape(data)
    width = max(query_width, data_width)
    data_centres = _select_centres(data, math.ceil(data_count / block_rows), width)
    query_centres = _select_centres(queries, math.ceil(query_count / block_rows), width)
    data_trees, cells = _build_index(data, data_centres, block_rows)
    query_trees, _ = _build_index(queries, query_centres, block_rows, cells)

    def run_search(query_group: pa.Table, data_group: pa.Table) -> DualTreeSearch:
        top_k = DualTreeSearch(_load(query_group["tree"][0], width), k)
        for packed_tree in data_group["tree"]:
            top_k.search(_load(packed_tree, width))
        return top_k

    def find_candidate_cells(query_group: pa.Table, data_group: pa.Table) -> pa.Table:
        top_k = run_search(query_group, data_group)
        cell_ids = np.flatnonzero(cells.bounds(top_k.queries) >= top_k.kth().min())
        return pa.table(
            {
                "asker": pa.repeat(query_group["asker"][0], len(cell_ids)),
                "cell": cell_ids,
            }
        )

    def find_candidates(query_group: pa.Table, data_group: pa.Table) -> pa.Table:
        top_k = run_search(query_group, data_group)
        has_score = top_k.scores != top_k.nothing
        ids = np.repeat(top_k.queries.ids, has_score.sum(axis=1))
        return pa.table(
            {
                "query_id": ids,
                "vec_id": top_k.ids[has_score],
                "score": top_k.scores[has_score],
            }
        )

    query_blocks = query_trees.selectExpr("block AS asker", "best_cell AS cell", "tree")
    data_blocks = data_trees.selectExpr(
        "block", "cell", "part", f"part div {trees_per_task} AS lane"
    )
    probe_pairs = query_blocks.drop("tree").join(
        data_blocks.filter("part = 0"), "cell", "left"
    )
    candidate_cells = _meet(
        probe_pairs,
        query_blocks,
        data_trees,
        find_candidate_cells,
        "asker bigint, cell bigint",
    )
    schema = f"query_id bigint, vec_id bigint, score {kind}"
    candidates = _meet(
        store(candidate_cells).join(data_blocks, "cell"),
        query_blocks,
        data_trees,
        find_candidates,
        schema,
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _meet(
    pairs: DataFrame, askers: DataFrame, trees: DataFrame, search: Callable, schema: str
) -> DataFrame:
    """Cogroup the query and data trees in `pairs` and apply `search` to each group.

    A group holds one query block (`asker`) and one batch of data blocks (`lane`) from a cell.
    """
    group_keys = ["asker", "cell", "lane"]
    query_df = pairs.select(*group_keys).distinct().join(askers.drop("cell"), "asker")
    data_df = pairs.join(trees.select("block", "tree"), "block")
    left, right = (
        df.select(*group_keys, "tree").toDF(*group_keys, "tree")
        for df in (query_df, data_df)
    )
    return (
        left.groupBy(*group_keys)
        .cogroup(right.groupBy(*group_keys))
        .applyInArrow(search, schema)
    )


def _filter_valid_vectors(vectors: DataFrame, kind: str) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(embedding AS array<{kind}>) AS embedding"
    )
    # Spark orders NaN above infinity, so this comparison excludes both.
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return typed.filter(col("vec_id").isNotNull() & is_finite)


def _get_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum vector dimension, both at least 1."""
    count, width = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    return count or 1, width or 1


def _select_centres(vectors: DataFrame, num_centres: int, width: int) -> np.ndarray:
    """Select centres from a sample by farthest-first traversal, forming one cover tree level."""
    num_centres = min(num_centres, MAX_CELLS)
    sample = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(num_centres * SAMPLE_PER_CELL)
        .toArrow()
    )
    if not sample.num_rows:
        return np.zeros((1, width))
    points = _to_matrix(sample["embedding"].combine_chunks(), width).astype(float)
    centres = []
    distances = np.full(len(points), np.inf)
    while len(centres) < num_centres and distances.max() > 0:
        centres.append(points[distances.argmax()])
        distances = np.minimum(distances, np.linalg.norm(points - centres[-1], axis=1))
    return np.array(centres)


def _build_index(
    vectors: DataFrame,
    centres: np.ndarray,
    block_rows: int,
    target_cells: CellIndex | None = None,
) -> tuple[DataFrame, CellIndex]:
    """Build a cover tree per block and return the trees along with the cell index.

    Each row holds one `block`, which is a `part` of a `cell`, and its serialized `tree`.
    `best_cell` is the cell in `target_cells` with the highest score bound for the block's vectors.
    """
    width = centres.shape[1]

    @arrow_udf("cell bigint, distance double")
    def find_nearest_cell(embeddings: pa.Array) -> pa.Array:
        points = _to_matrix(embeddings, width).astype(float)
        cell = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        distance = np.linalg.norm(points - centres[cell], axis=1)
        return pa.record_batch({"cell": cell, "distance": distance}).to_struct_array()

    def index_block(rows: pa.Table) -> pa.Table:
        points = _to_matrix(rows["embedding"].combine_chunks(), width)
        tree = build_tree(points, rows["vec_id"].to_numpy())
        best_cell = (
            np.nan_to_num(target_cells.bounds(tree), nan=-np.inf).argmax()
            if target_cells
            else 0
        )
        metadata = {
            "cell": rows["cell"][:1],
            "part": rows["part"][:1],
            "best_cell": [int(best_cell)],
        }
        return pa.table(metadata | {"tree": [pack_arrays(*map(np.ravel, tree))]})

    deduped = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    assigned = store(
        deduped.withColumn("place", find_nearest_cell("embedding")).select(
            *deduped.columns, "place.*"
        )
    )
    cells = CellIndex(centres, np.zeros(len(centres)), np.zeros(len(centres), np.int64))
    for cell, radius, row_count in (
        assigned.groupBy("cell").agg(F.max("distance"), F.count("*")).collect()
    ):
        cells.radii[cell], cells.blocks[cell] = radius, math.ceil(
            row_count / block_rows
        )

    part = pmod(xxhash64("vec_id"), lit(cells.blocks)[col("cell")])
    by_block = assigned.withColumn("part", part).groupBy("cell", "part")
    trees = by_block.applyInArrow(
        index_block, "cell bigint, part bigint, best_cell bigint, tree binary"
    )
    trees_with_ids = trees.withColumn("block", col("part") * MAX_CELLS + col("cell"))
    return store(trees_with_ids, large_rows=True), cells


def _to_matrix(embeddings: pa.ListArray, width: int) -> np.ndarray:
    values = embeddings.flatten().to_numpy()
    points = np.zeros((len(embeddings), width), values.dtype)
    points[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = values
    return points


def _load(packed: pa.BinaryScalar, width: int) -> CoverTree:
    points, *rest = unpack(packed)
    return CoverTree(points.reshape(-1, width), *rest)
