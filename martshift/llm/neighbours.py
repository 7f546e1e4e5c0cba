"""Approximate nearest neighbours on sharded, robustly pruned graphs (Vamana; Subramanya et al., 2019).

Vectors are hash-partitioned into shards of bounded size, so clusters of similar vectors cannot cause skew. Each shard
is a directed graph. A new node's candidate neighbours are found by greedy search, then pruned so that they point in
different directions. Blocks of queries run a beam search on every shard, and the per-shard top results are merged.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    create_map,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from martshift.llm.frames import stored
from martshift.llm.texts import run_starts
from martshift.operators.joins import aggregate_by_key

# Searches are vectorised in batches of this size.
_BATCH_SIZE = 256
_NUM_ENTRY_POINTS = 16
_MAX_TASKS = 50_000
_NODE_SCHEMA = "dims int, shard long, node long, vec_ids array<long>, vector array<double>, edges array<int>, entry boolean"


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index, stored as a DataFrame of nodes.

    ``nodes`` has the columns ``dims``, ``shard``, ``node``, ``vec_ids``, ``vector``, ``edges`` and ``entry``.

    Input rows have ``vec_id`` and ``embedding``. Rows are dropped if the id is null or the vector is null, empty, zero
    or has a null or non-finite component. Rows are deduplicated, and identical vectors within a shard share a node.
    Only vectors of the same dimension are compared.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_degree: int = 32,
        beam: int = 64,
        alpha: float = 1.2,
        shard_rows: int = 4096,
    ) -> "GraphIndex":
        """Build an index with at most ``max_degree`` edges per node.

        An edge is pruned if an already selected neighbour is at least ``alpha`` times closer to its target.
        """

        def build_shard(shard: pa.Table) -> pa.Table:
            return _build_shard(max_degree, beam, alpha, shard)

        valid_df = _filter_valid_vectors(vectors)
        shard_counts = _aggregate_by_dims(valid_df, ceil(F.count("*") / shard_rows))
        shard_groups = _spread(
            _dealt(valid_df, "shard", shard_counts),
            sum(shard_counts.values()),
            "dims",
            "shard",
        )
        return cls(
            stored(shard_groups.applyInArrow(build_shard, _NODE_SCHEMA), "graph")
        )

    def search(
        self, queries: DataFrame, k: int = 10, beam: int = 96, block_rows: int = 8192
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The query's own id is excluded. The score is the Euclidean distance in double precision, with ties broken by
        ascending id. If an id has several vectors, the nearest is used.
        """
        queries = _filter_valid_vectors(queries)
        block_counts = _aggregate_by_dims(queries, ceil(F.count("*") / block_rows))
        shard_counts = _aggregate_by_dims(self.nodes, F.max("shard") + 1)
        num_groups = sum(
            count * shard_counts.get(dims, 0) for dims, count in block_counts.items()
        )
        query_groups = _spread(
            _replicate_per_group(
                _dealt(queries, "block", block_counts), "shard", shard_counts
            ),
            num_groups,
            "dims",
            "shard",
            "block",
        )
        nodes = _replicate_per_group(
            self.nodes, "block", block_counts
        ).withColumnsRenamed({"dims": "d", "shard": "s", "block": "b"})
        matches = query_groups.cogroup(
            _spread(nodes, num_groups, "d", "s", "b")
        ).applyInArrow(
            partial(_search_shard, k + 1, max(beam, k + 1)),
            "query_id long, vec_ids array<long>, score double",
        )
        matches = matches.withColumn(
            "vec_id", explode(F.slice("vec_ids", 1, k + 1))
        ).where("vec_id != query_id")
        nearest = aggregate_by_key(
            matches, ["query_id", "vec_id"], {"score": F.min("score")}
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return nearest.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= k
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = forall("vector", lambda x: F.abs(x) < float("inf")) & exists(
        "vector", lambda x: x != 0
    )
    return (
        df.where(is_valid & col("vec_id").isNotNull())
        .distinct()
        .withColumn("dims", size("vector"))
    )


def _aggregate_by_dims(df: DataFrame, agg_expr: Column) -> dict[int, int]:
    return dict(df.groupBy("dims").agg(agg_expr).collect())


def _lookup_count_by_dims(counts: dict[int, int]) -> Column:
    return create_map(
        *[lit(value) for pair in ({0: 1} | counts).items() for value in pair]
    )[col("dims")]


def _dealt(df: DataFrame, group_col: str, counts: dict[int, int]) -> DataFrame:
    """Assign each row to one of the groups for its dimension by hashing its id and vector."""
    return df.withColumn(
        group_col, pmod(xxhash64("vec_id", "vector"), _lookup_count_by_dims(counts))
    )


def _replicate_per_group(
    df: DataFrame, group_col: str, counts: dict[int, int]
) -> DataFrame:
    """Replicate each row to every group for its dimension."""
    return df.withColumn(
        group_col,
        explode(sequence(lit(0).cast("long"), _lookup_count_by_dims(counts) - 1)),
    )


def _spread(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Repartition and group by ``keys``.

    Groups are compute-heavy for their size, so an explicit partition count stops Spark coalescing many into one task.
    """
    return df.repartition(min(2 * num_groups + 1, _MAX_TASKS), *keys).groupBy(*keys)


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _build_shard(max_degree: int, beam: int, alpha: float, shard: pa.Table) -> pa.Table:
    points, node_ids = np.unique(_to_vector_matrix(shard), axis=0, return_inverse=True)
    vec_ids = shard["vec_id"].to_numpy()
    order = np.lexsort((vec_ids, node_ids))
    graph = Graph.grow(points, max_degree, beam, alpha)
    return pa.table(
        {name: shard[name][: len(points)] for name in ("dims", "shard")}
        | {
            "node": np.arange(len(points)),
            "vec_ids": np.split(
                vec_ids[order], np.flatnonzero(run_starts(node_ids[order]))[1:]
            ),
            "vector": list(points),
            "edges": [neighbours[neighbours >= 0] for neighbours in graph.edges],
            "entry": np.isin(np.arange(len(points)), graph.entries),
        }
    )


def _search_shard(k: int, beam: int, queries: pa.Table, nodes: pa.Table) -> pa.Table:
    """Return each query's approximate ``k`` nearest nodes in one shard, including ties at rank ``k``."""
    if not (len(queries) and len(nodes)):
        return pa.table({})
    nodes = nodes.sort_by("node")
    adjacency_lists = nodes["edges"].combine_chunks()
    edges = _pad_lists(
        adjacency_lists.flatten().to_numpy(), adjacency_lists.value_lengths().to_numpy()
    )
    graph = Graph(_to_vector_matrix(nodes), edges, np.flatnonzero(nodes["entry"]))
    query_vectors = _to_vector_matrix(queries)
    results = []
    for start in range(0, len(query_vectors), _BATCH_SIZE):
        candidates, sq_dists, _ = graph.search(
            query_vectors[start : start + _BATCH_SIZE], beam
        )
        rows, ranks = np.nonzero(
            (candidates >= 0) & (sq_dists <= sq_dists[:, [k - 1]] * (1 + 1e-12))
        )
        neighbours = candidates[rows, ranks]
        scores = np.sqrt(
            np.square(graph.points[neighbours] - query_vectors[start + rows]).sum(
                axis=1
            )
        )
        columns = (
            queries["vec_id"].take(start + rows),
            nodes["vec_ids"].take(neighbours),
            scores,
        )
        results.append(pa.table(columns, ["query_id", "vec_ids", "score"]))
    return pa.concat_tables(results)


def _pad_lists(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Convert flattened lists to a matrix with one list per row, right-padded with -1."""
    matrix = np.full((len(lengths), lengths.max(initial=1)), -1, np.int32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _deduplicate_neighbours(neighbours: np.ndarray) -> np.ndarray:
    """Deduplicate the node ids in each row and trim excess padding."""
    neighbours = np.sort(neighbours, axis=1)
    distinct_mask = np.diff(neighbours, axis=1, prepend=-1) > 0
    return _pad_lists(neighbours[distinct_mask], distinct_mask.sum(axis=1))


@dataclass
class Graph:
    """In-memory graph for one shard. Row ``i`` of ``edges`` is the adjacency list of node ``i``, padded with -1."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, max_degree: int, beam: int, alpha: float
    ) -> "Graph":
        """Build a graph by inserting distinct points in random order, in batches no larger than the current graph.

        Nodes left unreachable by pruning become entry points, so that every node can be found.
        """
        order = np.random.default_rng(0).permutation(len(points))
        graph = cls(
            points, np.full((len(points), 2 * max_degree), -1, np.int32), order[:1]
        )
        num_inserted = 1
        while len(
            batch := order[num_inserted : num_inserted + min(num_inserted, _BATCH_SIZE)]
        ):
            graph._prune(batch, graph.search(points[batch], beam)[2], max_degree, alpha)
            graph._link_back(batch, max_degree, alpha)
            num_inserted += len(batch)
            graph.entries = order[: min(num_inserted, _NUM_ENTRY_POINTS)]
        overfull_nodes = np.flatnonzero(graph.edges[:, max_degree] >= 0)
        graph._prune(overfull_nodes, graph.edges[overfull_nodes], max_degree, alpha)
        graph._reach_all()
        return graph

    def search(
        self, queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a beam search: expand each query's nearest unexpanded node until its ``beam`` nearest are all expanded.

        Returns those nodes sorted by distance, their squared distances, and all nodes expanded during the search.
        """
        nodes = np.full((len(queries), beam), -1, np.int32)
        sq_dists = np.full((len(queries), beam), np.inf)
        unexpanded = np.zeros(nodes.shape, bool)
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, -1] = True
        expanded = []
        active_rows = np.arange(len(queries))
        candidates = np.tile(self.entries.astype(np.int32), (len(queries), 1))
        while len(active_rows):
            unseen = ~seen[active_rows[:, None], candidates]
            seen[active_rows[:, None], candidates] = True
            candidate_sq_dists = self._squares(queries[active_rows], candidates, unseen)
            order = np.argsort(
                np.hstack([sq_dists[active_rows], candidate_sq_dists]),
                axis=1,
                kind="stable",
            )[:, :beam]
            order += (beam + candidates.shape[1]) * np.arange(len(active_rows))[:, None]
            for current, new in (
                (nodes, candidates),
                (sq_dists, candidate_sq_dists),
                (unexpanded, unseen),
            ):
                current[active_rows] = np.hstack([current[active_rows], new]).take(
                    order
                )
            active_rows = np.flatnonzero(unexpanded.any(axis=1))
            next_slots = unexpanded[active_rows].argmax(axis=1)
            unexpanded[active_rows, next_slots] = False
            expanded.append(np.full(len(queries), -1, np.int32))
            expanded[-1][active_rows] = nodes[active_rows, next_slots]
            candidates = self.edges[nodes[active_rows, next_slots]]
        return nodes, sq_dists, np.transpose(expanded)

    def _squares(
        self, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from each query to the nodes in its row, or infinity where ``mask`` is false."""
        offsets = self.points.take(nodes[mask], axis=0)
        offsets -= np.repeat(queries, mask.sum(axis=1), axis=0)
        sq_dists = np.full(nodes.shape, np.inf)
        sq_dists[mask] = np.einsum("ij,ij->i", offsets, offsets)
        return sq_dists

    def _prune(
        self,
        nodes: np.ndarray,
        candidate_lists: np.ndarray,
        max_degree: int,
        alpha: float,
    ) -> None:
        """Replace the nodes' edges using RobustPrune: select the nearest candidate, drop those it occludes, repeat."""
        for start in range(0, len(nodes), _BATCH_SIZE // 8):
            batch = nodes[start : start + _BATCH_SIZE // 8]
            candidates = _deduplicate_neighbours(
                candidate_lists[start : start + _BATCH_SIZE // 8]
            )
            rows = np.arange(len(batch))
            offsets = self.points[candidates] - self.points[batch, None]
            sq_dists = np.einsum("ijk,ijk->ij", offsets, offsets)
            eligible = candidates >= 0
            self.edges[batch] = -1
            for slot in range(max_degree):
                nearest = np.where(eligible, sq_dists, np.inf).argmin(axis=1)
                self.edges[batch, slot] = np.where(
                    eligible[rows, nearest], candidates[rows, nearest], -1
                )
                dot_products = (offsets @ offsets[rows, nearest, :, None])[:, :, 0]
                eligible &= (
                    alpha**2
                    * (sq_dists + sq_dists[rows, nearest, None] - 2 * dot_products)
                    > sq_dists
                )
                eligible[rows, nearest] = False

    def _link_back(self, batch: np.ndarray, max_degree: int, alpha: float) -> None:
        """Add reverse edges for the batch. Pruning is deferred until a node exceeds twice ``max_degree`` edges."""
        rows, slots = np.nonzero(self.edges[batch] >= 0)
        edge_targets = self.edges[batch[rows], slots]
        targets, counts = np.unique(edge_targets, return_counts=True)
        merged = _deduplicate_neighbours(
            np.hstack(
                [
                    self.edges[targets],
                    _pad_lists(batch[rows[np.argsort(edge_targets)]], counts),
                ]
            )
        )
        width = min(merged.shape[1], self.edges.shape[1])
        self.edges[targets, :width] = merged[:, :width]
        overflow_mask = (merged[:, width:] >= 0).any(axis=1)
        self._prune(targets[overflow_mask], merged[overflow_mask], max_degree, alpha)

    def _reach_all(self) -> None:
        visited = np.append(np.zeros(len(self.points), bool), True)
        frontier = self.entries
        while not visited.all():
            if not len(frontier):
                frontier = np.flatnonzero(~visited)[:1]
                self.entries = np.append(self.entries, frontier)
            visited[frontier] = True
            frontier = np.unique(self.edges[frontier][~visited[self.edges[frontier]]])
