"""Approximate nearest neighbour search with one small-world graph per shard and a top-k merge.

Input rows have ``vec_id`` and ``embedding`` columns. A row is skipped if its id or vector is null,
or if the vector is empty, all zeros or contains a null or non-finite component. Only vectors with
the same dimensionality are compared. Empty input produces an empty index and an empty result.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetide.llm.kernels import small_world
from ridetide.llm.kernels.blocks import sizes_to_bounds, list_array, positions_in_group
from ridetide.llm.staging import checkpoint

QUERY_BLOCK_ROWS = 2048

_INDEX_SCHEMA = (
    "dimensions int, shard int, degree int, ids array<bigint>, id_bounds array<bigint>, "
    "vectors binary, links array<int>"
)
_MAX_EXACT_SEARCH_CELLS = 2**22


@dataclass(frozen=True)
class GraphSettings:
    """Index build parameters: rows per shard, edges per new node in each layer, and beam width."""

    shard_rows: int = 2**14
    degree: int = 16
    beam: int = 64
    seed: int = 0


def build_index(
    embeddings: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Index all valid rows. The result has one row of flat arrays per shard and can be persisted.

    Rows are hash-partitioned by id, so shards are balanced regardless of the vector distribution.
    Within a shard, identical vectors are deduplicated into one node with a list of ids, since
    many duplicates would trap the graph search.
    """
    valid_rows = _filter_valid_embeddings(embeddings)
    n_shards = max(1, math.ceil(valid_rows.count() / settings.shard_rows))

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        unique_vectors, inverse = np.unique(
            _to_vector_matrix(shard), axis=0, return_inverse=True
        )
        order = np.random.default_rng(settings.seed).permutation(len(unique_vectors))
        vectors = unique_vectors[order]
        nodes = np.argsort(order)[inverse.ravel()]
        layers = small_world.build(
            _fit_float32_scaler(vectors)(vectors), settings.degree, settings.beam
        )
        arrays = {
            "ids": shard["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")],
            "id_bounds": sizes_to_bounds(np.bincount(nodes)),
            "links": np.concatenate([layer.ravel() for layer in layers]),
        }
        return pa.table(
            {
                "dimensions": shard["dimensions"][:1],
                "shard": shard["shard"][:1],
                "degree": pa.array([settings.degree], pa.int32()),
                "vectors": [vectors.astype("<f8").tobytes()],
                **{
                    name: list_array(values, [0, len(values)])
                    for name, values in arrays.items()
                },
            }
        )

    partitioned = valid_rows.withColumn(
        "shard", _hash_partition_id(n_shards)
    ).repartition(_num_partitions(n_shards), "shard")
    shards = partitioned.distinct().groupBy("dimensions", "shard")
    return checkpoint(shards.applyInArrow(build_shard_index, _INDEX_SCHEMA), "graphs")


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, beam: int = 192
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the Euclidean distance between
    the original vectors in double precision. Ties are broken by the smaller id. Results are
    deduplicated by id, keeping the minimum distance.
    """

    def search_graph(
        shard: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        shapes = small_world.layer_shapes(len(vectors), shard["degree"][0].as_py())
        flat_layers = np.split(
            _get_shard_array(shard, "links"), np.cumsum([math.prod(s) for s in shapes])
        )
        layers = [
            flat_layer.reshape(shape) for flat_layer, shape in zip(flat_layers, shapes)
        ]
        scaler = _fit_float32_scaler(vectors)
        return small_world.search(
            scaler(vectors), layers, scaler(query_vectors), max(beam, k + 1)
        )

    return _search(index, queries, k, search_graph)


def brute_force_search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Like ``search_index``, but compare each query with every indexed vector."""

    def get_all_nodes(
        _: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return np.broadcast_to(
            np.arange(len(vectors)), (len(query_vectors), len(vectors))
        )

    return _search(index, queries, k, get_all_nodes)


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(*join_keys).join(
        retrieved.select(*join_keys, "rank"), join_keys, "left"
    )
    n_hits, n_expected = joined.agg(F.count("rank"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


def _search(
    index: DataFrame, queries: DataFrame, k: int, find_candidates: Callable
) -> DataFrame:
    """Cogroup every query block with every shard, then merge the per-shard top-k results."""
    queries = checkpoint(_filter_valid_embeddings(queries).distinct(), "queries")
    n_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK_ROWS))
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    blocks = queries.withColumn("block", _hash_partition_id(n_blocks)).withColumn(
        "shard", _explode_partition_ids(n_shards)
    )
    shards = index.withColumn("block", _explode_partition_ids(n_blocks))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [_empty_neighbours_table()]
        if len(block) and len(shard):
            query_vectors = _to_vector_matrix(block)
            query_ids = block["vec_id"].to_numpy()
            vectors = np.frombuffer(shard["vectors"][0].as_buffer(), "<f8")
            vectors = vectors.reshape(-1, query_vectors.shape[1])
            nodes = find_candidates(shard, vectors, query_vectors)
            chunk_size = max(
                1, _MAX_EXACT_SEARCH_CELLS // (nodes.shape[1] * query_vectors.shape[1])
            )
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(query_vectors), chunk_size)
            ):
                sq_distances = small_world.squared_distances(
                    vectors, query_vectors[chunk], nodes[chunk]
                )
                results.append(
                    _top_k_rows(
                        shard, query_ids[chunk], nodes[chunk], np.sqrt(sq_distances), k
                    )
                )
        return pa.concat_tables(results)

    keys = ["dimensions", "shard", "block"]
    n_partitions = _num_partitions(n_shards * n_blocks)
    blocks, shards = (
        df.repartition(n_partitions, *keys).groupBy(*keys) for df in (blocks, shards)
    )
    neighbours = blocks.cogroup(shards).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    neighbours = neighbours.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _top_k_rows(shard: pa.Table, query_ids, nodes, scores, k: int) -> pa.Table:
    """Expand each query's candidate nodes into vector ids and keep the ``k`` nearest."""
    ids = _get_shard_array(shard, "ids")
    bounds = _get_shard_array(shard, "id_bounds")
    query_indices = np.nonzero(nodes >= 0)[0]
    scores = scores[nodes >= 0]
    nodes = nodes[nodes >= 0]
    # A node's ids are sorted, so only its first k + 1 can reach the top k.
    sizes = np.minimum(np.diff(bounds)[nodes], k + 1)
    candidate_ids = ids[np.repeat(bounds[nodes], sizes) + positions_in_group(sizes)]
    query_indices = np.repeat(query_indices, sizes)
    scores = np.repeat(scores, sizes)
    order = np.lexsort((candidate_ids, scores, query_indices))
    order = order[candidate_ids[order] != query_ids[query_indices[order]]]
    top_k = order[positions_in_group(np.bincount(query_indices[order])) < k]
    return pa.table(
        [query_ids[query_indices[top_k]], candidate_ids[top_k], scores[top_k]],
        _empty_neighbours_table().schema,
    )


def _empty_neighbours_table() -> pa.Table:
    columns = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.schema(columns).empty_table()


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return rows.filter(is_valid).withColumn("dimensions", F.size("vector"))


def _hash_partition_id(count: int):
    return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")


def _explode_partition_ids(count: int):
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _num_partitions(n_groups: int) -> int:
    """Return a partition count for small but CPU-heavy groups, with headroom for hash collisions."""
    return min(4 * n_groups, 2**16)


def _fit_float32_scaler(vectors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that centres and uniformly scales a shard's vectors to fit in float32."""
    centre = np.median(vectors / 2, axis=0)
    scale = np.median(np.abs(vectors / 2 - centre).max(1)) or 1.0
    return lambda points: np.clip((points / 2 - centre) / scale, -1e15, 1e15).astype(
        np.float32
    )


def _to_vector_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _get_shard_array(shard: pa.Table, name: str) -> np.ndarray:
    return shard[name][0].values.to_numpy()
