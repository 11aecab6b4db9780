"""Find near-duplicate embeddings with an inverted multi-index and exact verification.

Each distinct vector is indexed in its nearest cell (as a `resident`) and queries its few nearest
cells (as a `visitor`). A cell's indexed and query vectors are each split into blocks, and a task
compares one pair of blocks (a tile) at a time. This spreads skewed cells across the cluster and
avoids materializing the pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import tasks
from starloom.llm.arrays import sizes_to_offsets
from starloom.llm.links import (
    LINK_SUMMARY_SCHEMA,
    deduplicate_by_id,
    summarise_links,
    with_components,
)
from starloom.llm.multi_index import MultiIndex, normalize_vectors
from starloom.llm.tasks import Columns
from starloom.llm.texts import list_array, list_sizes
from starloom.operators.joins import lookup
from starloom.session import materialize, materialize_result

BLOCK_VECTORS = 512

_VECTORS_PER_CELL = 16
_SAMPLE_PER_CODEWORD = 8
_COMPONENTS_PER_BATCH = 2**16
_TILE_KEYS = ["space", "cell", "resident_block", "visitor_block"]

_VALID_VECTOR_CONDITION = """
    vec_id IS NOT NULL AND label IS NOT NULL
    AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))
    AND exists(embedding, x -> x <> 0)
"""


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    target_recall: float = 0.99,
    sample_rows: int = 16_384,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Link vectors with the same `label` and a double-precision cosine similarity >= `threshold`.

    `vectors` has `vec_id`, `embedding` and `label`. The result has one row per vector: `vec_id`,
    `n_links` (the number of directly linked vectors), `component_id` (the smallest id in its
    connected component) and `kept` (whether that id is its own). There are no false positives.
    The index is fitted on at most `sample_rows` vectors, and probing is tuned on an equally sized
    held-out sample to reach `target_recall` for pairs right at the threshold. Recall is higher for
    more similar pairs, and identical vectors are always linked. Use `measure_recall` to check the
    actual recall.

    A vector has no links if its label is null, or it is null, empty or zero, or has a null or
    non-finite component. Only vectors of the same dimension are compared; those outside the most
    common dimension are compared by brute force. Rows are deduplicated by id, keeping the greatest.
    A row with a null id has no links and no component, and is not kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    spark = tasks.configure_arrow_workers(vectors.sparkSession)
    rows = _rows(vectors)

    def build() -> DataFrame:
        nodes = materialize(
            rows.filter("space IS NOT NULL")
            .groupBy("space", "digest")
            .agg(
                F.min("vec_id").alias("node"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
        )
        index = spark.sparkContext.broadcast(
            _fit_index(nodes, threshold, target_recall, sample_rows)
        )
        probed = tasks.with_computed_columns(
            nodes,
            partial(_probe_cells, index),
            ["embedding"],
            "cells array<long>",
            _COMPONENTS_PER_BATCH,
        )
        tiles = _assign_tiles(
            materialize(probed.withColumn("home", F.col("cells")[0])), block_vectors
        )
        verify = partial(_verify_pairs, threshold)
        summaries = tasks.map_groups(
            tiles, _TILE_KEYS, ["resident"], verify, LINK_SUMMARY_SCHEMA
        )
        components = with_components(
            nodes.select("digest", "node", "copies"), summaries
        )
        return lookup(rows.select("vec_id", "digest"), components, "digest").selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
            "coalesce(component_id = vec_id, vec_id IS NOT NULL) AS kept",
        )

    return materialize_result(spark, build)


def measure_recall(
    vectors: DataFrame, groups: DataFrame, threshold: float = 0.93, every: int = 20
) -> float:
    """Return the link recall of `groups` on the vectors whose id is divisible by `every`.

    Ground truth comes from a blocked brute-force comparison of those vectors with all vectors of
    the same label. Returns 1 if there are no true links.
    """
    is_sampled = F.col("vec_id") % every == 0
    single_cell_nodes = (
        _rows(vectors)
        .filter("space IS NOT NULL")
        .select(
            "space",
            "embedding",
            F.col("vec_id").alias("node"),
            F.lit(1).alias("copies"),
            F.lit(0).alias("home"),
            F.array_repeat(F.lit(0), is_sampled.cast("int")).alias("cells"),
        )
    )

    def count_links(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        yield {"links": [sum(map(len, _find_similar_pairs(threshold, batch, offsets)))]}

    counts = tasks.map_groups(
        _assign_tiles(single_cell_nodes, BLOCK_VECTORS),
        _TILE_KEYS,
        ["resident"],
        count_links,
        "links long",
    )
    true_links = counts.agg(F.sum("links")).first()[0]
    return (
        groups.filter(is_sampled).agg(F.sum("n_links")).first()[0] / true_links
        if true_links
        else 1.0
    )


def _rows(vectors: DataFrame) -> DataFrame:
    """Deduplicate vectors by id, and give valid ones a search `space` and a 128-bit `digest`."""
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.struct("embedding", "label").alias("row")
    )
    digest = F.array(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in (0, 1))
    )
    key_columns = {"space": F.xxhash64("label", F.size("embedding")), "digest": digest}
    return (
        deduplicate_by_id(rows, "vec_id", "row")
        .select("vec_id", "row.*")
        .withColumn("comparable", F.expr(_VALID_VECTOR_CONDITION))
        .withColumns(
            {
                name: F.when(F.col("comparable"), value)
                for name, value in key_columns.items()
            }
        )
    )


def _fit_index(
    nodes: DataFrame, threshold: float, recall: float, sample_rows: int
) -> MultiIndex | None:
    """Fit an index on the most common dimension, with a few vectors per cell for the top label."""
    space_counts = nodes.groupBy("space", F.size("embedding").alias("length")).count()
    dim_counts = space_counts.groupBy("length").agg(
        F.sum("count").alias("all"), F.max("count").alias("most")
    )
    top_dim = dim_counts.orderBy(F.desc("all"), "length").first()
    if top_dim is None:
        return None
    indexed = nodes.filter(F.size("embedding") == top_dim.length)
    sample = indexed.orderBy("digest").limit(2 * sample_rows)
    n_codewords = min(
        isqrt(top_dim.most // _VECTORS_PER_CELL), sample_rows // _SAMPLE_PER_CODEWORD
    )
    points = _to_unit_matrix(
        sample.select("embedding").toArrow()["embedding"].combine_chunks()
    )
    return MultiIndex.fit(points, max(n_codewords, 1), threshold, recall)


def _to_unit_matrix(embeddings: pa.Array) -> np.ndarray:
    return normalize_vectors(
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    )


def _probe_cells(shared: Broadcast, embeddings: pa.Array) -> Columns:
    """Return the cells each vector probes. Vectors of a non-indexed dimension all use cell 0."""
    index = shared.value
    is_indexed = list_sizes(embeddings) == index.dimensions
    probe_counts = np.where(is_indexed, index.probes, 1)
    cells = np.zeros(probe_counts.sum(), np.int64)
    if is_indexed.any():
        cells[np.repeat(is_indexed, probe_counts)] = index.cells(
            _to_unit_matrix(embeddings.filter(is_indexed))
        ).ravel()
    return {"cells": list_array(sizes_to_offsets(probe_counts), cells)}


def _assign_tiles(nodes: DataFrame, block_vectors: int) -> DataFrame:
    """Replicate each node to its `home` tiles as an indexed vector and `cells` tiles as a query.

    Tiles are planned on ids alone, so embeddings are only copied to cells that have both indexed
    and query vectors.
    """
    assignments = nodes.select(
        "node",
        "space",
        F.posexplode(F.concat(F.array("home"), "cells")).alias("place", "cell"),
    ).selectExpr("node", "space", "cell", "place = 0 AS resident")
    block_counts = assignments.groupBy("space", "cell").agg(
        F.ceil(F.count_if("resident") / block_vectors).alias("residents"),
        F.ceil(F.count_if(~F.col("resident")) / block_vectors).alias("visitors"),
    )
    plans = (
        lookup(
            assignments,
            block_counts.filter("residents > 0 AND visitors > 0"),
            ["space", "cell"],
            "inner",
        )
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("cell", "resident", "residents", "visitors")).alias(
                "stays"
            )
        )
    )
    return (
        nodes.join(plans, "node")
        .select("*", F.inline("stays"))
        .selectExpr(
            "*", "explode(sequence(0L, IF(resident, visitors, residents) - 1)) AS other"
        )
        .selectExpr(
            *("space", "cell", "resident", "node", "copies", "home", "embedding"),
            "IF(resident, pmod(xxhash64(node), residents), other) AS resident_block",
            "IF(resident, other, pmod(xxhash64(node), visitors)) AS visitor_block",
            "IF(resident, cells, NULL) AS cells",
        )
    )


def _find_similar_pairs(
    threshold: float, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tile's (query, indexed) row pairs that meet `threshold`, excluding self-pairs."""
    is_indexed = batch["resident"].to_numpy(zero_copy_only=False)
    nodes = batch["node"].to_numpy()
    for start, stop in pairwise(offsets):
        vectors = _to_unit_matrix(batch["embedding"][start:stop])
        n_queries = (~is_indexed[start:stop]).sum()
        # Rounding can leave the dot product of a unit vector with itself just under 1.
        is_similar = vectors[:n_queries] @ vectors[n_queries:].T >= min(
            threshold, 1 - 1e-14
        )
        pairs = np.argwhere(is_similar) + [start, start + n_queries]
        if len(pairs := pairs[nodes[pairs[:, 0]] != nodes[pairs[:, 1]]]):
            yield pairs


def _verify_pairs(
    threshold: float, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Summarise similar pairs, counting each pair once.

    If two nodes probe each other's home cell, only the query from the smaller node id counts.
    """
    nodes = batch["node"].to_numpy()
    home_cells = batch["home"].to_numpy()

    def deduplicate_pairs(pairs: np.ndarray) -> np.ndarray:
        query_rows, indexed_rows = pairs.T
        # A fine grid needs many probes, so fetch the cells per indexed vector rather than per pair.
        unique_rows, inverse = np.unique(indexed_rows, return_inverse=True)
        probed_cells = (
            batch["cells"]
            .take(unique_rows)
            .flatten()
            .to_numpy()
            .reshape(len(unique_rows), -1)
        )
        probe_keys = (
            probed_cells * len(unique_rows) + np.arange(len(unique_rows))[:, None]
        )
        is_mutual = np.isin(
            home_cells[query_rows] * len(unique_rows) + inverse, probe_keys
        )
        return pairs[~is_mutual | (nodes[query_rows] < nodes[indexed_rows])]

    return summarise_links(
        batch, map(deduplicate_pairs, _find_similar_pairs(threshold, batch, offsets))
    )
