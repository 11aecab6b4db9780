"""Build connected components from similar pairs without materializing the pairs.

Exact duplicates are collapsed into one node with a `copies` count. For each node it links, a task
emits the number of matching rows and the smallest reachable node. This gives one row per node
regardless of link density, and preserves both link counts and connectivity.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import rebatch
from starloom.llm.tasks import Columns
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.operators.ranking import last_per_key
from starloom.session import materialize

LINK_SUMMARY_SCHEMA = "node long, root long, n_links long"

_PAIRS_PER_BATCH = 500_000


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Keep the row with the greatest `content_col` for each id, and all rows with a null id.

    If there are no duplicates, only the ids are shuffled.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    if (
        non_null_df.groupBy(id_col)
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .count()
        == 0
    ):
        return df
    deduplicated_df = last_per_key(non_null_df, id_col, [content_col])
    return df.filter(F.col(id_col).isNull()).unionByName(deduplicated_df)


def summarise_links(
    batch: pa.RecordBatch, pairs: Iterable[np.ndarray]
) -> Iterator[Columns]:
    """Yield `LINK_SUMMARY_SCHEMA` rows for row index pairs in a batch with `node` and `copies`."""
    nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
    copies = np.zeros(len(nodes), np.int64)
    copies[node_idx] = batch["copies"].to_numpy()
    for pair_batch in rebatch(pairs, _PAIRS_PER_BATCH):
        left = node_idx[pair_batch[:, 0]]
        right = node_idx[pair_batch[:, 1]]
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        linked_idx = np.flatnonzero(link_counts)
        roots = _find_component_roots(len(nodes), left, right)
        yield {
            "node": nodes[linked_idx],
            "root": nodes[roots[linked_idx]],
            "n_links": link_counts[linked_idx],
        }


def with_components(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add `component_id` and `n_links` to distinct nodes; `n_links` includes exact duplicates."""
    summaries = materialize(summaries, narrow=True)
    roots = connected_components(summaries.select("node", "root"))
    node_stats = (
        summaries.select("node", "n_links")
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"), F.min("root").alias("component_id"))
    )
    return lookup(nodes, node_stats, "node").withColumns(
        {
            "n_links": F.expr("coalesce(n_links, 0) + copies - 1"),
            "component_id": F.coalesce("component_id", "node"),
        }
    )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots
