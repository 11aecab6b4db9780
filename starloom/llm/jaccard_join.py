"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes are assigned to neighbourhoods (see `shingles`). Large neighbourhoods are split into
   blocks, and each pair of blocks forms a tile that is processed by one task.
3. A signature tree is built for each block of a tile, and the trees are traversed together.
4. The remaining candidates are joined to their texts and verified by exact overlap.

A node's home block is its block in its largest neighbourhood. Candidates are emitted as (node, home
block) rows, never as node pairs, and each pair of home blocks is verified once. This spreads a
large cluster of near-duplicates over many tasks without losing or double-counting links. Shingles
are compared by 64-bit hashes.

Counting links is quadratic in cluster size. When only the groups are needed, large neighbourhoods
are pre-clustered block by block, and nodes that are already connected are not compared again.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import tasks
from starloom.llm.arrays import distinct, rebatch, run_offsets, segment_indices
from starloom.llm.links import (
    LINK_SUMMARY_SCHEMA,
    deduplicate_by_id,
    summarise_links,
    with_components,
)
from starloom.llm.shingles import (
    BITS_PER_SHINGLE,
    SCALES,
    SimilarityConfig,
    describe_sets,
    estimate_frequency_levels,
    build_neighbourhoods,
)
from starloom.llm.signature_tree import SignatureForest, fold_bitmaps
from starloom.llm.tasks import Columns
from starloom.llm.texts import Texts, list_sizes
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.operators.ranking import top_n_per_key
from starloom.session import materialize, materialize_result

BLOCK_DOCUMENTS = 512

_BLOCK_SHINGLES = 2**19
_PAIRS_PER_BATCH = 500_000
_MATRIX_CELLS = 2**22
_MAX_LARGER_NEIGHBOURHOODS = 16
_NUM_REPRESENTATIVES = 8


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_documents: int = BLOCK_DOCUMENTS,
    count_links: bool = True,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle_words`
    yields a single shingle. Returns one row per document: `doc_id`, `n_shingles`, `component_id`
    (the smallest id in its connected component) and `n_links` (number of directly linked
    documents). If `count_links` is false, `n_links` is omitted and the cost of a near-duplicate
    cluster is roughly linear in its size.

    Documents with null text or no words have no links. Rows are deduplicated by id, keeping the
    greatest text. Rows with a null id have no links and no component.
    `block_documents` sets how many documents a task compares at once and does not affect the
    result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must be in (0, 1]"
        )
    measure = SimilarityConfig(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    spark = tasks.configure_arrow_workers(docs.sparkSession)
    docs = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )

    def build() -> DataFrame:
        compute_profiles = partial(
            describe_sets, measure, estimate_frequency_levels(docs, measure)
        )
        schema = "size long, digest binary, signature binary, prefix binary"
        profiles = materialize(
            tasks.with_computed_columns(docs, compute_profiles, ["text"], schema).drop(
                "text"
            )
        )
        is_linkable = F.expr("doc_id IS NOT NULL AND size > 0")
        nodes = (
            profiles.filter(is_linkable)
            .groupBy("digest", "size")
            .agg(
                F.min("doc_id").alias("node"),
                F.count("*").alias("copies"),
                F.first("signature").alias("signature"),
                F.first("prefix").alias("prefix"),
            )
        )
        num_prefix_entries = (
            profiles.agg(F.sum(F.col("size") * (1 - threshold) + 1)).first()[0] or 0
        )
        members = materialize(
            build_neighbourhoods(
                nodes, measure, int(num_prefix_entries), block_documents**2 // 2
            ),
            narrow=True,
        )
        summaries = _build_link_summaries(
            nodes, members, docs, measure, block_documents, count_links
        )
        groups = with_components(nodes.select("digest", "node", "copies"), summaries)
        doc_digests = profiles.select(
            "doc_id", "size", F.when(is_linkable, F.col("digest")).alias("digest")
        )
        return lookup(doc_digests, groups, "digest").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
        )

    return materialize_result(spark, build, narrow=True)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_groups` group, with all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    groups = jaccard_groups(docs, shingle_words, threshold, count_links=False)
    return docs.join(
        groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi"
    )


def _build_link_summaries(
    nodes: DataFrame,
    members: DataFrame,
    docs: DataFrame,
    measure: SimilarityConfig,
    block_documents: int,
    count_links: bool,
) -> DataFrame:
    """Build link summaries connecting all similar nodes, counting every link if `count_links`."""
    block_size = F.least(
        F.lit(block_documents),
        F.ceil(_BLOCK_SHINGLES / F.pow(2, _neighbourhood_scale())),
    )
    memberships = materialize(_assign_blocks(members, block_size), narrow=True)
    multi_block_members = memberships.filter("blocks > 1")
    if count_links or multi_block_members.isEmpty():
        return _verify_candidates(
            _generate_candidates(nodes, memberships, measure, block_size), docs, measure
        )
    preclusters = _precluster_large_neighbourhoods(multi_block_members, docs, measure)
    memberships = materialize(
        _add_precluster_memberships(memberships, preclusters), narrow=True
    )
    candidates = _generate_candidates(nodes, memberships, measure, block_size)
    return _verify_candidates(candidates, docs, measure).unionByName(
        preclusters, allowMissingColumns=True
    )


def _neighbourhood_scale() -> Column:
    return F.pmod("neighbourhood", F.lit(SCALES))


def _precluster_large_neighbourhoods(
    multi_block_members: DataFrame, docs: DataFrame, measure: SimilarityConfig
) -> DataFrame:
    """Return the `root` of each `node` linked by a first pass over multi-block neighbourhoods.

    The blocks of a neighbourhood form a binary tree. Each home block is self-joined, together with
    a few representatives from that block and its two children. A representative's home block may
    be in a larger neighbourhood, which allows clusters to be connected across the two.
    """
    home_members = multi_block_members.filter("size(larger) = 0").select("node", "home")
    blocks = multi_block_members.selectExpr(
        "node", "neighbourhood", "pmod(xxhash64(node), blocks) AS block"
    )
    representatives = (
        top_n_per_key(
            blocks, ["neighbourhood", "block"], ["node"], _NUM_REPRESENTATIVES
        )
        .withColumn("block", F.expr("explode(array(block, block DIV 2))"))
        .selectExpr("node", "xxhash64(neighbourhood, block) AS home")
        .join(home_members, "home", "left_semi")
    )
    assignments = (
        home_members.unionByName(representatives)
        .groupBy("node")
        .agg(F.collect_set("home").alias("homes"))
    )
    tiles = (
        materialize(assignments, narrow=True)
        .join(docs.withColumnRenamed("doc_id", "node"), "node")
        .withColumn("home", F.explode("homes"))
        .select(
            *_tile_columns("home", "home"), "node", F.lit(1).alias("copies"), "text"
        )
    )
    roots = connected_components(_compare_tiles(tiles, measure).select("node", "root"))
    return roots.union(roots.selectExpr("root AS node", "root").distinct())


def _add_precluster_memberships(
    memberships: DataFrame, preclusters: DataFrame
) -> DataFrame:
    """Record each pre-cluster as an extra neighbourhood, so its nodes are not compared again."""
    cluster_id = F.when(F.col("root").isNotNull(), F.xxhash64("root"))
    updated_cols = {
        name: F.array_compact(F.array_prepend(name, cluster_id))
        for name in ("larger", "leaders")
    }
    return (
        memberships.join(preclusters, "node", "left")
        .withColumns(updated_cols)
        .drop("root")
    )


def _generate_candidates(
    nodes: DataFrame,
    memberships: DataFrame,
    measure: SimilarityConfig,
    block_size: Column,
) -> DataFrame:
    """Return rows of a node, its `home` block and an `other` home block that may hold a match."""
    tiles = (
        memberships.join(
            materialize(_plan_block_layouts(memberships, block_size), narrow=True),
            "neighbourhood",
        )
        .join(nodes.select("node", "copies", "size", "signature"), "node")
        .selectExpr(
            "*", "coalesce(array_contains(leaders, followed), false) AS follows"
        )
        .selectExpr(
            "*",
            "IF(follows, free + pmod(xxhash64(node), following), pmod(xxhash64(node), free)) block",
            "explode(sequence(0L, IF(follows, free, free + following) - 1)) AS other",
        )
        .select(
            *_tile_columns("block", "other"),
            _neighbourhood_scale().alias("scale"),
            *("neighbourhood", "node", "copies", "size", "signature", "home", "larger"),
        )
    )
    return tasks.map_groups(
        tiles,
        ["scale", "neighbourhood", "low", "high"],
        ["side", "size", "larger"],
        partial(_traverse_signature_trees, measure),
        "node long, copies long, home long, other long",
    )


def _assign_blocks(members: DataFrame, block_size: Column) -> DataFrame:
    """Add each member's `home`, the number of `blocks`, and its first few `larger` neighbourhoods.

    The largest of those is also listed in `leaders`.
    """
    neighbourhood_sizes = members.groupBy("neighbourhood").count().filter("count > 1")
    neighbourhood_stats = F.struct(
        "count", "neighbourhood", F.ceil(F.col("count") / block_size).alias("blocks")
    )
    return (
        lookup(members, neighbourhood_sizes, "neighbourhood", "inner")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(neighbourhood_stats), asc=False).alias("crowds")
        )
        .selectExpr(
            "node",
            "xxhash64(crowds[0].neighbourhood, pmod(xxhash64(node), crowds[0].blocks)) AS home",
            f"slice(crowds.neighbourhood, 1, {_MAX_LARGER_NEIGHBOURHOODS}) AS largest",
            "crowds",
        )
        .selectExpr("node", "home", "largest", "posexplode(crowds) AS (rank, crowd)")
        .selectExpr(
            *("node", "home", "crowd.neighbourhood", "crowd.blocks"),
            "slice(largest, 1, rank) AS larger",
            "slice(largest, 1, least(rank, 1)) AS leaders",
        )
    )


def _plan_block_layouts(memberships: DataFrame, block_size: Column) -> DataFrame:
    """Compute how each neighbourhood is split into blocks.

    Often most members share one entry of `leaders` (`followed`) and are already compared there.
    They fill the `following` blocks, which are paired only with the remaining `free` blocks.
    """
    leader_counts = (
        memberships.selectExpr(
            "neighbourhood", "posexplode_outer(leaders) AS (place, followed)"
        )
        .groupBy("neighbourhood", "followed")
        .agg(
            F.count("*").alias("count"),
            F.expr("count_if(coalesce(place, 0) = 0) AS members"),
        )
    )
    top_leader = F.max(
        F.when(F.col("followed").isNotNull(), F.struct("count", "followed"))
    )
    top_leader_count = F.coalesce(top_leader["count"], F.lit(0))
    return (
        leader_counts.groupBy("neighbourhood")
        .agg(
            top_leader["followed"].alias("followed"),
            F.ceil(top_leader_count / block_size).alias("following"),
            F.ceil((F.sum("members") - top_leader_count) / block_size).alias("free"),
        )
        .filter("free > 0")
    )


def _tile_columns(block_col: str, other_col: str) -> list[Column]:
    """Return the tile key (`low`, `high`) and `side`, which is 1 if the row's block is greater."""
    return [
        F.least(block_col, other_col).alias("low"),
        F.greatest(block_col, other_col).alias("high"),
        (F.col(block_col) > F.col(other_col)).cast("int").alias("side"),
    ]


def _traverse_signature_trees(
    measure: SimilarityConfig, tiles: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Build a tree for each side of each tile and traverse it against the other side or itself."""
    all_tile_ids, _ = segment_indices(np.diff(offsets))
    for start, stop in pairwise(run_offsets(tiles["scale"].to_numpy())):
        batch, tile_ids = tiles[start:stop], all_tile_ids[start:stop]
        signatures = Texts.of(batch["signature"])
        num_bits = BITS_PER_SHINGLE << batch["scale"][0].as_py()
        tree_offsets = run_offsets(tile_ids, batch["side"].to_numpy())
        forest = SignatureForest(
            fold_bitmaps(
                signatures.data.view(np.uint64), signatures.sizes // 8, num_bits
            ),
            batch["size"].to_numpy(),
            _neighbourhood_bitmasks(tile_ids, batch["larger"]),
            np.diff(tree_offsets),
        )
        self_join_trees = np.flatnonzero(
            (batch["low"].to_numpy() == batch["high"].to_numpy())[tree_offsets[:-1]]
        )
        cross_join_trees = np.flatnonzero(np.diff(tile_ids[tree_offsets[:-1]]) == 0)
        roots = np.append(self_join_trees, cross_join_trees), np.append(
            self_join_trees, cross_join_trees + 1
        )
        homes, home_idx = np.unique(batch["home"].to_numpy(), return_inverse=True)
        candidate_keys = (
            np.append(
                left * len(homes) + home_idx[right], right * len(homes) + home_idx[left]
            )
            for left, right in forest.candidates(*roots, measure.threshold)
        )
        for key_batch in rebatch(candidate_keys, _PAIRS_PER_BATCH):
            row_idx, other_idx = np.divmod(distinct(key_batch), len(homes))
            node_cols = {
                name: batch[name].take(row_idx) for name in ("node", "copies", "home")
            }
            yield node_cols | {"other": homes[other_idx]}


def _neighbourhood_bitmasks(
    tile_ids: np.ndarray, larger_neighbourhoods: pa.Array
) -> np.ndarray:
    """Return a bitmask of each node's larger neighbourhoods, using the 64 most common per tile.

    Near-duplicates share many neighbourhoods and only need to be compared in the largest one.
    """
    row_idx, _ = segment_indices(list_sizes(larger_neighbourhoods))
    _, codes = np.unique(
        larger_neighbourhoods.flatten().to_numpy(), return_inverse=True
    )
    keys, key_idx, counts = np.unique(
        tile_ids[row_idx] << 32 | codes, return_inverse=True, return_counts=True
    )
    bit_idx = np.empty(len(keys), np.int64)
    bit_idx[np.lexsort((-counts, keys >> 32))] = segment_indices(
        np.diff(run_offsets(keys >> 32))
    )[1]
    bitmasks = np.zeros(len(tile_ids), np.int64)
    np.bitwise_or.at(
        bitmasks, row_idx, np.where(bit_idx < 64, 1 << bit_idx % 64, 0)[key_idx]
    )
    return bitmasks


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, measure: SimilarityConfig
) -> DataFrame:
    """Verify the candidates of each home block pair by exact overlap and return link summaries."""
    tiles = (
        candidates.groupBy("node")
        .agg(
            F.first("copies").alias("copies"),
            F.first("home").alias("home"),
            F.collect_set("other").alias("others"),
        )
        .join(docs.withColumnRenamed("doc_id", "node"), "node")
        .withColumn("other", F.explode("others"))
        .select(*_tile_columns("home", "other"), "node", "copies", "text")
    )
    return _compare_tiles(tiles, measure)


def _compare_tiles(tiles: DataFrame, measure: SimilarityConfig) -> DataFrame:
    """Compare texts across each tile's two sides, or within its only side, and summarise links."""

    def verify_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        shingle_sets = list(measure.sets(batch["text"]))
        sides = batch["side"].to_numpy()
        pairs = (
            start
            + _find_similar_pairs(
                shingle_sets[start:stop], sides[start:stop].sum(), measure.threshold
            )
            for start, stop in pairwise(offsets)
        )
        return summarise_links(batch, pairs)

    return tasks.map_groups(
        tiles, ["low", "high"], ["side"], verify_batch, LINK_SUMMARY_SCHEMA
    )


def _find_similar_pairs(
    shingle_sets: list[np.ndarray], num_right: int, threshold: Fraction
) -> np.ndarray:
    """Find similar pairs between the last `num_right` sets and the rest, or among all if 0."""
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    left = slice(0, len(shingle_sets) - num_right)
    right = slice(left.stop, len(shingle_sets)) if num_right else left
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    counts = np.diff(run_offsets(shingles[order]))
    set_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[
        order[np.repeat(counts > 1, counts)]
    ]
    counts = counts[counts > 1]
    shingle_idx = np.repeat(np.arange(len(counts)), counts)
    overlap = np.zeros((left.stop, right.stop - right.start), np.int64)
    width = max(1, min(len(counts), _MATRIX_CELLS // len(shingle_sets)))
    for start, stop in pairwise(run_offsets(shingle_idx // width)):
        incidence = np.zeros((len(shingle_sets), width), np.float32)
        incidence[set_idx[start:stop], shingle_idx[start:stop] % width] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    union = sizes[left, None] + sizes[None, right] - overlap
    pairs = np.argwhere(overlap * threshold.denominator >= union * threshold.numerator)
    pairs[:, 1] += right.start
    return pairs[pairs[:, 0] < pairs[:, 1]]
