"""Find near-duplicate documents with bottom-k sketches and verify them on full shingle sets.

1. Sketch each text as the k smallest values of one hash function. Identical sets become one node.
2. Apply prefix filtering: similar sets share most sketch values, so they share some of their
   rarest. Only those are indexed, which excludes boilerplate unless a text contains little else.
3. Pair each inverted list's members with one pivot. Estimate similarity from the union sketch and
   verify pairs that may reach the threshold. This resolves a near-duplicate cluster of any size
   in linear time.
4. Resolve lists whose non-pivot members still span multiple components by exact comparison, in
   tiles of bounded size. A tile emits at most one edge per document, not every compared pair.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.errors import InputError
from ridetide.llm.components import connected_components
from ridetide.llm.documents import ROW_KEY, filter_kept_documents, row_key, text_bytes
from ridetide.llm.joins import skew_aware_join
from ridetide.llm.kernels import shingles
from ridetide.llm.kernels.blocks import (
    Batches,
    TextBlock,
    flatten_binary_array,
    iter_text_blocks,
)
from ridetide.llm.staging import Stage, checkpoint, scratch_tables

# Index enough values for a similar pair to share this many lists; chance matches share fewer.
_MIN_SHARED_LISTS = 3
_MIXED = -1


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity criteria and sizing parameters for near-duplicate detection.

    ``miss_chance`` bounds the sketches' false negative probability for a pair at the threshold.
    ``block_bytes`` and ``block_documents`` bound per-task memory and never change the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    miss_chance: float = 1e-7
    block_bytes: int = 2**21
    block_documents: int = 1024

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point representation error."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def least_agreement(self) -> int:
        """Minimum overlap of a similar pair in a full union sketch, up to ``miss_chance`` error."""
        k = self.sketch_size
        match_prob = self.exact_threshold
        binomial_pmf = (
            math.comb(k, n) * match_prob**n * (1 - match_prob) ** (k - n)
            for n in range(k + 1)
        )
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf)))

    def needed_overlap(self, union_size: Column) -> Column:
        """Return the required sketch overlap for sets whose union is at least ``union_size``."""
        threshold = self.exact_threshold
        exact_overlap = F.ceil(
            union_size.cast("bigint") * threshold.numerator / threshold.denominator
        )
        return F.least(exact_overlap, F.lit(self.least_agreement)).cast("int")


def near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Find connected components of documents whose shingle sets meet the Jaccard threshold.

    Texts are split on ASCII whitespace and A-Z is lowercased. Returns per row ``doc_id``,
    ``n_shingles``, ``component_id`` (the minimum id in the component) and ``kept``.

    A text shorter than the shingle width is one shingle. Null texts and texts without words never
    match. Long texts are not truncated. Null ids sort last, so ``component_id`` is null only if
    every id in the component is null. Rows with a duplicate id are evaluated on their own texts,
    and identical rows get the same result. Empty input returns an empty result.
    """
    return _mark_duplicates(docs, settings).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the rows ``near_duplicates`` keeps, with all columns; identical rows appear once."""
    return filter_kept_documents(docs, _mark_duplicates(docs, settings))


def _mark_duplicates(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    if (
        not 0 < settings.threshold <= 1
        or min(settings.shingle_words, settings.sketch_size) < 1
    ):
        raise InputError(
            "Near duplicates need a threshold in (0, 1] and positive sizes"
        )
    texts = docs.select(F.col("doc_id").cast("bigint"), *row_key(), text_bytes())
    with scratch_tables() as stage:
        sketches = stage(_compute_sketches(texts, settings), "sketches")
        shingle_sets = stage(_distinct_sets(sketches, settings), "distinct-sets")
        roots = _find_roots(shingle_sets, texts, settings, stage)
        shingle_sets = _with_roots(
            shingle_sets.select("node", "fingerprint", "first_id"), roots
        )
        component_ids = shingle_sets.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        component_lookup = skew_aware_join(shingle_sets, component_ids, "root").select(
            "fingerprint", "component_id"
        )
        component_id = F.coalesce("component_id", "doc_id")
        marked_docs = sketches.join(component_lookup, "fingerprint", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            *ROW_KEY,
        )
        return checkpoint(marked_docs, "near-duplicates")


def _compute_sketches(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    shingle_words = settings.shingle_words
    sketch_size = settings.sketch_size

    def sketch_partition(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            columns = shingles.sketch_columns(block, shingle_words, sketch_size)
            yield block.with_columns(n_bytes=np.diff(block.bounds), **columns)

    return texts.mapInArrow(
        sketch_partition,
        "doc_id bigint, key_id bigint, key_text bigint, n_bytes bigint, n_shingles bigint, "
        "fingerprint binary, sketch array<bigint>",
    )


def _distinct_sets(sketches: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return one ``node`` per distinct non-empty set; ``load`` is its fraction of a block."""
    representative = F.min(F.struct("n_bytes", *ROW_KEY, "n_shingles", "sketch")).alias(
        "example"
    )
    shingle_sets = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    shingle_sets = shingle_sets.agg(F.min("doc_id").alias("first_id"), representative)
    load = F.greatest(
        F.col("n_bytes") / settings.block_bytes, F.lit(1 / settings.block_documents)
    )
    return shingle_sets.select("fingerprint", "first_id", "example.*").withColumns(
        {"node": F.monotonically_increasing_id(), "load": load.cast("decimal(18, 6)")}
    )


def _find_roots(
    shingle_sets: DataFrame, texts: DataFrame, settings: NearDedupSettings, stage: Stage
):
    postings = _build_inverted_lists(shingle_sets, settings, stage)
    indexed_nodes = shingle_sets.join(postings, "node", "left_semi").select(
        "node", *ROW_KEY
    )
    texts = (
        texts.join(indexed_nodes, ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .select("node", "text")
    )
    texts = stage(texts, "listed-texts")
    pivot_tiles = _build_pivot_tiles(postings, shingle_sets, settings, stage)
    roots = connected_components(
        _verify_candidates(pivot_tiles, texts, settings), stage
    )
    unresolved = stage(_find_unresolved_lists(postings, roots), "unsettled-lists")
    if unresolved.isEmpty():
        return roots
    edges = _verify_candidates(
        _build_remaining_tiles(unresolved, stage), texts, settings
    )
    return connected_components(roots.union(edges), stage)


def _build_inverted_lists(
    shingle_sets: DataFrame, settings: NearDedupSettings, stage: Stage
) -> DataFrame:
    """Build multi-member inverted lists: a row per ``value`` and ``node``, with the list's ``pivot``.

    The pivot is the member with the fewest rarer values, which tends to be the original document.
    """
    sketch_values = shingle_sets.select("node", F.explode("sketch").alias("value"))
    shared_values = stage(
        sketch_values.groupBy("value").count().filter("count > 1"), "shared-values"
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "value")))["value"].alias(
        "shared"
    )
    ranked = sketch_values.join(shared_values, "value").groupBy("node").agg(by_rarity)
    min_overlap = settings.needed_overlap(F.col("n_shingles"))
    ranked = ranked.join(shingle_sets.select("node", "load", "n_shingles"), "node")
    prefix = F.slice(
        "shared",
        1,
        F.greatest(F.size("shared") - min_overlap + _MIN_SHARED_LISTS, F.lit(0)),
    )
    entries = ranked.select(
        "node",
        "load",
        F.least(min_overlap, F.lit(_MIN_SHARED_LISTS)).alias("meetings"),
        (F.least("n_shingles", F.lit(settings.sketch_size)) - F.size("shared")).alias(
            "own"
        ),
        F.posexplode(prefix).alias("rank", "value"),
    )
    entries = stage(entries, "rarest-values")
    pivot = F.min(F.struct(F.col("own") + F.col("rank"), "node"))["node"].alias("pivot")
    pivots = entries.groupBy("value").agg(pivot, F.count("*").alias("members"))
    postings = skew_aware_join(entries, pivots.filter("members > 1"), "value")
    return stage(
        postings.select("value", "node", "pivot", "load", "meetings"), "inverted-lists"
    )


def _build_pivot_tiles(
    postings: DataFrame,
    shingle_sets: DataFrame,
    settings: NearDedupSettings,
    stage: Stage,
):
    """Group each pivot into tiles with the list members that pass the union sketch filter."""
    pairs = postings.filter("node != pivot").select("pivot", "node", "load").distinct()
    sketches = shingle_sets.select(
        "node", F.struct("n_shingles", "sketch").alias("member")
    )
    pairs = pairs.join(sketches, "node").join(sketches.toDF("pivot", "centre"), "pivot")
    candidates = pairs.filter(
        _is_candidate_pair(F.col("member"), F.col("centre"), settings)
    )
    candidates = stage(candidates.select("pivot", "node", "load"), "likely-pairs")
    block_counts = candidates.groupBy("pivot").agg(_block_count())
    tile_id = F.xxhash64("pivot", F.pmod(F.xxhash64("node"), "blocks")).alias("tile")
    pair_nodes = F.explode(F.array("node", "pivot")).alias("node")
    return (
        skew_aware_join(candidates, block_counts, "pivot")
        .select(tile_id, pair_nodes)
        .distinct()
    )


def _is_candidate_pair(
    left: Column, right: Column, settings: NearDedupSettings
) -> Column:
    """Check whether a pair passes the set size ratio and union sketch overlap filters."""
    union_sketch = F.sort_array(F.array_union(left["sketch"], right["sketch"]))
    union_sketch = F.slice(union_sketch, 1, settings.sketch_size)
    overlap = F.size(
        F.array_intersect(
            F.array_intersect(left["sketch"], right["sketch"]), union_sketch
        )
    )
    sizes = (left["n_shingles"], right["n_shingles"])
    threshold = settings.exact_threshold
    passes_size_filter = (
        F.least(*sizes) * threshold.denominator
        >= F.greatest(*sizes) * threshold.numerator
    )
    return passes_size_filter & (
        overlap >= settings.needed_overlap(F.size(union_sketch))
    )


def _find_unresolved_lists(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the lists, excluding pivots, whose members still span multiple components."""
    non_pivots = _with_roots(postings.filter("node != pivot").drop("pivot"), roots)
    list_stats = non_pivots.groupBy("value").agg(
        F.count("*").alias("members"), (F.min("root") != F.max("root")).alias("divided")
    )
    return skew_aware_join(
        non_pivots, list_stats.filter("divided").drop("divided"), "value"
    )


def _build_remaining_tiles(postings: DataFrame, stage: Stage) -> DataFrame:
    """Build tiles covering every pair of unconnected nodes that share enough inverted lists.

    Nodes with the same longest list form a cell, so a pair is compared once and not once per list.
    A component that fills a block gets dedicated cells and is never compared with itself. A node
    probes each larger cell where it shares lists with other components, and also its own cell if
    that cell is mixed.
    """
    nodes = stage(_assign_cells(postings), "cells")
    entries = postings.select("value", "node").join(nodes, "node")
    root_or_mixed = F.when(F.min("root") == F.max("root"), F.min("root")).otherwise(
        _MIXED
    )
    cell_roots = entries.groupBy("value", F.col("cell").alias("host")).agg(
        root_or_mixed.alias("theirs")
    )
    matches = entries.join(cell_roots, "value").filter("cell < host AND root != theirs")
    cross_cell_probes = (
        matches.groupBy("node", "load", "meetings", "host")
        .count()
        .filter("count >= meetings")
    )
    same_cell_probes = nodes.filter(F.col("cell.owner") == _MIXED).select(
        "node", "load", "cell"
    )
    probes = stage(
        same_cell_probes.union(cross_cell_probes.select("node", "load", "host")),
        "guests",
    )
    return _assign_tiles(nodes, probes)


def _assign_tiles(nodes: DataFrame, probes: DataFrame) -> DataFrame:
    """Create a tile for each combination of a cell's node blocks and its probe blocks."""
    tagged_nodes = probes.select("node", "cell", F.lit(True).alias("is_guest"))
    tagged_nodes = tagged_nodes.union(nodes.select("node", "cell", F.lit(False)))
    is_probe = F.col("is_guest")
    block_counts = (F.col("blocks"), F.ceil("cell.total").cast("bigint"))
    block_id = F.pmod(
        F.xxhash64("node"), F.when(is_probe, block_counts[0]).otherwise(block_counts[1])
    )
    other_block_ids = F.sequence(
        F.lit(0), F.when(is_probe, block_counts[1]).otherwise(block_counts[0]) - 1
    )
    block_pair = F.when(is_probe, F.array(block_id, "other")).otherwise(
        F.array("other", block_id)
    )
    assignments = skew_aware_join(
        tagged_nodes, probes.groupBy("cell").agg(_block_count()), "cell"
    )
    assignments = assignments.withColumn("other", F.explode(other_block_ids))
    return assignments.select(
        F.xxhash64("cell", block_pair).alias("tile"), "node"
    ).distinct()


def _assign_cells(postings: DataFrame) -> DataFrame:
    """Assign each indexed node to a ``cell``. Cells are ordered by ``total`` load first."""
    longest_list = F.max(F.struct("members", "value"))["value"].alias("home")
    nodes = postings.groupBy("node", "root", "load", "meetings").agg(longest_list)
    component_flags = nodes.groupBy("root").agg((F.sum("load") >= 1).alias("is_large"))
    owner = F.when(F.col("is_large"), F.col("root")).otherwise(_MIXED)
    nodes = skew_aware_join(nodes, component_flags, "root").withColumn("owner", owner)
    cell_loads = nodes.groupBy("home", "owner").agg(F.sum("load").alias("total"))
    return skew_aware_join(nodes, cell_loads, "home", "owner").select(
        "node",
        "root",
        "load",
        "meetings",
        F.struct("total", "home", "owner").alias("cell"),
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Cluster each tile by exact Jaccard similarity; link nodes to their cluster's first node."""
    shingle_words = settings.shingle_words
    threshold = settings.exact_threshold

    def cluster_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        block = TextBlock({}, *flatten_binary_array(tile["text"].combine_chunks()))
        roots = nodes[shingles.cluster_by_jaccard(block, shingle_words, threshold)]
        return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)

    return (
        tiles.join(texts, "node")
        .groupBy("tile")
        .applyInArrow(cluster_tile, "node bigint, root bigint")
    )


def _block_count() -> Column:
    return F.ceil(F.sum("load")).cast("bigint").alias("blocks")


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
