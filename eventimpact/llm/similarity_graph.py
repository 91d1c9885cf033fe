"""Cluster distinct shingle sets into connected components by similarity, avoiding all-pairs joins on large groups.

Sets whose sketches contain the same hash form a posting list, and matching sets co-occur in many lists.

1. Compare each set with the most frequent leader of its posting lists. This connects a near-duplicate cluster of
   any size with one comparison per member. Later steps skip pairs that are already connected.
2. Generate candidate pairs from short posting lists.
3. Long posting lists come from boilerplate. A set is *crowded* if it is in so many of them that it might share no
   short list with a match. Run an exact search on these sets, using the rarest shingles of their full sets (prefix and
   positional filtering: Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
4. Where even the lists of rare shingles remain long and unconnected, compare their sets in bulk with ``set_blocks``.

A candidate pair becomes an edge only after passing both the sketch filter and an exact similarity check on its texts.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventimpact.llm.batches import map_texts
from eventimpact.llm.corpus import measured
from eventimpact.llm.set_blocks import find_spanning_edges
from eventimpact.llm.shingles import Similarity
from eventimpact.operators.components import connected_components
from eventimpact.operators.joins import join_in_buckets
from eventimpact.scratch import materialize

SHORT_POSTING_LIST_SIZE = 16


def find_similarity_components(
    sets: DataFrame, texts: DataFrame, similarity: Similarity, short_list_size: int
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has at least one match.

    ``sets`` is a materialized table of ``node``, ``text_hash``, ``size`` and ``sketch``. ``texts`` holds each set's
    ``node``, ``text_hash`` and ``text``. ``short_list_size`` is the maximum length of a short posting list; it
    controls how work is split between the steps and does not affect the result.
    """
    postings = _get_shared_postings(
        sets.select("node", "size", F.explode("sketch").alias("value"))
    )
    has_min_overlap = F.col("lists") >= similarity.needed_overlap(F.col("size"))
    candidates = materialize(
        postings.groupBy("node", "size")
        .agg(
            F.count("*").alias("lists"),
            F.mode(F.nullif("leader", "node"), deterministic=True).alias("leader"),
        )
        .filter(has_min_overlap),
        "suspects",
    )
    candidate_texts = texts.join(
        measured(candidates.select("node")), "node", "left_semi"
    )
    node_data = candidate_texts.join(sets, ["node", "text_hash"]).select(
        "node", "size", "sketch", "text"
    )
    graph = _SimilarityGraph(
        materialize(node_data.dropDuplicates(["node"]), "suspect-texts"), similarity
    )
    graph.try_pairs(candidates.selectExpr("node AS a", "leader AS b"))

    short_postings = postings.filter(F.col("length") <= short_list_size)
    graph.try_pairs(
        _generate_candidate_pairs(
            graph.label(short_postings.join(candidates, "node", "left_semi"))
        )
    )

    long_postings = postings.filter(F.col("length") > short_list_size)
    long_list_nodes = (
        long_postings.groupBy("node", "size")
        .agg(F.count("*").alias("lists"))
        .filter(has_min_overlap)
    )
    _link_long_posting_lists(
        graph, long_list_nodes.select("node"), similarity, short_list_size
    )
    return graph.components


class _SimilarityGraph:
    """Tracks the connected components of the edges verified so far."""

    def __init__(self, node_data: DataFrame, similarity: Similarity):
        self.evidence = node_data
        self.components = node_data.selectExpr("node", "node AS component").limit(0)
        self._similarity = similarity

    def label(self, df: DataFrame) -> DataFrame:
        """Add the current ``component`` of each ``node``, defaulting to the node's own id."""
        return df.join(self.components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )

    def try_pairs(self, pairs: DataFrame) -> None:
        """Verify candidate pairs ``(a, b)`` and merge the components of matches. The join key ``b`` may be skewed."""
        pairs = materialize(pairs.filter("a != b").distinct(), "candidates")
        if pairs.isEmpty():
            return
        sketch_filter = self._similarity.may_link(F.col("sketch_a"), F.col("sketch_b"))
        likely_pairs = materialize(
            self._with("sketch", pairs).filter(sketch_filter).select("a", "b"),
            "likely-pairs",
        )
        matches = self._with("text", likely_pairs).mapInArrow(
            partial(_verify_candidate_pairs, self._similarity), "a bigint, b bigint"
        )
        edges = matches.union(self.components.filter("node != component"))
        self.components = materialize(connected_components(edges), "linked-sets")

    def _with(self, column: str, pairs: DataFrame) -> DataFrame:
        a_df, b_df = (
            self.evidence.select("node", column).toDF(side, f"{column}_{side}")
            for side in "ab"
        )
        return join_in_buckets(pairs, b_df, ["b"], how="inner", salt_hot=True).join(
            a_df, "a"
        )


def _verify_candidate_pairs(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_texts, right_texts = (
            batch[name].cast(pa.large_binary()) for name in ("text_a", "text_b")
        )
        is_match = [
            similarity.links(left.as_py(), right.as_py())
            for left, right in zip(left_texts, right_texts)
        ]
        yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))


def _get_shared_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of values shared by multiple nodes, with each list's ``length`` and ``leader``."""
    list_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"), F.min("node").alias("leader")
    )
    return _join_posting_lists(postings, list_stats.filter("length > 1"))


def _join_posting_lists(
    postings: DataFrame, list_stats: DataFrame, condition: str = "true"
) -> DataFrame:
    return materialize(
        join_in_buckets(
            postings, list_stats, ["value"], condition, how="inner", salt_hot=True
        ),
        "postings",
    )


def _generate_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Return cross-component pairs from posting lists of bounded length. Identical lists are deduplicated first."""
    return (
        postings.groupBy("value")
        .agg(
            F.sort_array(F.collect_list(F.struct("component", "node"))).alias("members")
        )
        .filter("members[0].component != element_at(members, -1).component")
        .select("members")
        .distinct()
        .selectExpr("explode(members) AS one", "members")
        .selectExpr(
            "one.node AS a",
            "explode(filter(members, other -> other.component < one.component).node) AS b",
        )
    )


def _link_long_posting_lists(
    graph: _SimilarityGraph,
    nodes: DataFrame,
    similarity: Similarity,
    short_list_size: int,
) -> None:
    texts = graph.evidence.join(nodes, "node", "left_semi").select(
        "node", "size", "text"
    )
    full_sets = map_texts(
        texts, "shingles array<bigint>", lambda: similarity.shingle_lists
    ).drop("text")
    full_sets = materialize(full_sets, "crowded-sets")
    if full_sets.isEmpty():
        return
    postings = _get_unresolved_postings(
        graph, _build_prefix_postings(full_sets, similarity.percent)
    )
    if postings.isEmpty():
        return
    graph.try_pairs(
        postings.filter("component != leader_component").selectExpr(
            "node AS a", "leader AS b"
        )
    )

    postings = _get_unresolved_postings(
        graph, postings.select("value", "node", "size", "reach")
    )
    pairs = _generate_candidate_pairs(
        postings.filter(F.col("length") <= short_list_size)
    )
    long_list_edges = postings.filter(F.col("length") > short_list_size).selectExpr(
        "node AS a", "leader AS b"
    )
    if not long_list_edges.isEmpty():
        groups = connected_components(long_list_edges).toDF("node", "group")
        grouped_sets = materialize(
            graph.label(full_sets.join(groups, "node")), "grouped-sets"
        )
        pairs = pairs.union(
            find_spanning_edges(grouped_sets, similarity.percent, short_list_size)
        )
    graph.try_pairs(pairs)


def _build_prefix_postings(full_sets: DataFrame, percent: int) -> DataFrame:
    """Return postings for each set's prefix: the shingles that could be the rarest one shared with a match.

    Such a match can share only that shingle and more frequent ones, so ``reach`` is an upper bound on its size.
    """
    shared_postings = _get_shared_postings(
        full_sets.select("node", "size", F.explode("shingles").alias("value"))
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("length"), "value")
    return (
        shared_postings.withColumn(
            "most_common", F.row_number().over(frequency_window).cast("bigint")
        )
        .filter(f"100 * most_common >= {percent} * size")
        .selectExpr(
            "value",
            "node",
            "size",
            f"most_common * {100 + percent} DIV {percent} - size AS reach",
        )
    )


def _get_unresolved_postings(graph: _SimilarityGraph, postings: DataFrame) -> DataFrame:
    """Return postings that could still merge two components. Each list's ``leader`` maximizes ``reach - size``."""
    labelled_postings = materialize(graph.label(postings), "postings")
    list_stats = labelled_postings.groupBy("value").agg(
        F.expr("max(struct(reach - size, node, component)) AS best"),
        F.expr("min(component) != max(component) AS is_open"),
        F.count("*").alias("length"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    list_stats = list_stats.filter("is_open").selectExpr(
        "value",
        "length",
        "least_size",
        "most_reach",
        "best.node AS leader",
        "best.component AS leader_component",
    )
    return _join_posting_lists(
        labelled_postings, list_stats, "size <= most_reach AND least_size <= reach"
    )
