"""Cluster near-duplicates using DartMinHash signatures, LSH banding and exact verification.

Two texts *match* if the weighted Jaccard similarity of their word shingles meets the threshold.
A *cluster* is a connected component of the graph whose edges are matches. Exact duplicates are
collapsed first. Texts that agree in a signature band share a *bucket*. Only those are compared,
always on their full shingles, so there are no false positives.

Buckets are never expanded into all pairs or truncated. Each member is compared with the bucket's
most central member, the *leader*, which is then removed. This resolves near-duplicate groups of any
size. Texts in buckets that still span several clusters are rebucketed by their rarest shingles
(prefix filtering): matching texts must share one of these, early enough in frequency order to reach
the required overlap (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection", 2008). This prunes texts that only quote the same passage. Leaders are then selected
from the remaining members until every bucket contains one cluster, so no match between texts that
agree in a band is missed.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
)

from tillcast.llm.batches import apply_to_texts
from tillcast.llm.components import connected_components
from tillcast.llm.darts import hash_bands, compute_signatures, hash_shingles
from tillcast.llm.expressions import text_hash_key
from tillcast.llm.lookups import LookupTable, materialize_lookup
from tillcast.operators.skew import HOT_KEY_ROWS, first_per_key, salted_join
from tillcast.sources.scratch import stage

# Leaders per bucket grow by this factor each pass, up to Spark's limit for map-side top-k.
_MORE_LEADERS, _MOST_LEADERS = 16, 512

# Prevents rounding error from rejecting a similarity exactly at the threshold.
_FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding settings for near-duplicate detection.

    With the defaults, the probability that a pair shares no bucket is 1 in 20,000 at the
    threshold, and 1 in two million at similarity 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the text's total shingle `weight` and its LSH `buckets`."""

        def sketch_batch(texts: pa.Array) -> pa.Array:
            shingles = hash_shingles(texts, self.shingle_words)
            buckets = hash_bands(
                compute_signatures(shingles, self.bands * self.band_rows), self.bands
            )
            fields = [shingles.value_lengths(), buckets]
            return pa.StructArray.from_arrays(fields, ["weight", "buckets"])

        return apply_to_texts(
            text, lambda: sketch_batch, "struct<weight: int, buckets: array<long>>"
        )

    def shingles(self, text: Column | str) -> Column:
        """Return hashes of the text's numbered shingle occurrences, one per unit of weight."""
        return apply_to_texts(
            text,
            lambda: lambda texts: hash_shingles(texts, self.shingle_words),
            "array<long>",
        )

    def is_reached(
        self, overlap: Column, weight: Column, other_weight: Column
    ) -> Column:
        """Return whether texts with these weights and overlap meet the Jaccard threshold."""
        return overlap >= (self.threshold - _FLOAT_TOLERANCE) * (
            weight - overlap + other_weight
        )


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id` and `class_id` (the smallest ID in the cluster) for every row.

    Matching ignores case and spacing. A text shorter than one shingle matches only its exact
    duplicates, and all null, empty and blank texts form one cluster. Rows are clustered by text,
    even if their IDs are null or duplicated. Other columns are ignored.
    """
    rows = documents.select("doc_id", text_hash_key().alias("key"))
    clustered = _find_duplicate_clusters(documents, config).attach(rows, "key", "left")
    return clustered.select("doc_id", coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per `cluster_near_duplicates` cluster, choosing the smallest ID."""
    rows = documents.select(struct("*").alias("row"), text_hash_key().alias("key"))
    clusters = _find_duplicate_clusters(documents, config)
    min_id_rows = clusters.attach(rows, "key").filter(
        col("row.doc_id").eqNullSafe(col("class_id"))
    )
    representatives = first_per_key(min_id_rows, ["component"], ["key"]).select("row.*")
    return (
        clusters.attach(rows, "key", "left_anti").select("row.*").union(representatives)
    )


def _find_duplicate_clusters(
    documents: DataFrame, config: SimilarityConfig
) -> LookupTable:
    """Return `key`, `component` and `class_id` for texts in clusters with more than one row."""
    rows = documents.select("doc_id", "text", text_hash_key().alias("key"))
    sketches = (
        rows.select("doc_id", "key", config.sketch("text").alias("sketch"))
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            first("sketch").alias("sketch"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    with ExitStack() as stack:
        enter_context = stack.enter_context
        sketches = enter_context(stage(sketches, "sketches")).rows
        components = _BucketLinker(config, enter_context).components(sketches, rows)
        duplicates = (
            components.attach(sketches, "node", "left")
            .filter((col("copies") > 1) | col("component").isNotNull())
            .select("key", "doc_id", coalesce("component", "node").alias("component"))
        )
        cluster_ids = duplicates.groupBy("component").agg(
            F.min("doc_id").alias("class_id")
        )
        clusters = enter_context(materialize_lookup(cluster_ids, "class-names")).attach(
            duplicates.drop("doc_id"), "component"
        )
        return materialize_lookup(clusters, "classes")


@dataclass(frozen=True)
class _BucketLinker:
    """Resolves LSH buckets into connected components of matching texts.

    `hold` keeps a scratch table alive until the clusters are written.

    A member is a `node` in a `bucket`, with its `weight`, `group` (its current component), `reach`
    (an upper bound on its overlap with any match that this bucket must find) and `rank`.
    """

    likeness: SimilarityConfig
    hold: Callable

    def components(self, sketches: DataFrame, rows: DataFrame) -> LookupTable:
        members = self._members(sketches)
        candidates = self.hold(
            materialize_lookup(members.select("key", "node").distinct(), "candidates")
        )
        shingles = (
            candidates.attach(rows, "key")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        shingles = shingles.select(
            "node", self.likeness.shingles("text").alias("shingles")
        )
        shingles = self.hold(stage(shingles, "shingles")).rows

        leaders = self._leaders(members, 1)
        components, remaining = self._follow(
            leaders, members.drop("key"), shingles, None
        )
        members = self._undecided(
            self._by_rare_shingles(self._undecided(remaining), shingles)
        )
        count = _MORE_LEADERS
        # A bucket's central group needs no leaders: it is compared with those of the other groups.
        while leaders := self._leaders(members.filter("rank.is_outsider"), count):
            components, remaining = self._follow(leaders, members, shingles, components)
            members = self._undecided(remaining)
            count = min(_MOST_LEADERS, _MORE_LEADERS * count)
        return components

    def _members(self, sketches: DataFrame) -> DataFrame:
        """Return members of multi-text buckets, ranked by the total size of their buckets."""
        members = sketches.select(
            "key", "node", "sketch.weight", explode("sketch.buckets").alias("bucket")
        )
        bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
        members = self.hold(materialize_lookup(bucket_sizes, "shared-buckets")).attach(
            members, "bucket"
        )
        centrality = F.sum("count").over(Window.partitionBy("node"))
        rank = struct(
            lit(True).alias("is_outsider"), centrality.alias("company"), "node"
        )
        members = members.withColumns(
            {"group": col("node"), "reach": col("weight"), "rank": rank}
        )
        return self.hold(stage(members.drop("count"), "members")).rows

    def _leaders(self, members: DataFrame, count: int) -> LookupTable:
        row_number = F.row_number().over(
            Window.partitionBy("bucket").orderBy(desc("rank"))
        )
        top_members = members.withColumn("place", row_number).filter(
            col("place") <= count
        )
        leaders = top_members.groupBy("bucket").agg(
            collect_list(struct("rank", "group", "weight", "reach")).alias("leaders"),
            struct(
                F.min("rank").alias("rank"),
                F.min("weight").alias("weight"),
                F.max("reach").alias("reach"),
            ).alias("extremes"),
        )
        return self.hold(materialize_lookup(leaders, "leaders"))

    def _follow(
        self,
        leaders: LookupTable,
        members: DataFrame,
        shingles: DataFrame,
        prev_components: LookupTable | None,
    ) -> tuple[LookupTable, DataFrame]:
        """Return the components updated with the leaders' edges, and the non-leader members."""
        with_leaders = leaders.attach(members, "bucket")
        edges = self._links(with_leaders, shingles)
        components = self.hold(
            connected_components(
                edges.union(prev_components.rows) if prev_components else edges
            )
        )
        remaining = with_leaders.filter(col("rank") < col("extremes.rank")).drop(
            "leaders", "extremes"
        )
        remaining = components.attach(remaining, "node", "left")
        group = coalesce("component", "node")
        return components, remaining.withColumn("group", group).drop("component")

    def _links(self, with_leaders: DataFrame, shingles: DataFrame) -> DataFrame:
        """Return verified edges between members and higher-ranked leaders in other groups."""

        def may_match(other: Column) -> Column:
            max_overlap = least("reach", other.reach)
            return self.likeness.is_reached(max_overlap, col("weight"), other.weight)

        leader = col("leader")
        pairs = (
            with_leaders.filter(may_match(col("extremes")))
            .withColumn("leader", explode("leaders"))
            .filter((col("rank") < leader["rank"]) & (col("group") != leader.group))
            .filter(may_match(leader))
            .select(col("node").alias("member"), "leader.rank.node")
        )
        pairs = self.hold(materialize_lookup(pairs.distinct(), "pairs"))
        leader_shingles, member_shingles = (
            pairs.screen(shingles.toDF(*columns), columns[0])
            .filter("may_match")
            .drop("may_match")
            for columns in (("node", "shingles"), ("member", "own"))
        )
        join = salted_join if len(pairs) > HOT_KEY_ROWS else DataFrame.join
        joined = join(pairs.rows, leader_shingles, "node", "inner").join(
            member_shingles, "member"
        )
        overlap = size(array_intersect("own", "shingles"))
        is_match = self.likeness.is_reached(overlap, size("own"), size("shingles"))
        return joined.filter(is_match).select("member", "node")

    def _undecided(self, members: DataFrame) -> DataFrame:
        """Return the members that could still match another group in their bucket."""
        mixed_buckets = (
            members.groupBy("bucket")
            .agg(
                (F.min("group") != F.max("group")).alias("is_mixed"),
                F.min("weight").alias("lightest"),
                max_by("group", struct("rank.company", "node")).alias("central"),
            )
            .filter("is_mixed")
            .drop("is_mixed")
        )
        members = self.hold(materialize_lookup(mixed_buckets, "mixed-buckets")).attach(
            members, "bucket"
        )
        best_case_weight = greatest("lightest", "reach")
        may_match = self.likeness.is_reached(
            col("reach"), col("weight"), best_case_weight
        )
        rank = col("rank").withField("is_outsider", col("group") != col("central"))
        members = (
            members.filter(may_match)
            .withColumn("rank", rank)
            .drop("lightest", "central")
        )
        return self.hold(stage(members, "members")).rows

    def _by_rare_shingles(self, members: DataFrame, shingles: DataFrame) -> DataFrame:
        """Rebucket nodes by each shingle that could be the rarest one shared with a match.

        The overlap of such a match is limited to that shingle and the node's more frequent ones.
        """
        nodes = members.select("node", "weight", "group", "rank").dropDuplicates(
            ["node"]
        )
        nodes = self.hold(materialize_lookup(nodes, "open-nodes"))
        node_shingles = nodes.attach(shingles, "node").withColumn(
            "bucket", explode("shingles")
        )
        frequencies = (
            node_shingles.groupBy("bucket")
            .agg(
                (F.min("group") != F.max("group")).alias("is_mixed"),
                F.count("*").alias("uses"),
            )
            .filter("is_mixed")
            .drop("is_mixed")
        )
        frequencies = self.hold(materialize_lookup(frequencies, "shared-shingles"))
        frequency_window = Window.partitionBy("node").orderBy(desc("uses"), "bucket")
        max_overlap = col("reach")
        buckets = (
            frequencies.attach(node_shingles.select("node", "bucket"), "bucket")
            .withColumn("reach", F.row_number().over(frequency_window))
            .drop("uses")
        )
        is_in_prefix = self.likeness.is_reached(max_overlap, col("weight"), max_overlap)
        members = nodes.attach(buckets, "node").filter(is_in_prefix)
        return self.hold(stage(members, "members")).rows
