"""Exact near-duplicate clustering with a grouped prefix-filtering join (Bouros, Ge and Mamoulis, 2012).

1. Deduplicate documents with identical shingle sets, and prune those that overlap too little with the rest
   of the corpus to have any match.
2. Sort each remaining document's shingles by ascending frequency. Two similar sets must share a prefix shingle.
3. Group documents by prefix and set size. Join the groups on prefix shingles, apply size and positional filters,
   then expand them into candidate document pairs and verify their Jaccard similarity.

Step 3 is iterative. Each document is first compared only with the most central document of its group and of each
prefix shingle, which connects large near-duplicate clusters in linear time. While many cross-component pairs remain,
each round verifies a growing random sample of them. The final round verifies all remaining cross-component pairs,
so no edge that would merge components is missed, and pairs within a component are never enumerated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions.batches import Columns
from flowsift.llm.batches import (
    RaggedArray,
    add_batch_columns,
    lengths_to_offsets,
    concat_ranges,
)
from flowsift.llm.components import connected_components, add_component_ids
from flowsift.llm.shingles import hash_shingle_sets, build_shingle_sets
from flowsift.llm.tables import (
    document_id,
    select_id_and_text,
    prepare_for_skew_join,
    materialize,
    unused_column_name,
    semi_join_ids,
    anti_join_ids,
)
from flowsift.operators.ordering import uniform

# Fraction of each set the prefilter reads beyond its prefix. Higher values prune more documents but shuffle more data.
PREFILTER_MARGIN = Fraction(1, 12)
CELLS_PER_BLOCK = 256
PARTNER_GROWTH_FACTOR = 8


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return ``ceil(fraction * size)`` using integer arithmetic."""
    return F.call_function(
        "div",
        size * fraction.numerator + fraction.denominator - 1,
        F.lit(fraction.denominator),
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    width: int
    threshold: Fraction

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Compute each text's shingle set size, set digest, and ``probe`` (its smallest shingle hashes)."""
        width, threshold = self.width, self.threshold

        def sketch_batch(batch: pa.Array) -> Columns:
            sets = build_shingle_sets(batch, width)
            max_unmatched = (
                sets.lengths * (1 - threshold).numerator // threshold.denominator
            )
            margin = -(
                -sets.lengths
                * PREFILTER_MARGIN.numerator
                // PREFILTER_MARGIN.denominator
            )
            lengths = np.minimum(sets.lengths, max_unmatched + margin)
            probes = RaggedArray(
                sets.values[concat_ranges(sets.offsets[:-1], lengths)],
                lengths_to_offsets(lengths),
            )
            return {
                "size": sets.lengths,
                "digest": hash_shingle_sets(sets),
                "n_probed": lengths,
                "probe": probes.to_lists(),
            }

        schema = "size long, digest binary, n_probed long, probe array<long>"
        return add_batch_columns(texts, F.col("text"), sketch_batch, schema).drop(
            "text"
        )

    def screen(self, sketches: DataFrame, representatives: DataFrame) -> DataFrame:
        """Return the IDs of the representatives that may have a near duplicate.

        A probe's length is the maximum number of shingles that a similar set could be missing, plus a margin.
        The probes of two similar sets therefore overlap by at least the smaller of their margins.
        """
        probes = semi_join_ids(sketches, representatives)
        by_shingle = probes.select(
            "doc_id", F.explode("probe").alias("shingle")
        ).groupBy("shingle")
        unshared = by_shingle.agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
        ).where("doc_id = last")
        with_counts = representatives.join(
            unshared.groupBy("doc_id").count(), "doc_id", "left"
        )
        min_overlap = _ceil_fraction(
            _ceil_fraction(F.col("size"), self.threshold), PREFILTER_MARGIN
        )
        return with_counts.where(
            F.col("n_probed") - F.coalesce("count", F.lit(0)) >= min_overlap
        ).select("doc_id")

    def sets(self, texts: DataFrame) -> DataFrame:
        width = self.width

        def shingle_batch(batch: pa.Array) -> Columns:
            sets = build_shingle_sets(batch, width)
            return {"size": sets.lengths, "shingles": sets.to_lists()}

        return add_batch_columns(
            texts, F.col("text"), shingle_batch, "size long, shingles array<long>"
        ).drop("text")

    def members(self, sets: DataFrame) -> DataFrame:
        """Compute each set's ``group`` and ``prefix``. Shingles unique to one set sort first and are omitted.

        ``centrality`` is the set's mean shingle frequency, which is highest for the source of many near duplicates.
        """
        shingles = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
        shared = (
            shingles.groupBy("shingle")
            .agg(F.count("*").alias("frequency"))
            .where("frequency > 1")
        )
        sorted_shingles = F.sort_array(
            F.collect_list(F.struct("frequency", "shingle"))
        ).alias("ordered")
        by_doc = shingles.join(prepare_for_skew_join(shared), "shingle").groupBy(
            "doc_id", "size"
        )
        sorted_sets = by_doc.agg(sorted_shingles, F.sum("frequency").alias("total"))
        prefix_length = (
            F.size("ordered") - _ceil_fraction(F.col("size"), self.threshold) + 1
        ).cast("int")
        prefixes = sorted_sets.where(prefix_length > 0).select(
            "doc_id",
            "size",
            (F.col("total") / F.col("size")).alias("centrality"),
            F.size("ordered").alias("n_shared"),
            F.slice("ordered", 1, prefix_length).alias("prefix"),
        )
        return prefixes.withColumn("group", F.xxhash64("size", "prefix"))

    def may_link(
        self, size_a: str, remaining_a: str, size_b: str, remaining_b: str
    ) -> Column:
        """Positional filter: check that enough shingles remain from the first common one to reach the threshold."""
        return self._suffices(
            F.least(remaining_a, remaining_b), F.col(size_a) + F.col(size_b)
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator) >= total_size * numerator
        )

    def star_pairs(self, members: DataFrame) -> DataFrame:
        """Pair each member with the leaders of its own group and of the most central group per prefix shingle."""
        leader = F.max(F.struct("centrality", "doc_id")).alias("leader")
        groups = members.groupBy("group", "size", "n_shared", "prefix").agg(leader)
        postings = _build_prefix_postings(groups, "group", "leader")
        centres = postings.groupBy("shingle").agg(
            F.max(F.struct("leader", "size", "rest")).alias("centre")
        )
        joined = postings.join(prepare_for_skew_join(centres), "shingle")
        candidates = joined.where(
            self.may_link("size", "rest", "centre.size", "centre.rest")
        )
        group_leaders = (
            groups.select("group", "leader")
            .union(candidates.select("group", "centre.leader"))
            .distinct()
        )
        pairs = members.join(prepare_for_skew_join(group_leaders), "group")
        return pairs.selectExpr("doc_id AS a", "leader.doc_id AS b").where("a != b")

    def index(self, postings: DataFrame) -> DataFrame:
        """Return postings in the shorter indexing prefix, where a pair's smaller set must have the common shingle."""
        return postings.where(self.may_link("size", "rest", "size", "rest")).select(
            "shingle",
            F.col("cell.component_id").alias("other_class"),
            F.pmod(
                F.xxhash64("cell"), F.ceil(F.col("frequency") / CELLS_PER_BLOCK)
            ).alias("block"),
            F.struct("cell", "size", "rest", "n_members", "draw").alias("other"),
        )

    def visits(self, postings: DataFrame) -> DataFrame:
        """Join each posting to the other components on its shingle, pruning by per-component summary statistics."""
        by_component = self.index(postings).groupBy("shingle", "other_class")
        component_stats = by_component.agg(
            F.min("other.size").alias("least_size"),
            F.max("other.rest").alias("most_rest"),
            F.sum("other.n_members").alias("n_others"),
        )
        return postings.join(prepare_for_skew_join(component_stats), "shingle").where(
            (F.col("cell.component_id") != F.col("other_class"))
            & (F.col("least_size") <= F.col("size"))
            & self.may_link("size", "rest", "least_size", "most_rest")
        )

    def pairs(
        self, members: DataFrame, lookups: DataFrame, sample_size: float
    ) -> DataFrame:
        """Return candidate pairs that pass the filters, sampling about ``sample_size`` documents per shingle."""
        blocks = F.sequence(F.lit(0), F.ceil(F.col("frequency") / CELLS_PER_BLOCK) - 1)
        index = self.index(_build_cell_postings(members))
        joined = lookups.withColumn("block", F.explode(blocks)).join(
            index, ["shingle", "other_class", "block"]
        )
        filtered = joined.where(
            (F.col("other.size") <= F.col("size"))
            & (F.col("other.draw") * F.col("frequency") < sample_size)
            & self.may_link("size", "rest", "other.size", "other.rest")
        )
        cell_pairs = filtered.groupBy("cell", F.col("other.cell").alias("other")).agg(
            F.min("frequency").alias("frequency")
        )
        candidates = prepare_for_skew_join(cell_pairs).join(
            members.selectExpr("cell AS other", "doc_id AS b", "draw"), "other"
        )
        sampled = candidates.where(F.col("draw") * F.col("frequency") < sample_size)
        return sampled.join(members.selectExpr("cell", "doc_id AS a"), "cell").select(
            "a", "b"
        )

    def verify(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(
                sets.selectExpr(f"doc_id AS {side}", f"shingles AS set_{side}"), side
            )
        overlap = F.size(F.array_intersect("set_a", "set_b"))
        return pairs.where(
            self._suffices(overlap, F.size("set_a").cast("long") + F.size("set_b"))
        ).select("a", "b")

    def components(self, sets: DataFrame) -> DataFrame:
        members = materialize(self.members(sets))
        components = connected_components(self.verify(self.star_pairs(members), sets))
        sample_size = 1.0
        while sample_size < math.inf:
            cell_members = materialize(_assign_cells(members, components))
            lookups = materialize(self.visits(_build_cell_postings(cell_members)))
            if not (
                estimated_pairs := lookups.agg(
                    F.sum(F.col("n_members").cast("double") * F.col("n_others"))
                ).first()[0]
            ):
                break
            sample_size *= PARTNER_GROWTH_FACTOR
            if estimated_pairs <= PARTNER_GROWTH_FACTOR * sample_size * members.count():
                sample_size = math.inf
            edges = materialize(
                self.verify(self.pairs(cell_members, lookups, sample_size), sets)
            )
            if not edges.isEmpty():
                components = connected_components(edges.union(components))
        return components


def _build_prefix_postings(groups: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode prefixes into one row per shingle. ``rest`` counts the shingles from it to the end of the sorted set."""
    exploded = groups.select(
        *extra_cols, "size", "n_shared", F.posexplode("prefix").alias("place", "entry")
    )
    return exploded.select(
        *extra_cols,
        "size",
        (F.col("n_shared") - F.col("place")).alias("rest"),
        "entry.*",
    )


def _assign_cells(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``cell``, a (group, component) key, and ``draw``, a hash-based uniform value used for sampling."""
    new_columns = {
        "cell": F.struct("group", "component_id"),
        "draw": uniform(F.xxhash64("doc_id")),
    }
    return add_component_ids(members, "doc_id", components).withColumns(new_columns)


def _build_cell_postings(members: DataFrame) -> DataFrame:
    by_cell = members.groupBy("cell", "size", "n_shared", "prefix")
    cell_stats = by_cell.agg(
        F.count("*").alias("n_members"), F.min("draw").alias("draw")
    )
    return _build_prefix_postings(cell_stats, "cell", "n_members", "draw")


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_rows`` (the input row count) for each document ID.

    Two documents are connected if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``. ``component_id`` is the smallest document ID in the connected component. Texts without words
    never match, not even each other. Shingles are compared by their 64-bit hashes.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive and the threshold above 0 and at most 1"
        )
    similarity_join = _SimilarityJoin(
        width, Fraction(threshold).limit_denominator(10**6)
    )
    texts = select_id_and_text(docs)
    sketches = materialize(similarity_join.sketches(texts))
    by_digest = sketches.where("size > 0").groupBy("digest", "size", "n_probed")
    representatives = materialize(by_digest.agg(F.min("doc_id").alias("doc_id")))
    candidates = semi_join_ids(
        texts, materialize(similarity_join.screen(sketches, representatives))
    )
    components = similarity_join.components(
        materialize(similarity_join.sets(candidates).dropDuplicates(["doc_id"]))
    )

    digest_components = add_component_ids(representatives, "doc_id", components).select(
        "digest", "component_id"
    )
    by_doc = sketches.join(digest_components, "digest", "left").groupBy("doc_id")
    return by_doc.agg(
        F.max("size").alias("n_shingles"),
        F.min(F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.count("*").alias("n_rows"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest document ID and preserving all columns."""
    clusters = cluster_near_duplicates(docs, width, threshold)
    duplicates = materialize(clusters.where("doc_id != component_id OR n_rows > 1"))
    unique_docs = anti_join_ids(docs, duplicates)
    repeated_ids = duplicates.where("doc_id = component_id")
    if repeated_ids.isEmpty():
        return unique_docs
    key_col = unused_column_name(docs)
    return unique_docs.union(
        semi_join_ids(docs, repeated_ids)
        .withColumn(key_col, document_id())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
