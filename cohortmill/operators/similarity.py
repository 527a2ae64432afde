"""Exact Jaccard similarity self-join using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

With each set's elements sorted by ascending frequency, two similar sets must share an element in
their prefixes. Candidates can therefore be joined on rare elements without missing any pair. When
even the prefix elements are frequent, as with a gene panel, element pairs are the join keys.
Identical sets are first deduplicated into one *family*, identified by a 128-bit fingerprint. Sets
stay exploded into rows throughout, so no single task has to hold a very large set.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.graph import with_components
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import checkpoint, write_scratch
from cohortmill.operators.ordering import with_running_aggregates
from cohortmill.session import get_shuffle_partitions

HOT_KEY_THRESHOLD = 64
# Frequent elements are paired within hash buckets (classes), one per this much required overlap.
_OVERLAP_PER_CLASS = 6


class SimilarSets:
    """Similarity join over ``members``, a table of ``owner`` and ``element`` (duplicates allowed).

    ``owners`` lists the owners of at least ``min_size`` elements, with ``size`` and ``family``.
    Elements in more than ``common_from`` families count as frequent; this only affects performance.
    """

    def __init__(
        self,
        members: DataFrame,
        threshold: Fraction,
        min_size: int = 1,
        common_from: int = HOT_KEY_THRESHOLD,
    ):
        self._part = threshold.numerator
        self._whole = threshold.denominator
        token_expr = "unhex(md5(to_json(struct(element)))) AS token"
        members = write_scratch(members.selectExpr("owner", token_expr).distinct())
        hash_exprs = (
            f"lpad(hex(bit_xor(xxhash64({seed}, token))), 16, '0')" for seed in (1, 2)
        )
        self.owners = Lookup.of(
            members.groupBy("owner")
            .agg(
                F.expr("count(*) AS size"),
                F.expr(f"{' || '.join(hash_exprs)} AS family"),
            )
            .where(f"size >= {min_size}")
        )
        representatives = self.owners.narrow(
            lambda df: df.groupBy("family", "size").agg(F.min("owner").alias("owner"))
        )
        tokens = representatives.join(members, ["owner"]).drop("owner")
        # Elements unique to one family cannot overlap; they only contribute to ``size``.
        shared_tokens = Lookup.of(tokens.groupBy("token").count().where("count > 1"))
        ranked_tokens = with_running_aggregates(
            shared_tokens.join(tokens, ["token"]),
            group=["family"],
            order=[F.desc("count"), "token"],
            sums={"remaining": F.lit(1)},
        )
        self._tokens = Lookup.of(ranked_tokens)

        # ``remaining`` is an upper bound on the overlap of two sets that first match on this key.
        num, denom = self._part, self._whole
        rare = self._tokens.rows.where(f"count <= {common_from}").drop("count")
        paired = self._paired(self._tokens.rows.where(f"count > {common_from}"))
        keys = checkpoint(
            rare.unionByName(paired).where(f"remaining * {denom} >= size * {num}")
        )
        shared_keys = Lookup.of(
            keys.groupBy("token").agg(F.expr("count(*) AS uses")).where("uses > 1")
        )
        keys = Lookup.of(shared_keys.join(keys, ["token"], uses="uses"))
        self._larger = keys.rows
        self._smaller = keys.where(f"remaining * {num + denom} >= size * {2 * num}")

    def candidates(self) -> DataFrame:
        """Return the family pairs that :meth:`pairs` verifies, one row per matching join key."""
        return self._candidates(self._larger, self._smaller)

    def pairs(self) -> DataFrame:
        """Return each similar pair once: ``owner_a`` < ``owner_b``, ``shared`` and ``jaccard``."""
        cross_family = self._verified(self.candidates())
        duplicates = (
            self.owners.rows.groupBy("family", "size").count().where("count > 1")
        )
        same_family = duplicates.selectExpr("family", "family", "size", "1D")
        owners = self.owners.select("family", "owner")
        owners_a, owners_b = (
            owners.renamed(family=f"family_{side}", owner=side) for side in "ab"
        )
        # Repartition by the first owner so a large family's pairs don't all land in one task.
        num_partitions = get_shuffle_partitions(cross_family.sparkSession)
        with_owner_a = owners_a.join(
            cross_family.union(same_family), ["family_a"], costly=True
        )
        return (
            owners_b.join(with_owner_a.repartition(num_partitions, "a"), ["family_b"])
            .where("family_a != family_b OR a < b")
            .selectExpr(
                "least(a, b) AS owner_a",
                "greatest(a, b) AS owner_b",
                "shared",
                "jaccard",
            )
        )

    def groups(self, hot_key_threshold: int = HOT_KEY_THRESHOLD) -> DataFrame:
        """Return ``owners`` with their connected ``component`` in the similarity graph.

        Many near-duplicates of one set would produce a quadratic number of mostly redundant edges.
        When more than ``hot_key_threshold`` families share a key, each is first compared with one
        representative, and then only with the families that are not already in its component.
        """
        hot_keys = Lookup.of(
            self._smaller.rows.groupBy("token")
            .agg(
                F.expr("count(*) AS count"),
                F.expr("min(struct(size, family)).family AS leader"),
            )
            .where(f"count > {hot_key_threshold}")
            .drop("count")
        )
        first_pass_keys = self._smaller.narrow(
            lambda df: hot_keys.join(df, ["token"], "left")
            .where("leader IS NULL OR leader = family")
            .drop("leader")
        )
        edges = self._links(self._candidates(self._larger, first_pass_keys))
        if hot_keys.size:
            edges = checkpoint(edges)
            edges = edges.union(
                self._links(self._unsettled_candidates(hot_keys, edges))
            )
        return with_components(self.owners.rows, "family", edges)

    def _paired(self, frequent_tokens: DataFrame) -> DataFrame:
        """Build join keys from pairs of frequent elements, for sets that share no rare element.

        Elements are hashed into k buckets, where k is a power of two determined by the smaller set.
        Two of the first k + 1 shared elements must share a bucket, so pairing within buckets is
        enough. Sets that can match on an overlap of one use k = 0 and single-element keys.
        """
        num, denom = self._part, self._whole

        def build_level_expr(size_expr: str) -> str:
            min_overlap = (
                f"(({size_expr}) * {2 * num} + {num + denom - 1}) div {num + denom}"
            )
            bit_length = f"length(bin(({min_overlap}) div {_OVERLAP_PER_CLASS}))"
            return f"if({min_overlap} < 2, 0, {bit_length})"

        min_match_size = f"(size * {num} + {denom - 1}) div {denom}"
        levels_expr = f"explode(sequence({build_level_expr(min_match_size)}, {build_level_expr('size')})) AS level"
        preceding_expr = "if(classes = 0, array(later), slice(members, 1, place))"
        return (
            frequent_tokens.selectExpr("*", levels_expr)
            .withColumn("classes", F.expr("shiftleft(1L, level) div 2"))
            .where(f"(remaining + classes) * {denom} >= size * {num}")
            .groupBy(
                "family", "size", "classes", F.expr("xxhash64(token) & (classes - 1)")
            )
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(remaining, token)), false) AS members"
                )
            )
            .selectExpr("*", "posexplode(members) AS (place, later)")
            .selectExpr("*", f"explode({preceding_expr}) AS earlier")
            .selectExpr(
                "family",
                "size",
                "unhex(md5(earlier.token || later.token || binary(string(classes)))) AS token",
                "later.remaining + classes AS remaining",
            )
        )

    def _candidates(
        self, larger: DataFrame, smaller: Lookup, condition: str = "true"
    ) -> DataFrame:
        aliases_a, aliases_b = (
            {c: f"{c}_{side}" for c in larger.columns if c != "token"} for side in "ab"
        )
        # Repartition so a hot key's pairs span many tasks, whether or not a side is broadcast.
        repartitioned = larger.repartition(
            get_shuffle_partitions(larger.sparkSession), "family"
        )
        return (
            smaller.renamed(**aliases_a)
            .join(repartitioned.withColumnsRenamed(aliases_b), ["token"], uses="uses_a")
            .where("size_a < size_b OR size_a = size_b AND family_a < family_b")
            .where(f"{self._enough('least(remaining_a, remaining_b)')} AND {condition}")
            .select("family_a", "size_a", "family_b", "size_b")
        )

    def _unsettled_candidates(self, hot_keys: Lookup, edges: DataFrame) -> DataFrame:
        """Return hot-key candidates without generating pairs within a key's largest component."""
        hot_rows = hot_keys.join(self._larger, ["token"], "left_semi")
        hot_rows = checkpoint(with_components(hot_rows, "family", edges))
        main_components = (
            hot_rows.groupBy("token", "component")
            .count()
            .groupBy("token")
            .agg(F.expr("max(struct(count, component)).component AS main"))
        )
        entries = Lookup.of(Lookup.of(main_components).join(hot_rows, ["token"]))
        in_main = "component = main"
        not_in_main = "component != main"
        return self._candidates(
            entries.rows.where(not_in_main), entries, "component_a != component_b"
        ).union(
            self._candidates(entries.rows.where(in_main), entries.where(not_in_main))
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return ``family_a, family_b, shared, jaccard`` for candidates that meet the threshold."""
        tokens = self._tokens.select("family", "token")
        tokens_a = tokens.renamed(family="family_a")
        tokens_b = tokens.renamed(family="family_b")
        jaccard_expr = "shared / (size_a + size_b - shared) AS jaccard"
        candidate_tokens = tokens_a.join(
            candidates.distinct(), ["family_a"], costly=True
        )
        return (
            tokens_b.join(candidate_tokens, ["family_b", "token"])
            .groupBy(*candidates.columns)
            .agg(F.count("*").alias("shared"))
            .where(self._enough("shared"))
            .selectExpr("family_a", "family_b", "shared", jaccard_expr)
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        return self._verified(candidates).select("family_a", "family_b")

    def _enough(self, overlap: str) -> str:
        """Build an integer-only SQL predicate for whether ``overlap`` meets the threshold."""
        return f"{overlap} * {self._part + self._whole} >= (size_a + size_b) * {self._part}"
