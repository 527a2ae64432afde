"""Test the distributed operators against brute-force results and on skewed input."""

import contextlib
import itertools
import random
import statistics
import threading
import time
from collections import defaultdict
from fractions import Fraction
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortmill.operators.bloom import apply_bloom_filter
from cohortmill.operators.concurrency import (
    ResourceQuota,
    map_storage_calls,
    computed_once,
    run_concurrently,
)
from cohortmill.operators.covering import with_min_covering_value
from cohortmill.operators.graph import transitive_closure, with_components
from cohortmill.operators.intervals import OverlapCount, overlap_join
from cohortmill.operators.lookup import BROADCAST_SETTING, BroadcastBudget, Lookup
from cohortmill.operators.materialize import (
    create_checkpoint_store,
    run_steps,
    write_scratch,
)
from cohortmill.operators.ordering import (
    compute_exact_medians,
    number_rows,
    packed_sort_key,
    with_running_aggregates,
)
from cohortmill.operators.similarity import SimilarSets
from cohortmill.sources import storage
from tests.support import to_multiset, make_df, get_physical_plan, settings


def brute_force_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(node_labels) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


class TestBroadcastBudget:
    @pytest.mark.parametrize(
        "sizes, at_once", [([100, 100], 2), ([100] * 5, 1), ([60], 6)]
    )
    def test_limits_concurrent_actions_by_lookup_size(self, spark, sizes, at_once):
        running = []
        running_counts = []
        barrier = threading.Barrier(at_once, timeout=60)

        def build_plan():
            df = spark.range(3)
            for size in sizes:
                df = Lookup(spark.range(2), size).join(df, ["id"])
            return df

        def run_action(budget):
            with budget.room_for(build_plan):
                running.append(1)
                barrier.wait()
                time.sleep(0.1)
                running_counts.append(len(running))
                running.pop()

        with settings(spark, {BROADCAST_SETTING: "100"}):
            run_concurrently(spark, [partial(run_action, BroadcastBudget(spark))] * 6)
        assert len(running_counts) == 6 and max(running_counts) == at_once

    def test_failed_action_releases_quota(self):
        quota = ResourceQuota(1)
        reacquired = threading.Event()
        with pytest.raises(KeyError), quota.claim(1):
            raise KeyError
        threading.Thread(target=quota.claim(1)(reacquired.set), daemon=True).start()
        assert reacquired.wait(60)


class TestLookup:
    @pytest.fixture
    def facts(self, spark):
        """Return a skewed fact table in which half of the rows share one join key."""
        return spark.range(0, 20_000, numPartitions=20).selectExpr(
            "if(id % 2 = 0, 7, nullif(id % 1500, 1)) AS key"
        )

    @pytest.fixture
    def partners(self, spark):
        return spark.range(1100).selectExpr(
            "id % 1000 AS key", "repeat('x', 100) || id AS label"
        )

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_matches_plain_join(self, facts, partners, how, any_scale):
        assert to_multiset(
            Lookup.of(partners).join(facts, ["key"], how)
        ) == to_multiset(facts.join(partners, "key", how))

    def test_joins_int_and_long_keys(self, facts, partners, at_scale):
        int_key_df = partners.withColumn("key", F.col("key").cast("int"))
        assert to_multiset(Lookup.of(int_key_df).join(facts, ["key"])) == to_multiset(
            facts.join(partners, "key")
        )

    def test_costly_facts_are_computed_once(self, spark, facts, partners, at_scale):
        rows_scanned = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_scanned.add(len(batch))
                yield batch

        joined_df = Lookup.of(partners).join(
            facts.mapInArrow(count_rows, facts.schema), ["key"], costly=True
        )
        assert to_multiset(joined_df) == to_multiset(facts.join(partners, "key"))
        assert rows_scanned.value == facts.count()

    def test_spreads_hot_key_across_partitions(self, spark, facts, partners, at_scale):
        with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
            joined_df = Lookup.of(partners.dropDuplicates(["key"])).join(
                facts, ["key"], "left"
            )
            partition_sizes = [
                count
                for _, count in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        assert max(partition_sizes) < 0.2 * sum(partition_sizes)

    def test_precomputed_counts_spread_hot_key_without_scanning_facts(
        self, spark, facts, at_scale
    ):
        with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
            lookup = Lookup.of(facts.groupBy("key").count())
            lookup.join(
                facts.where("raise_error('read too early') IS NULL"),
                ["key"],
                uses="count",
            )
            joined_df = lookup.join(facts, ["key"], uses="count")
            partition_sizes = [
                count
                for _, count in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        assert max(partition_sizes) < 0.2 * sum(partition_sizes)

    def test_uniform_keys_are_not_salted(self, facts, partners, at_scale):
        assert "_salt" not in get_physical_plan(
            Lookup.of(partners).join(facts.where("key != 7"), ["key"])
        )

    def test_broadcasts_only_within_the_limit(self, spark, facts, partners, at_scale):
        with settings(spark, {BROADCAST_SETTING: "50000"}):
            lookup = Lookup.of(partners)
            assert "Broadcast" not in get_physical_plan(lookup.join(facts, ["key"]))
            assert "Broadcast" in get_physical_plan(
                lookup.select("key").join(facts, ["key"])
            )
            assert "Broadcast" in get_physical_plan(
                lookup.where("key < 9").join(facts, ["key"])
            )


class TestOrdering:
    @pytest.fixture
    def rows(self):
        rng = random.Random(0)
        groups = ["hot"] * 6 + ["a", "b", "z"]
        values = [*range(-9, 9), None]
        return [
            (rng.choice(groups), position, rng.choice(values))
            for position in rng.sample(range(900), 900)
        ]

    def test_row_numbers_are_consecutive_and_follow_sort_order(self, spark, any_scale):
        names = [
            None,
            *sorted(str(number) for number in range(500)),
            "é",
            "\uffee",
            "𝛼",
        ]
        shuffled_df = make_df(
            spark, [(name,) for name in names], "name string"
        ).repartition(7)
        numbered, last_key = number_rows(shuffled_df, ["name"], "key", after=10)
        assert dict(numbered.rows.collect()) == {
            name: key for key, name in enumerate(names, 11)
        }
        assert last_key == 10 + len(names)

    def test_row_numbers_are_stable_after_shuffle_output_loss(self, spark, at_scale):
        """The source is nondeterministic, so any recomputation would change the result."""
        random_df = spark.range(300).selectExpr(
            "reflect('java.util.UUID', 'randomUUID') AS name"
        )
        numbered_df = number_rows(random_df.distinct(), ["name"], "key").lookup.rows
        before = to_multiset(numbered_df.select("*"))
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert to_multiset(numbered_df.select("*")) == before

    def test_empty_input_consumes_no_row_numbers(self, spark, any_scale):
        numbered, last_key = number_rows(
            spark.range(9).where("id < 0"), ["id"], "key", after=4
        )
        assert (numbered.rows.count(), last_key) == (0, 4)

    def test_packed_sort_key_is_monotonic(self, spark):
        fields_df = make_df(
            spark, itertools.product(range(6), repeat=3), "a int, b int, c int"
        )
        packed_df = fields_df.withColumn(
            "packed", packed_sort_key(a=2, b=2, c=2)
        ).orderBy(*fields_df.columns)
        sort_keys = [row.packed for row in packed_df.collect()]
        assert sort_keys == sorted(sort_keys)
        assert (
            len(to_multiset(packed_df.where("greatest(a, b, c) < 3"), "packed")) == 27
        )

    def test_running_aggregates_span_range_partitions(self, spark, rows, any_scale):
        df = make_df(spark, rows, "name string, place int, value int")
        totals_df = with_running_aggregates(
            df,
            ["name"],
            [F.desc("place")],
            {"total": F.col("place")},
            {"peak": F.col("value")},
        )
        window = "OVER (PARTITION BY name ORDER BY place DESC)"
        assert to_multiset(totals_df) == to_multiset(
            df.selectExpr("*", f"sum(place) {window}", f"max(value) {window}")
        )

    def test_medians_are_exact(self, spark, rows, any_scale):
        rows += [("even", 0, 1), ("even", 0, 4), ("single", 0, 3), ("nulls", 0, None)]
        values = defaultdict(list)
        for name, _, value in rows:
            values[name] += [] if value is None else [value]
        medians_df = compute_exact_medians(
            make_df(spark, rows, "name string, place int, value int"), ["name"], "value"
        )
        assert dict(medians_df.collect()) == {
            k: statistics.median(v) for k, v in values.items() if v
        }


class TestGraph:
    def test_closure_finds_shortest_paths_through_chains_and_cycles(
        self, spark, any_scale
    ):
        edges = [(n, n + 1) for n in range(18)] + [
            (2, 9),
            (12, 10),
            (5, 5),
            (3, 4),
            (30, 31),
        ]
        expected = {}
        for source in range(32):
            frontier, distance = {source}, 0
            while frontier:
                distance += 1
                reached = {b for a, b in edges if a in frontier and b != source}
                frontier = {node for node in reached if (source, node) not in expected}
                expected |= {(source, node): distance for node in frontier}
        paths_df = transitive_closure(make_df(spark, edges, "source int, target int"))
        assert to_multiset(paths_df) == to_multiset(
            (*pair, distance) for pair, distance in expected.items()
        )

    @pytest.mark.parametrize("edges_per_task", [0, 20, 10_000])
    def test_connected_components_of_chain_star_and_isolated_nodes(
        self, spark, edges_per_task
    ):
        chain = [(n, n + 1) for n in range(60)]
        star = [(99, n) for n in range(70, 95)]
        edges = [*chain, *star, (65, 65), (1, 0)]
        components_df = with_components(
            spark.range(100),
            "id",
            make_df(spark, edges, "a long, b long"),
            edges_per_task,
        )
        assert group_by_label(components_df.collect()) == brute_force_components(
            range(100), edges
        )


@pytest.fixture(scope="module")
def sets():
    """Return dense random sets, duplicates and two near-duplicate clusters, all sharing one element."""
    rng = random.Random(0)
    sets = [set(rng.sample(range(14), rng.randint(1, 9))) for _ in range(40)]
    sets += [set(range(20, 26))] * 6 + [set(range(20, 30))]
    sets += [set(rng.sample(range(40, 49), 7)) | {100 + n} for n in range(25)]
    sets += [set(rng.sample(range(45, 54), 7)) for _ in range(25)]
    return {owner: elements | {-1} for owner, elements in enumerate(sets)}


@pytest.fixture(scope="module", params=[64, 10], ids=["mostly_rare", "mostly_common"])
def similar(spark, sets, request):
    members = [
        (owner, element) for owner, elements in sets.items() for element in elements
    ]
    members_df = make_df(spark, members * 2, "owner int, element int")
    return SimilarSets(members_df, Fraction(3, 5), 5, common_from=request.param)


@pytest.fixture(scope="module")
def similar_pairs(sets):
    eligible_sets = [item for item in sets.items() if len(item[1]) >= 5]
    return [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(eligible_sets, 2)
        if 5 * len(x & y) >= 3 * len(x | y)
    ]


class TestSimilarSets:
    def test_finds_every_pair(self, similar, similar_pairs, any_scale):
        assert to_multiset(similar.pairs()) == to_multiset(similar_pairs)

    @pytest.mark.parametrize("crowd_size", [1, 1000])
    def test_groups_match_connected_components(
        self, similar, sets, similar_pairs, crowd_size
    ):
        owners = [owner for owner, elements in sets.items() if len(elements) >= 5]
        groups_df = similar.groups(crowd_size).select("owner", "component")
        assert group_by_label(groups_df.collect()) == brute_force_components(
            owners, (pair[:2] for pair in similar_pairs)
        )

    def test_element_pair_signatures_find_all_matches_across_set_sizes(self, spark):
        rng, sets = random.Random(1), []
        for size in (1, 2, 3, 9, 15, 22, 31, 44, 70, 140):
            pool = rng.sample(range(400), size + size // 2 + 1)
            sets += [
                set(rng.sample(pool, rng.randint(size // 2 + 1, size + 1)))
                for _ in range(12)
            ]
        members = [
            (owner, element)
            for owner, elements in enumerate(sets)
            for element in elements
        ]
        members_df = make_df(spark, members, "owner int, element int")
        pairs_df = SimilarSets(members_df, Fraction(1, 2), common_from=0).pairs()
        all_pairs = itertools.combinations(enumerate(sets), 2)
        expected = [
            (a, b) for (a, x), (b, y) in all_pairs if 2 * len(x & y) >= len(x | y)
        ]
        assert to_multiset(pairs_df, "owner_a", "owner_b") == to_multiset(expected)

    def test_panel_of_frequent_elements_yields_few_candidates(self, spark):
        """Joining these sets on single elements would yield over 30 million candidate pairs."""
        rng = random.Random(2)
        members = [
            (owner, e) for owner in range(40_000) for e in rng.sample(range(200), 6)
        ]
        panel = SimilarSets(
            make_df(spark, members, "owner int, element int"), Fraction(3, 5), 5
        )
        assert panel.candidates().count() < 1_500_000


@pytest.mark.parametrize("crowd_size", [0, 30, 1000])
def test_min_covering_value_is_exact_for_any_density_threshold(spark, crowd_size):
    rng = random.Random(0)
    positions = [*range(-9, 40), -(2**63), 2**63 - 1, None]
    intervals = [
        (rng.choice("xxxy"), *rng.choices(positions, k=2), n) for n in range(110)
    ]
    points = [(axis, position) for axis in "xxyz" for position in positions]
    covered_df = with_min_covering_value(
        make_df(spark, points, "axis string, at long"),
        "at",
        make_df(spark, intervals, "axis string, a long, b long, n int"),
        ("a", "b"),
        ["axis"],
        F.col("n"),
        crowd_size,
    )

    def brute_force_min(axis, position):
        candidates = (
            row for row in intervals if None not in (*row, position) and row[0] == axis
        )
        return min((n for _, a, b, n in candidates if a <= position <= b), default=None)

    assert to_multiset(covered_df) == to_multiset(
        (*point, brute_force_min(*point)) for point in points
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 20).selectExpr("int(id) AS id")
    filtered_df = apply_bloom_filter(spark.range(200_000), keys_df, ["id"])
    assert (
        filtered_df.where("id % 20 = 0").count() == 10_000
        and filtered_df.count() < 10_020
    )
    assert "hashpartitioning" not in get_physical_plan(filtered_df)


def test_checkpoint_store_retains_only_last_two_tables(spark):
    scratch_dir = Path(storage.get_checkpoint_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.glob("table-*"))
    checkpoint = create_checkpoint_store(spark)
    df = spark.range(1)
    for _ in range(5):
        df = checkpoint(df.selectExpr("id + 1 AS id"))
    assert (
        df.first().id == 5 and len(set(scratch_dir.glob("table-*")) - paths_before) == 2
    )


def test_run_steps_cleans_up_intermediate_tables_on_success_and_failure(spark):
    def add_one(df):
        return write_scratch(write_scratch(df).selectExpr("id + 1 AS id"))

    def fail(df):
        raise LookupError(write_scratch(df).count())

    def list_scratch_paths():
        scratch_dir = Path(storage.get_checkpoint_folder(spark).removeprefix("file:"))
        return {*scratch_dir.glob("table-*"), *scratch_dir.glob("scope-*")}

    paths_before = list_scratch_paths()
    with pytest.raises(LookupError):
        run_steps(spark.range(1), [fail])
    assert list_scratch_paths() == paths_before
    assert run_steps(spark.range(1), [add_one] * 4).first().id == 4
    assert len(list_scratch_paths() - paths_before) == 2


def test_atomic_create_succeeds_for_exactly_one_concurrent_writer(spark, tmp_path):
    def try_create(text: str) -> str | None:
        with contextlib.suppress(FileExistsError):
            storage.create_text_atomically(spark, f"{tmp_path}/a b/commit", text)
            return text

    successful_writes = list(
        filter(None, map_storage_calls(try_create, map(str, range(32))))
    )
    assert successful_writes == [storage.read_text(spark, f"{tmp_path}/a b/commit")]
    assert [path.name for path in (tmp_path / "a b").iterdir()] == ["commit"]


def test_overlap_join_returns_each_pair_once(spark, any_scale):
    rng = random.Random(0)
    intervals = [
        (rng.choice("xy"), *sorted(rng.choices(range(40), k=2))) for _ in range(90)
    ]
    facts_df = make_df(spark, intervals[:60], "axis string, a long, b long")
    regions_df = make_df(spark, intervals[60:], "axis string, c long, d long")
    pairs_df = overlap_join(
        facts_df, ("a", "b"), regions_df, ("c", "d"), ["axis"], bin_width=8
    )
    assert to_multiset(pairs_df) == to_multiset(
        facts_df.join(regions_df, "axis").where("a <= d AND c <= b")
    )


@pytest.mark.parametrize("crowd_size", [0, 30, 1000])
def test_overlap_counts_are_exact_for_any_density_threshold(
    spark, crowd_size, any_scale
):
    rng = random.Random(0)
    positions = [*range(40), 2**31, 2**32 - 1]

    def generate_interval():
        start_index = rng.randrange(len(positions))
        return (
            rng.choice("xxxy"),
            positions[start_index],
            rng.choice(positions[start_index : start_index + 9]),
        )

    facts = [
        (*generate_interval(), rng.randrange(12), rng.randint(-1, 1)) for _ in range(90)
    ] * 2
    regions = {generate_interval() for _ in range(80)} | {
        ("x", 0, 0),
        ("x", 0, 2**32 - 1),
        ("z", 1, 5),
    }
    counts_df = OverlapCount(
        ("a", "b"),
        ("c", "d"),
        ("axis",),
        "owner",
        {"seen": "true", "raised": "level > 0"},
        2**23,
    ).of(
        make_df(spark, facts, "axis string, a long, b long, owner int, level int"),
        make_df(spark, regions, "axis string, c long, d long"),
        crowd_size,
    )

    def count_owners(axis, start, end, min_level):
        overlapping = (
            fact
            for fact in facts
            if fact[0] == axis and fact[1] <= end and start <= fact[2]
        )
        return len({owner for *_, owner, level in overlapping if level >= min_level})

    assert to_multiset(counts_df) == to_multiset(
        (*r, count_owners(*r, -1), count_owners(*r, 1)) for r in regions
    )


def test_threads_share_cached_value_and_inherit_job_group(spark):
    class SharedState:
        calls = 0

        @computed_once
        def group(self):
            self.calls += spark.range(1).count()
            return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    shared = SharedState()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, [lambda: shared.group] * 4) == ["nightly"] * 4
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert shared.calls == 1
