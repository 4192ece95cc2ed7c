"""Check the skew-handling operators against plain Python loops and window functions."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtlake.operators.components import connected_components
from courtlake.operators.lookup import Lookup, find_hot_keys
from courtlake.operators.neighbours import nearest_neighbours
from courtlake.operators.overlap import find_co_occurrences
from courtlake.operators.sequences import ScanSpec, with_run_ids
from courtlake.operators.versions import find_new_rows, get_consistent_records
from courtlake.operators.windows import (
    max_aggregate,
    with_preceding_aggregates,
    total,
    with_rank,
)
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a DataFrame of numbered rows, half of which share one hot key."""
    rng = random.Random(0)
    keys = ["hot" if n % 2 else f"k{rng.randrange(20)}" for n in range(80)]
    rows = [(key, n, rng.choice([None, 1, 1, 5])) for n, key in enumerate(keys)]
    return spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, n int, value int"
    )


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(
        [("hot", 1), ("k3", 2), ("unused", 3)], "key string, label int"
    )


def test_small_lookup_uses_broadcast_join(skewed, labels):
    assert "BroadcastHashJoin" in get_physical_plan(
        Lookup(labels).join(skewed, ["key"])
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_uses_salted_join(skewed, labels, how):
    joined_df = Lookup(labels).join(skewed, ["key"], how)
    assert any(
        "SortMergeJoin" in node and "_salt" in node
        for node in get_physical_plan(joined_df).splitlines()
    )
    assert_same_rows(joined_df.collect(), skewed.join(labels, "key", how).collect())


@pytest.mark.usefixtures("as_if_huge")
def test_salting_distributes_identical_rows_across_partitions(spark, labels):
    duplicates_df = spark.range(0, 800, numPartitions=16).selectExpr("'hot' AS key")
    joined_df = Lookup(labels).join(duplicates_df, ["key"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows_per_partition = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows_per_partition.total() == 800
    assert max(rows_per_partition.values()) < 400


def test_blockwise_running_aggregates_match_window_functions(skewed):
    actual_df = with_preceding_aggregates(
        skewed,
        ["key"],
        F.expr("n DIV 7"),
        "n",
        sum=total("value"),
        max=max_aggregate("value"),
    )
    window = (
        Window.partitionBy("key")
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_aggs = [
        F.zeroifnull(F.sum("value").over(window)),
        F.max("value").over(window),
    ]
    assert_same_rows(actual_df.collect(), skewed.select("*", *running_aggs).collect())


def test_blockwise_ranks_match_window_function(skewed):
    block = F.expr("n % 3")
    actual_df = with_rank(skewed, "place", ["key"], block, "value")
    rank = F.rank().over(Window.partitionBy("key").orderBy(block, "value"))
    assert_same_rows(actual_df.collect(), skewed.select("*", rank).collect())


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("reach", [2, 4])
def test_chunked_scan_matches_window_functions(skewed, reach):
    scan = ScanSpec(
        ["key"], ["n"], {"sum": F.col("value")}, {"mean": F.avg("value")}, reach
    )
    actual_df = scan.apply(skewed, find_hot_keys(skewed, ["key"]))
    window = Window.partitionBy("key").orderBy("n")
    rolling_mean = F.avg("value").over(window.rowsBetween(-reach, 0))
    expected_df = skewed.select(
        "*", rolling_mean, F.zeroifnull(F.sum("value").over(window))
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.usefixtures("as_if_huge")
def test_run_ids_continue_across_chunk_boundaries(skewed):
    df = skewed.dropna()
    expected = []
    for _, group in groupby(sorted(df.collect()), key=lambda row: row.key):
        for run_id, (_, run) in enumerate(
            groupby(group, key=lambda row: row.value), start=1
        ):
            expected += [(row.n, run_id) for row in run]
    actual_df = with_run_ids(df, ["key"], ["n"], "value", find_hot_keys(df, ["key"]))
    assert_same_rows(actual_df.select("n", "run").collect(), expected)


def test_version_comparison_distinguishes_null_positions(spark):
    rows = [
        ("same", None, 5),
        ("same", None, 5),
        ("moved", None, 5),
        ("moved", 5, None),
    ]
    df = spark.createDataFrame(rows, "key string, a int, b int")
    assert get_consistent_records(df, "key", ["b"]).collect() == [("same", 5)]
    assert find_new_rows(df, df.filter("a IS NULL")).collect() == [("moved", 5, None)]


@pytest.mark.parametrize("edges_per_chunk", [2, 1000])
def test_connected_components_of_chain_star_and_isolated_node(spark, edges_per_chunk):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 150)),
        (200, 200),
    ]
    actual_df = connected_components(
        spark.createDataFrame(sorted(edges)), edges_per_chunk
    )
    assert sorted(actual_df.collect()) == [
        (node, node // 100 * 100) for node in [*range(151), 200]
    ]


@pytest.mark.parametrize(
    ("count", "points_per_cell"), [(700, 40), (700, 1000), (4, 1000)]
)
def test_nearest_neighbours_match_brute_force_excluding_same_owner(
    spark, count, points_per_cell
):
    rng = random.Random(0)
    # A third of the vectors are identical, and a quarter share one owner.
    vectors = [
        [rng.gauss(0, 1) if n % 3 else 0.5 for _ in range(3)] for n in range(count)
    ]
    owners = [n // 2 if n % 4 else 0 for n in range(count)]
    points_df = spark.createDataFrame(
        zip(range(count), owners, vectors), ["id", "owner", "vector"]
    )

    neighbours_by_id = defaultdict(list)
    for row in sorted(
        nearest_neighbours(points_df, count, 5, points_per_cell).collect()
    ):
        assert owners[row.id] != owners[row.neighbour]
        assert row.distance == pytest.approx(
            math.dist(vectors[row.id], vectors[row.neighbour])
        )
        neighbours_by_id[row.id].append(row)
    for n, vector in enumerate(vectors):
        candidates = [
            other for other, owner in zip(vectors, owners) if owner != owners[n]
        ]
        expected = sorted(math.dist(vector, other) for other in candidates)[:5]
        assert [row.distance for row in neighbours_by_id[n]] == pytest.approx(
            expected, abs=1e-8
        )
        assert len({row.neighbour for row in neighbours_by_id[n]}) == len(expected)


def collect_co_occurrences(spark, event_members, min_shared):
    events = [(0, number, number - 70) for number in range(1, len(event_members) + 1)]
    memberships = [
        (0, n, member)
        for n, members in enumerate(event_members, start=1)
        for member in members
    ]
    pairs_df = find_co_occurrences(
        spark.createDataFrame(events, ["scope", "number", "value"]),
        spark.createDataFrame(memberships, ["scope", "number", "member"]),
        ["scope"],
        min_shared,
    )
    return {(row.member_a, row.member_b): row[3:] for row in pairs_df.collect()}


def test_co_occurrences_match_brute_force_pair_counts(spark):
    rng = random.Random(0)
    event_members = [range(20)] * 2 + [rng.choices(range(20), k=3) for _ in range(150)]
    values_by_pair = defaultdict(list)
    for number, members in enumerate(event_members, start=1):
        for pair in combinations(sorted(set(members)), 2):
            values_by_pair[pair].append(number - 70)
    expected = {
        pair: (len(values), sum(value > 0 for value in values), sum(values))
        for pair, values in values_by_pair.items()
        if len(values) >= 5
    }
    assert collect_co_occurrences(spark, event_members, 5) == expected != {}


def test_single_large_event_does_not_cause_pair_explosion(spark):
    # Enumerating every pair in this event would produce five billion rows.
    members = range(100_000)
    event_members = [members, *([member] for member in members), [0, 1]]
    assert list(collect_co_occurrences(spark, event_members, 2)) == [(0, 1)]
