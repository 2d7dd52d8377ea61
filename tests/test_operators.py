"""Tests that compare the skew-resistant operators with brute-force results on data in many partitions."""

import random
from collections import Counter
from datetime import datetime
from itertools import accumulate as running_sums
from itertools import groupby, product

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from querytoll.functions.counters import sum_columns
from querytoll.operators.frequent import frequent_values
from querytoll.operators.graphs import connected_components, find_roots, shortest_paths
from querytoll.operators.intervals import join_open_intervals
from querytoll.operators.joins import find_hot_keys, range_join, lookup
from querytoll.operators.ordering import SMALL_LIMIT, with_running_sum, number_rows
from querytoll.operators.quantiles import exact_percentiles
from querytoll.operators.sieves import BloomFilter, store_by_bloom_match
from querytoll.operators.timeline import TimeBlocks, find_runs, with_next
from tests.building import MAX_BIGINT, NOON, at, make_log, logged
from tests.comparing import assert_same_rows, rows_of

Interval = Row("scope", "owner", "begin", "end", "waits", "holds")

BLOCK_BOUNDARIES = [[], [50], list(range(0, 100, 7)), list(range(100))]
BLOCK_BOUNDARY_IDS = ["one block", "two blocks", "short blocks", "a block per moment"]


@pytest.fixture
def pick():
    return random.Random(7)


@pytest.fixture(params=["spark", "wide_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


def test_hot_keys_are_detected_and_spread_across_partitions_without_changing_join_result(
    wide_spark,
):
    df = wide_spark.range(90_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = wide_spark.range(50_000).selectExpr("id AS key", "-id AS fact")
    hot_keys = find_hot_keys(df, [["key"]], spread_by="id")
    assert len(hot_keys.hashes) == 2

    joined_rows = rows_of(
        lookup(df, lookup_df, ["key"], hot=hot_keys).select(
            "id", "fact", spark_partition_id()
        )
    )
    assert [row[:2] for row in joined_rows] == rows_of(
        df.join(lookup_df, "key", "left"), "id", "fact"
    )
    assert max(
        Counter(partition_id for _, _, partition_id in joined_rows).values()
    ) < 0.2 * len(joined_rows)


def test_range_join_matches_rows_to_exactly_their_containing_windows(wide_spark):
    times = [
        datetime(1000, 1, 1),
        datetime(1969, 12, 31),
        datetime(1970, 1, 2),
        at(days=-400),
        NOON,
        at(seconds=1e-6),
    ]
    log_df = make_log(wide_spark, *map(logged, times)).select("start_time")
    bounds = [
        (begin, end) for begin in times for end in [*times, datetime(9999, 12, 30)]
    ]
    bounds_df = make_log(
        wide_spark, *(logged(begin, collected_at=end) for begin, end in bounds)
    )
    windows_df = bounds_df.selectExpr("start_time AS first", "collected_at AS last")
    assert_same_rows(
        rows_of(range_join(log_df, "start_time", windows_df, "first", "last")),
        [
            (time, begin, end)
            for time in times
            for begin, end in bounds
            if begin <= time <= end
        ],
    )


@pytest.mark.parametrize("limit", [None, 0, 3, SMALL_LIMIT + 1])
@pytest.mark.parametrize("within", [[], ["group"]])
def test_row_numbers_follow_sort_order(either_spark, pick, within, limit):
    rows = [
        (pick.choice(["hot"] * 9 + ["a", "z", None]), pick.randrange(5), key)
        for key in range(2000)
    ]
    df = either_spark.createDataFrame(rows, "group string, cost int, key int")
    counts, expected = Counter(), []
    for group, _, key in sorted(rows, key=lambda row: (-row[1], row[2])):
        partition_key = group if within else "all"
        counts[partition_key] += 1
        if limit is None or counts[partition_key] <= limit:
            expected.append((key, counts[partition_key]))
    assert_same_rows(
        rows_of(
            number_rows(df, [desc("cost"), "key"], within, limit), "key", "row_num"
        ),
        expected,
    )


def test_running_sums_accumulate_across_blocks(wide_spark):
    values = list(range(499, -1, -1))
    expected = [
        (value, 500 - value, cumsum, sum(values))
        for value, cumsum in zip(values, running_sums(values))
    ]
    result_df = with_running_sum(
        wide_spark.range(500).repartition(3), [desc("id")], "id"
    )
    assert_same_rows(
        rows_of(result_df, "id", "row_num", "running_sum", "whole_sum"), expected
    )


def test_percentiles_are_exact(wide_spark, pick):
    groups = {
        "spread": [round(pick.lognormvariate(12, 2)) for _ in range(3001)],
        "one band": [10**12 + pick.randrange(50) for _ in range(200)],
        "extremes": [-MAX_BIGINT - 1, -1, 0, 0, MAX_BIGINT - 1, MAX_BIGINT],
        None: [5],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = wide_spark.createDataFrame(pairs, "key string, value bigint")
    percents = {"p1": 1, "p50": 50, "p80": 80, "p100": 100}
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[(percent * len(values) + 99) // 100 - 1]
                for percent in percents.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        rows_of(exact_percentiles(df, ["key"], "value", percents)), expected
    )


def test_frequent_values_threshold_is_exact_and_inclusive(spark):
    key_expr = "CASE WHEN id < 100 THEN -1 WHEN id < 199 THEN -2 WHEN id < 600 THEN id END AS key"
    df = spark.range(1000).selectExpr(key_expr)
    assert rows_of(frequent_values(df, ["key"], 10), "key", "count", "total") == [
        (-1, 100, 1000),
        (None, 400, 1000),
    ]


@pytest.mark.parametrize("borders", BLOCK_BOUNDARIES, ids=BLOCK_BOUNDARY_IDS)
def test_next_row_is_found_across_block_boundaries(wide_spark, pick, borders):
    rows = sorted(
        {
            (pick.choice([0, 0, 0, 0, 1, pick.randrange(2, 9)]), pick.randrange(100))
            for _ in range(200)
        }
    )
    blocked_df = TimeBlocks(borders).assign(
        wide_spark.createDataFrame(rows, "key int, at bigint"), "at"
    )
    expected = [
        (
            key,
            time,
            min(
                (
                    other_time
                    for other_key, other_time in rows
                    if other_key == key and other_time > time
                ),
                default=None,
            ),
        )
        for key, time in rows
        if time % 3 == 0
    ]
    result_df = with_next(
        blocked_df, ["key"], "at", col("at"), needed=expr("at % 3 = 0")
    )
    assert_same_rows(rows_of(result_df, "key", "at", "next"), expected)


@pytest.mark.parametrize("borders", BLOCK_BOUNDARIES, ids=BLOCK_BOUNDARY_IDS)
def test_runs_are_merged_across_block_boundaries(wide_spark, pick, borders):
    rows = sorted(
        {
            (
                pick.choice([0, 0, 0, 1, 2]),
                pick.randrange(100),
                pick.choice("aaaaaaaab"),
            )
            for _ in range(250)
        }
    )
    df = wide_spark.createDataFrame(
        rows, "key int, at bigint, label string"
    ).withColumn("size", lit(1))
    runs = [list(run) for _, run in groupby(rows, key=lambda row: (row[0], row[2]))]
    blocked_df = TimeBlocks(borders).assign(df, "at")
    for min_length in (1, 4):
        result_df = find_runs(
            blocked_df,
            ["key"],
            "at",
            "label",
            sum_columns("size"),
            wanted=col("size") >= min_length,
        )
        expected = [
            (*run[0], run[-1][1], len(run)) for run in runs if len(run) >= min_length
        ]
        assert_same_rows(
            rows_of(result_df, "key", "first", "label", "last", "size"), expected
        )


def test_time_blocks_stay_balanced_with_skewed_timestamps(wide_spark):
    df = wide_spark.range(300_000).selectExpr("if(id % 2 = 0, id, id * 1000000) AS at")
    block_sizes = rows_of(
        TimeBlocks.of(df, col("at")).assign(df, "at").groupBy("block").count(), "count"
    )
    assert max(block_sizes)[0] < 0.06 * 300_000


def test_max_block_size_is_stable_when_input_grows_tenfold(wide_spark):
    def get_max_block_size(num_rows):
        df = wide_spark.range(num_rows).toDF("at")
        blocks = TimeBlocks.of(df, col("at"), block_rows=20_000)
        return max(rows_of(blocks.assign(df, "at").groupBy("block").count(), "count"))[
            0
        ]

    assert get_max_block_size(8_000_000) < 1.5 * get_max_block_size(800_000)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(wide_spark):
    df = wide_spark.range(200_000).selectExpr("id", "string(nullif(id % 3, 0)) AS name")
    keys_df = df.filter("id % 10 = 0")
    filtered_df = BloomFilter.of(keys_df, [["id", "name"], ["name"]]).sift(
        df, ["id", "name"]
    )
    assert keys_df.subtract(filtered_df).isEmpty()
    assert filtered_df.count() < 20_100


def test_shortest_paths_handle_chains_shortcuts_and_cycles(wide_spark):
    edges = [*((node, node + 1) for node in range(9)), (2, 6), (2, 6), (9, 7), (4, 4)]
    expected = {edge: 1 for edge in edges}
    for via, source, target in product(range(10), repeat=3):
        if (source, via) in expected and (via, target) in expected:
            distance = expected[source, via] + expected[via, target]
            expected[source, target] = min(
                expected.get((source, target), distance), distance
            )
    result_df = shortest_paths(
        wide_spark.createDataFrame(edges, "source int, target int")
    )
    assert_same_rows(
        rows_of(result_df),
        [(*pair, hops) for pair, hops in expected.items() if pair[0] != pair[1]],
    )


@pytest.mark.parametrize("borders", BLOCK_BOUNDARIES, ids=BLOCK_BOUNDARY_IDS)
def test_open_interval_join_agrees_with_brute_force(wide_spark, pick, borders):
    starts = {
        (pick.choice("aaab"), pick.choice([-1, 1, 1, 1, 1, 2, 3]), pick.randrange(100))
        for _ in range(400)
    }
    rows = [
        Interval("nobody holds", 1, 5, 9, True, False),
        Interval("nobody waits", 1, 5, 9, False, True),
    ]
    for scope, owner, begin in sorted(starts):
        end = begin + pick.choice([1, 1, 2, 3, 9, 60])
        rows.append(
            Interval(scope, owner, begin, end, pick.random() < 0.7, pick.random() < 0.6)
        )

    expected = []
    for waiter in (row for row in rows if row.waits):
        holders = [
            row
            for row in rows
            if row.holds and row.scope == waiter.scope and row.owner != waiter.owner
        ]
        open_intervals = sorted(
            (-row.begin, row.owner)
            for row in holders
            if row.begin < waiter.begin < row.end
        )
        latest = (
            (open_intervals[0][1], -open_intervals[0][0])
            if open_intervals
            else (None, None)
        )
        expected.append(
            (waiter.scope, waiter.owner, waiter.begin, len(open_intervals), *latest)
        )

    result_df = join_open_intervals(
        wide_spark.createDataFrame(rows), "scope", TimeBlocks(borders)
    )
    assert_same_rows(
        rows_of(
            result_df,
            "scope",
            "owner",
            "begin",
            "open_count",
            "open_owner",
            "open_begin",
        ),
        expected,
    )


def test_find_roots_handles_long_chains_and_large_star_graphs(spark):
    chain = [(node, node - 1) for node in range(1, 200)]
    star = [(node, -7) for node in range(1000, 1100)]
    result_df = find_roots(spark.createDataFrame(chain + star, "node int, parent int"))
    assert_same_rows(
        rows_of(result_df),
        [(node, 0, node) for node, _ in chain] + [(node, -7, 1) for node, _ in star],
    )


def test_connected_components_span_partitions(either_spark, pick):
    nodes = [f"n{node_id:03d}" for node_id in pick.sample(range(1000), 160)]
    path = nodes[:120]
    star = nodes[120:159]
    isolated = nodes[159:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(isolated, isolated),
        (path[1], path[0]),
    ]
    result_df = connected_components(
        either_spark.createDataFrame(edges, "a string, b string")
    )
    assert_same_rows(
        rows_of(result_df),
        [
            (node, min(component))
            for component in (path, star, isolated)
            for node in component
        ],
    )


def test_each_stored_bloom_filter_split_scans_only_its_own_rows(spark):
    df = spark.range(200).selectExpr("nullif(id % 100, 7) AS id")
    bloom_filter = BloomFilter.of(spark.range(0, 100, 3), [["id"]], "may_be_wanted")
    stored_df = store_by_bloom_match(df, (bloom_filter, ["id"]))
    for split_df, expected_df in zip(
        bloom_filter.split(stored_df, ["id"]), bloom_filter.split(df, ["id"])
    ):
        assert rows_of(split_df, "id") == rows_of(expected_df)
        row_count = len(split_df.collect())
        scan = split_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() == row_count
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
