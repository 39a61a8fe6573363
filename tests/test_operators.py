"""Tests comparing the generic operators with brute-force results on data skewed to one hot key.

Slice, salt, block and batch sizes are small enough for a few hundred rows to cross every boundary.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, groupby, pairwise
from statistics import correlation, fmean, stdev
from statistics import mean as exact_mean

import pytest
from pyspark.sql import functions as F

from feedloom.operators.clipping import sigma_clip
from feedloom.operators.components import connected_components
from feedloom.operators.correlation import (
    LinkRule,
    find_correlated_groups,
    find_candidate_block_pairs,
    assign_similarity_blocks,
)
from feedloom.operators.joins import as_of_join, broadcast_if_small, salted_left_join
from feedloom.operators.latest import get_latest_records
from feedloom.operators.ordering import SLICE, assign_slices, number_rows
from feedloom.operators.runs import find_constant_runs, find_threshold_episodes
from feedloom.operators.series import with_trailing_moments
from feedloom.operators.smoothing import smooth
from tests.plans import get_physical_plan
from tests.support import assert_rows_equal, create_df, overridden, collect_sorted_rows

POINT_SCHEMA = "key string, at bigint, id bigint, value double"
SKEWED_KEYS = ["hot"] * 6 + ["a", "", None]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_series_with_runs(
    seed: int, levels: list[float], repeat_prob: float, size: int = 600
) -> list[tuple]:
    """Generate points in series order, resampling values with probability 1 - ``repeat_prob``."""
    rng = random.Random(seed)
    row_keys = [
        (rng.choice(SKEWED_KEYS), rng.randrange(200), row_id) for row_id in range(size)
    ]
    rows, value = [], levels[0]
    for row_key in sorted(
        row_keys, key=lambda row_key: (str(row_key[0]), *row_key[1:])
    ):
        value = value if rng.random() < repeat_prob else rng.choice(levels)
        rows.append((*row_key, value))
    return rows


def create_random_order_df(spark, rows, schema=POINT_SCHEMA):
    return create_df(spark, schema, random.Random(0).sample(rows, len(rows)))


def max_group_fraction(df, column) -> float:
    sizes = [size for _, size in df.groupBy(column).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("order", [["id"], ["at", "id"]])
def test_get_latest_records_takes_all_values_from_latest_row(spark, order):
    rows = [
        (None, 1, 1, 5.0),
        (None, 1, 2, None),
        ("a", 1, 3, 1.0),
        *[("a", 2, 4, 2.0)] * 2,
    ]
    actual_df = get_latest_records(
        create_random_order_df(spark, rows),
        ["key"],
        order,
        ["id", "value"],
        [F.count("*")],
    )
    assert collect_sorted_rows(actual_df) == [(None, 2, None, 2), ("a", 4, 2.0, 3)]


@pytest.mark.parametrize("stretch", [0, 1, 50])
def test_slices_split_hot_key_in_order_even_with_tied_timestamps(spark, stretch):
    rows = [
        (key, second * stretch, n, 0.0)
        for key, second, n, _ in generate_series_with_runs(1, [0.0], 1)
    ]
    sliced_df = assign_slices(
        create_random_order_df(spark, rows), "key", "at", "id", rows_per_slice=20
    )
    assert max_group_fraction(sliced_df, F.struct("key", SLICE)) < 0.06
    assert all(
        a[0] != b[0] or a[-1] <= b[-1]
        for a, b in pairwise(collect_sorted_rows(sliced_df))
    )


def test_find_constant_runs_shuffles_input_once(spark):
    points_df = create_random_order_df(spark, [("a", 0, 0, 0.0)])
    plan = get_physical_plan(find_constant_runs(points_df, "key", "at", "id", "value"))
    shuffle_keys = re.findall(r"Exchange \w+partitioning\((?:key#\d+, )?(\w+)", plan)
    assert shuffle_keys == ["_meeting", SLICE, "_hour"]


def test_rows_are_numbered_without_gaps(spark, many_slices):
    rows = sorted(
        generate_series_with_runs(1, [0.0], 1),
        key=lambda row: (row[0] is not None, row),
    )
    key_counts, expected = Counter(), []
    for global_index, (key, _, row_id, _) in enumerate(rows):
        expected.append((row_id, global_index, key_counts[key]))
        key_counts[key] += 1
    partition_specs = {"overall": [], "in_key": ["key"]}
    numbered_df = number_rows(
        create_random_order_df(spark, rows), ["key", "at", "id"], partition_specs
    )
    assert_rows_equal(numbered_df.select("id", *partition_specs), expected)


@pytest.mark.parametrize(("stay", "min_times"), [(0.3, 1), (0.8, 4), (0.99, 4)])
def test_constant_runs(spark, many_slices, stay, min_times):
    rows = generate_series_with_runs(2, [0.0, 1.0, 2.0], stay)
    expected = []
    for (key, value), run in groupby(rows, lambda row: (row[0], row[3])):
        _, times, ids, _ = zip(*run)
        if len(set(times)) >= min_times:
            expected.append(
                (key, value, ids[0], times[0], times[-1], len(set(times)), len(ids))
            )
    actual_df = find_constant_runs(
        create_random_order_df(spark, rows), "key", "at", "id", "value", min_times, 25
    )
    assert_rows_equal(actual_df, expected)


def test_slices_are_deterministic_after_shuffle_output_loss(spark, many_slices):
    points_df = create_random_order_df(
        spark, generate_series_with_runs(2, [0.0, 1.0], 0.9)
    )
    runs_df = find_constant_runs(
        points_df, "key", "at", "id", "value", rows_per_slice=25
    )
    before = collect_sorted_rows(runs_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(runs_df) == before


@pytest.mark.parametrize("stay", [0.0, 0.8, 0.97])
def test_threshold_episodes(spark, many_slices, stay):
    rows = generate_series_with_runs(3, [1.0, 5.0, 6.0, 8.0, 9.0], stay)
    expected = []
    open_episodes = {}
    for key, second, row_id, value in rows:
        if key not in open_episodes and value >= 8:
            open_episodes[key] = [key, row_id, second, None, value, 0]
            expected.append(open_episodes[key])
        if key in open_episodes and value < 5:
            open_episodes.pop(key)[3] = second
        elif key in open_episodes:
            open_episodes[key][4:] = (
                max(open_episodes[key][4], value),
                open_episodes[key][5] + 1,
            )
    actual_df = find_threshold_episodes(
        create_random_order_df(spark, rows),
        "key",
        "at",
        "id",
        "value",
        8,
        5,
        rows_per_slice=25,
    )
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("reach", [None, 0, 20_000])
def test_as_of_join(spark, reach):
    rng = random.Random(4)
    rows = [
        (rng.choice(SKEWED_KEYS[:-1]), rng.randrange(-9, 30) * 10_000, n)
        for n in range(400)
    ]
    history = {(key, second): float(row_id) for key, second, row_id in rows[:25] if key}
    expected = []
    for key, second, row_id in rows:
        earliest = float("-inf") if reach is None else second - reach
        matches = [
            entry
            for entry in history
            if entry[0] == key and earliest <= entry[1] <= second
        ]
        expected.append((row_id, history[max(matches)] if matches else None))

    history_rows = [
        (key, second, None, value) for (key, second), value in history.items()
    ]
    left_df = create_df(spark, POINT_SCHEMA, rows).drop("value")
    matches = create_df(spark, POINT_SCHEMA, history_rows)
    joined_df = as_of_join(
        left_df, matches.drop("id"), "key", "at", "id", reach, rows_per_salt=3
    )
    assert_rows_equal(joined_df.select("id", "value"), expected)


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark, many_slices):
    df = create_random_order_df(spark, generate_series_with_runs(5, [0.0], 1))
    lookup_df = create_df(
        spark, "key string, label string", [("hot", "busy"), ("a", "calm")]
    )
    joined_df = salted_left_join(
        df, lookup_df, ["key"], df.groupBy("key").count(), "id", 5
    )
    with overridden(spark, NO_BROADCAST_CONF):
        assert (
            max_group_fraction(
                joined_df.withColumn("task", F.spark_partition_id()), "task"
            )
            < 0.25
        )
        assert_rows_equal(
            joined_df, collect_sorted_rows(df.join(lookup_df, "key", "left"))
        )


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(5, True), (4, False)])
def test_lookup_is_broadcast_only_within_row_limit(spark, max_rows, is_broadcast):
    with overridden(spark, NO_BROADCAST_CONF):
        joined_df = spark.range(99).join(
            broadcast_if_small(spark.range(5), max_rows), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


def test_outlier_affects_only_trailing_windows_that_contain_it(spark):
    rng = random.Random(6)
    rows = [("a", rng.randrange(600), n, rng.gauss(1e6, 0.1)) for n in range(500)]
    rows += [
        ("a", 120, 500, 1e30),
        ("b", 0, 501, 1.0),
        ("b", 60, 502, 2.0),
        ("b", 121, 503, 3.0),
    ]
    expected = []
    for key, second in {row[:2] for row in rows}:
        window = [
            row[3] for row in rows if row[0] == key and 1 <= second - row[1] <= 60
        ]
        stddev = stdev(window) if len(window) > 1 else None
        expected.append(
            (key, second, len(window), fmean(window) if window else None, stddev)
        )

    agg_exprs = (
        "count(*) AS count",
        "avg(value) AS mean",
        "var_pop(value) * count(*) AS squares",
    )
    points_df = (
        create_df(spark, POINT_SCHEMA, rows)
        .groupBy("key", "at")
        .agg(*map(F.expr, agg_exprs))
    )
    actual_df = with_trailing_moments(points_df, ["key"], "at", reach=60)
    assert_rows_equal(actual_df.drop("count", "mean", "squares"), expected)


def test_smoothing_preserves_state_across_batches(spark):
    rng, rows, expected = random.Random(7), [], []
    for key in ("hot", "a", None):
        second, level = 0, None
        for _ in range(60):
            gap = rng.choice([1, 1, 1, 5, 6])
            value = rng.gauss(20, 4)
            second += gap
            should_reset = level is None or gap > 5
            level = (
                value if should_reset else level + 0.3 * max(-2, min(2, value - level))
            )
            rows.append((key, second, None, value))
            expected.append((key, second, level))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        smoothed_df = smooth(
            create_random_order_df(spark, rows), "key", "at", "value", 0.3, 2, max_gap=5
        )
        assert_rows_equal(smoothed_df.select("key", "at", "smoothed"), expected)


def test_sigma_clip_matches_exact_arithmetic_even_for_extreme_values(spark):
    rng = random.Random(8)
    series = {
        "hot": [rng.gauss(200, 1) for _ in range(200)] + [1e3, 1e6, -1e12],
        "steps": [0.1] * 40 + [5.0, 500.0],
        "equal": [0.1] * 7,
        "lone": [3.0],
        "huge": [1e308, 1e308, 1.0, 2.0],
        "one huge": [rng.gauss(1e6, 0.1) for _ in range(30)] + [-1.7e308],
        None: [1.0, 2.0],
    }
    expected = []
    for key, values in series.items():
        inliers, passes = values, -1
        while True:
            mean, stddev = exact_mean(inliers), (
                stdev(inliers) if len(inliers) > 1 else None
            )
            previous_count, passes = len(inliers), passes + 1
            inliers = [
                value
                for value in inliers
                if abs(value - mean) <= 3 * (stddev or 0) + 1e-6
            ]
            if len(inliers) == previous_count:
                break
        expected.append(
            (key, mean, stddev, len(inliers), len(values) - len(inliers), passes)
        )

    rows = [(key, 0, 0, value) for key, values in series.items() for value in values]
    actual_df = sigma_clip(create_random_order_df(spark, rows), "key", "value")
    assert_rows_equal(actual_df, expected)


def reference_connected_components(edges) -> dict:
    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {node: min(group) for node, group in groups.items()}


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = list(pairwise(random.Random(9).sample(range(80), 80)))
    edges = [*chain, *((150, node) for node in range(100, 200)), (300, 301), (301, 300)]
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a bigint, b bigint", edges)), expected
    )


@pytest.mark.parametrize(
    ("gap_share", "series_per_block"), [(0.04, 90), (0.4, 90), (0.1, 999)]
)
def test_correlated_groups_include_every_correlated_pair(
    spark, gap_share, series_per_block
):
    rng, rule = random.Random(10), LinkRule(0.8, 15)
    factors = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(90)]
    series = {
        "flat": dict.fromkeys(range(40), 0.1),
        "level": dict.fromkeys(range(40), 0.1),
    }
    for series_id in range(250):
        days = [day for day in range(40) if rng.random() > gap_share]
        factor, noise = rng.choice(factors), rng.uniform(0.2, 0.7)
        series[f"s{series_id}"] = {
            day: factor[day] + rng.gauss(0, noise) for day in days
        }
    # The spike masks this pair's correlation unless the comparison is limited to their common days.
    series |= {"calm": {day: factors[0][day] for day in range(39)}}
    series |= {
        "spiked": series["calm"] | {39: 1e9},
        "nearly flat": series["flat"] | {39: 5.0},
    }

    edges = []
    for a, b in combinations(series, 2):
        common_days = sorted(series[a].keys() & series[b].keys())
        samples = [[series[key][day] for day in common_days] for key in (a, b)]
        is_defined = len(common_days) >= rule.min_common and all(
            len(set(sample)) > 1 for sample in samples
        )
        if is_defined and correlation(*samples) >= rule.min_correlation:
            edges.append((a, b))
    degrees = Counter(node for edge in edges for node in edge)
    assert ("calm", "spiked") in edges

    rows = [
        (key, day, 0, value)
        for key, days in series.items()
        for day, value in days.items()
    ]
    actual_df = find_correlated_groups(
        create_random_order_df(spark, rows),
        "key",
        "at",
        "value",
        rule,
        series_per_block,
    )
    assert_rows_equal(
        actual_df,
        [
            (key, degrees[key], root)
            for key, root in reference_connected_components(edges).items()
        ],
    )


def test_perfectly_correlated_series_form_one_group(spark):
    rows = [
        (f"s{n:03}", day, 0, day % 3 * (n + 1.0))
        for n in range(300)
        for day in range(6)
    ]
    actual_df = find_correlated_groups(
        create_df(spark, POINT_SCHEMA, rows), "key", "at", "value", LinkRule(0.8, 6), 99
    )
    assert_rows_equal(actual_df, [(f"s{n:03}", 299, "s000") for n in range(300)])


def test_non_overlapping_or_dissimilar_block_pairs_are_pruned(spark):
    rng, rule, rows = random.Random(11), LinkRule(0.8, 15), []
    for group in range(20):
        base_series = {group % 2 * 100 + day: rng.gauss(0, 1) for day in range(30)}
        for member in range(10):
            rows += [
                (f"{group}-{member}", day, 0, v * (member + 1))
                for day, v in base_series.items()
            ]
    points_df = create_random_order_df(spark, rows)
    blocks = assign_similarity_blocks(
        points_df, "key", "at", "value", rule, series_per_block=10
    )
    assert find_candidate_block_pairs(blocks, rule) == [
        (block, block) for block in range(20)
    ]
    actual_df = find_correlated_groups(
        points_df, "key", "at", "value", rule, series_per_block=10
    )
    assert_rows_equal(actual_df, {(key, 9, f"{key[:-1]}0") for key, *_ in rows})
