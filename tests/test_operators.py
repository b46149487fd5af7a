"""Test operators against plain Python reference results, with and without hot-key handling."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from sluiceway.operators.components import find_connected_groups
from sluiceway.operators.groups import Groups
from sluiceway.operators.history import build_validity_intervals
from sluiceway.operators.hot_keys import split_hot_keys
from sluiceway.operators.joins import full_outer_join, join_null_safe
from sluiceway.operators.keyed import flag_superseded, latest_per_key
from sluiceway.operators.quality import (
    REASON_COLUMN,
    evaluate_expectations,
    route_by_rules,
)
from sluiceway.operators.sampling import stratified_sample
from sluiceway.operators.shaping import conform_to_schema, explode_records
from sluiceway.settings import HOT_KEY_ROWS
from tests.comparing import create_df, sorted_tuples, rows

_VERSIONS_SCHEMA = "key string, time int, note string"


@pytest.fixture(params=[100_000, 50], ids=["ordinary", "hot"])
def any_heat(request, configure):
    configure({HOT_KEY_ROWS.key: request.param})


@pytest.fixture
def versions():
    """Return skewed records, most of which are duplicate rows of a single hot key."""
    rng = random.Random(2)
    keys = ["hot"] * 600 + rng.choices([None, "", *map(str, range(40))], k=200)
    return [
        (key, rng.choice([None, 1, 2]), rng.choice([None, *"aZ🚧Ｚ"])) for key in keys
    ]


def _group_by_key(records):
    return {
        key: [*group]
        for key, group in itertools.groupby(sorted_tuples(records), lambda r: r[0])
    }


def _max_rows_per_task(df):
    rows_with_task = df.withColumn("task", spark_partition_id()).collect()
    return max(Counter(row.task for row in rows_with_task).values())


def test_latest_per_key_selects_max_row_with_nulls_lowest(spark, versions):
    df = create_df(spark, versions, _VERSIONS_SCHEMA).repartition(5)
    expected = [(*group[-1], len(group)) for group in _group_by_key(versions).values()]
    assert rows(latest_per_key(df, ["key"], ["time"], count_as="versions")) == expected


def test_all_but_latest_row_per_key_are_superseded(spark, versions, any_heat):
    expected = [
        (*row, row_number < len(group))
        for group in _group_by_key(versions).values()
        for row_number, row in enumerate(group, start=1)
    ]
    flagged_df = flag_superseded(
        create_df(spark, versions, _VERSIONS_SCHEMA), ["key"], ["time"]
    )
    assert rows(flagged_df) == sorted_tuples(expected)


def test_split_hot_keys_isolates_only_hot_keys(spark, versions, configure):
    configure({HOT_KEY_ROWS.key: 50})
    regular_df, hot_df = split_hot_keys(
        create_df(spark, versions, _VERSIONS_SCHEMA), ["key"]
    )
    assert rows(hot_df.groupBy("key").count()) == [("hot", 600)]
    assert regular_df.count() == 200


def test_hot_key_is_spread_across_partitions(spark, configure):
    configure(
        {HOT_KEY_ROWS.key: 50, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    skewed_df = spark.range(2000, numPartitions=16).selectExpr(
        "id", "string(id div 2000) AS key"
    )
    running_sums = Groups.of(skewed_df, ["key"]).with_running(
        "sum", F.sum, col("id"), col("id")
    )
    assert _max_rows_per_task(flag_superseded(skewed_df, ["key"], ["id"])) <= 1000
    assert _max_rows_per_task(running_sums.rows()) <= 1000


def test_group_aggregates_match_python_reference(spark, any_heat):
    rng = random.Random(3)
    keys = ["hot"] * 300 + [None] * 100 + rng.choices("abcdefgh", k=40)
    records = [(key, n, rng.choice([None, *range(30)])) for n, key in enumerate(keys)]
    expected = []
    for group in _group_by_key([*records, ("empty", 0, None)]).values():
        values = [value for *_, value in group if value is not None]
        for index, row in enumerate(group):
            preceding = [value for *_, value in group[:index] if value is not None]
            median = statistics.median(values) if values else None
            expected.append(
                (*row, len(group), median, sum(preceding) if preceding else None)
            )

    value = col("value")
    source_df = create_df(
        spark, [row[:3] for row in expected], "key string, time int, value int"
    )
    groups = Groups.of(source_df, ["key"]).with_total("rows", count("*"))
    groups = groups.with_median("median", value).with_running(
        "sum", F.sum, value, col("time")
    )
    assert rows(groups.rows()) == expected


def test_recurring_state_starts_new_validity_interval(spark, any_heat):
    notes = ["a"] * 40 + [None] * 40 + ["a"] * 40
    records = [("hot", time, note) for time, note in enumerate(notes)] + [
        ("other", 5, None)
    ]
    groups = Groups.of(create_df(spark, records, _VERSIONS_SCHEMA), ["key"])
    assert rows(build_validity_intervals(groups, "time", ["note"])) == [
        ("hot", 0, 40, "a"),
        ("hot", 40, 80, None),
        ("hot", 80, None, "a"),
        ("other", 5, None, None),
    ]


def test_connected_components_span_chains_and_hubs(spark):
    chain = random.Random(4).sample([f"chain-{n:03}" for n in range(200)], 200)
    hub = [f"hub-{n:03}" for n in range(150)]
    edges = [
        (member, str(n + offset))
        for n, member in enumerate(chain)
        for offset in (0, 1, 1)
    ]
    edges += [(member, "shared") for member in hub] + [
        ("x", None),
        ("y", None),
        ("z", "own"),
    ]
    components_df = find_connected_groups(
        create_df(spark, edges, "member string, token string"), "member", "token"
    )
    expected = [
        (m, min(group), len(group)) for group in (chain, hub, *"xyz") for m in group
    ]
    assert rows(components_df) == sorted_tuples(expected)


def test_each_row_is_routed_once_by_first_failed_rule(spark):
    df = create_df(spark, zip([None, -2, -2, 1, 4]), "n int")
    routed = route_by_rules(df, {"negative": col("n") < 0, "even": col("n") % 2 == 0})
    assert rows(routed.accepted) == [(None,), (1,)]
    assert rows(routed.rejected.select("n", REASON_COLUMN)) == [
        *[(-2, "negative")] * 2,
        (4, "even"),
    ]


def test_expectations_count_null_results_separately(spark):
    report_df = evaluate_expectations(
        create_df(spark, zip([None, -1, 0, 1]), "n int"), {"sound": col("n") >= 0}
    )
    assert rows(report_df) == [("sound", 2, 1, 1, 4)]


def test_null_keys_match_in_null_safe_join_but_not_full_outer_join(spark):
    left = create_df(
        spark, [(None, 1), ("both", 2), ("both", 3), ("left", 4)], "key string, a int"
    )
    right = create_df(
        spark, [(None, 5), ("both", 6), ("right", 7)], "key string, b int"
    )
    assert rows(join_null_safe(left, right, ["key"])) == [
        (None, 1, 5),
        ("both", 2, 6),
        ("both", 3, 6),
    ]
    assert rows(full_outer_join(left, right, "key")) == rows(
        left.join(right, "key", "full")
    )


def test_explode_records_keeps_null_elements_and_drops_empty_arrays(spark):
    pages = [(1, [{"x": 7}, None]), (2, []), (3, None)]
    nested_df = create_df(spark, pages, "id int, items array<struct<x int>>")
    assert rows(explode_records(nested_df, "items", ["id"], "place")) == [
        (1, 1, 7),
        (1, 2, None),
    ]


def test_conform_to_schema_matches_nested_fields_by_name(spark):
    source_schema = "items array<struct<n int, inner struct<a int>>>"
    nested_df = create_df(spark, [[[{"n": 7, "inner": {"a": 1}}, None]]], source_schema)
    target_schema = (
        "added int, items array<struct<inner string, new boolean, n string>>"
    )
    assert rows(conform_to_schema(nested_df, target_schema)) == [
        (None, [('{"a":1}', None, "7"), None])
    ]


def test_duplicate_and_unique_rows_are_sampled_at_same_rate(spark):
    # Each of the 200 strata has 30 duplicates of one value and 10 unique values.
    population_df = spark.range(8000).selectExpr(
        "id div 40 AS stratum", "least(id % 40, 10) AS value"
    )
    strata_by_value = defaultdict(list)
    for row in stratified_sample(population_df, ["stratum"], size=8).collect():
        strata_by_value[row.value].append(row.stratum)
    assert sum(map(len, strata_by_value.values())) == 1600
    assert len(strata_by_value.pop(10)) == pytest.approx(1200, abs=70)
    assert all(
        15 < len(strata) == len(set(strata)) < 65 for strata in strata_by_value.values()
    )
