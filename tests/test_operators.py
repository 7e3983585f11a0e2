"""Tests for join, ordering, constraint and matching operators, using the query plans chosen for large tables."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxreel.operators import sketches
from boxreel.operators.changes import deduplicate_by_key, upsert
from boxreel.operators.components import find_connected_components
from boxreel.operators.constraints import (
    ConstraintViolation,
    Table,
    evaluate_candidate_keys,
    enforce,
    find_violations,
)
from boxreel.operators.joins import join_skewed, prefilter_by_keys
from boxreel.operators.near_match import find_near_matches
from boxreel.operators.ordering import (
    exact_quantiles,
    with_row_numbers,
    with_running_totals,
    with_lag,
)
from boxreel.operators.sketches import (
    estimate_distinct_counts,
    find_frequent_values,
    estimate_quantiles,
)
from boxreel.runtime import create_small_table
from tests.brute_force import edit_distance
from tests.support import configured, measure_counter_delta, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows share one hot key and another third have a null key."""
    return spark.range(0, 30_000, numPartitions=40).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skewed_join_matches_standard_join(spark, lopsided, how):
    lookup_df = spark.range(0, 20_000).selectExpr("id DIV 2 * 2 AS key", "id AS value")
    assert collect_sorted_rows(
        join_skewed(lopsided, lookup_df, ["key"], how)
    ) == collect_sorted_rows(lopsided.join(lookup_df, "key", how))


def test_skewed_join_distributes_hot_keys_across_partitions(spark, lopsided):
    joined_df = join_skewed(
        lopsided,
        spark.range(30_000).selectExpr("id AS key", "id AS value"),
        ["key"],
        "left",
    )
    rows_per_partition = Counter(
        partition_id
        for partition_id, _ in joined_df.select(
            F.spark_partition_id(), "value"
        ).collect()
    )
    assert max(rows_per_partition.values()) < 0.25 * 30_000


def test_prefilter_by_keys_reduces_large_table_to_matching_rows(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert collect_sorted_rows(
            prefilter_by_keys(spark.range(10_000), spark.range(5, 7), ["id"])
        ) == [(5,), (6,)]
        assert (
            prefilter_by_keys(spark.range(10_000), spark.range(5_000), ["id"]).count()
            == 5_000
        )


def test_row_numbers_are_consecutive_and_ordered(spark):
    df = spark.range(0, 1000, numPartitions=7).where("id NOT BETWEEN 100 AND 499")
    assert collect_sorted_rows(
        with_row_numbers(df, "place", start=2**40), "place"
    ) == [(2**40 + i,) for i in range(600)]
    descending = collect_sorted_rows(
        with_row_numbers(df, "place", order=[F.desc("id")]), "place", "id"
    )
    assert descending == list(
        enumerate([*range(999, 499, -1), *range(99, -1, -1)], start=1)
    )


def test_running_totals_span_range_partitions(spark):
    counts_df = spark.range(300).selectExpr("id", "id < 290 AS big", "id AS n")
    assert collect_sorted_rows(
        with_running_totals(counts_df, ["id"]), "id", "before"
    ) == [(i, sum(range(i))) for i in range(300)]
    assert collect_sorted_rows(
        with_running_totals(counts_df, ["id"], ["big"]), "id", "before", "total"
    ) == [
        (i, sum(range(low, i)), sum(range(low, high)))
        for low, high in [(0, 290), (290, 300)]
        for i in range(low, high)
    ]


def test_lag_spans_range_partitions(spark):
    df = spark.range(200).selectExpr(
        "id", "id % 2 AS side", "IF(id % 5 = 0, NULL, -id) AS value"
    )
    expected = [(i, None if i < 2 or (i - 2) % 5 == 0 else 2 - i) for i in range(200)]
    assert (
        collect_sorted_rows(with_lag(df, "value", "id", ["side"]), "id", "previous")
        == expected
    )


def test_exact_quantiles_match_numpy(spark):
    values = [5.0] * 100 + np.random.default_rng(4).normal(4, 3, 203).tolist()
    probabilities = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.9, "most": 1.0}
    actual = exact_quantiles(
        create_small_table(spark, zip([*values, None]), "value double"),
        "value",
        probabilities,
    ).first()
    assert list(actual) == pytest.approx(
        np.quantile(values, list(probabilities.values()))
    )


def test_deduplicate_by_key_keeps_first_row_with_nulls_last(spark):
    incoming_df = create_small_table(
        spark,
        [(1, None, "a"), (1, 5, None), (1, 5, "z"), (1, 6, "b"), (2, None, None)],
        "k int, a int, b string",
    )
    existing_df = create_small_table(spark, [(2,), (2,), (3,)], "k int")
    assert collect_sorted_rows(
        deduplicate_by_key(incoming_df, existing_df, ["k"], ["a", "b"])
    ) == [
        (1, 5, "z", 4, False),
        (2, None, None, 1, True),
    ]


def test_upsert_overwrites_existing_value_with_null(spark):
    target_df, changes_df = (
        create_small_table(spark, rows, "k int, v int")
        for rows in ([(1, 1), (2, 2)], [(2, None), (3, 3)])
    )
    assert collect_sorted_rows(upsert(target_df, changes_df, ["k"])) == [
        (1, 1),
        (2, None),
        (3, 3),
    ]


def test_find_violations_reports_each_violated_constraint(spark):
    table = Table(
        "t",
        {"id": "int", "code": "string", "film": "int"},
        ("id",),
        (("code",),),
        ("film",),
        ("film",),
    )
    existing_df = create_small_table(
        spark, [(1, "a", 1), (8, "old", 1), (9, "old", 1)], table.ddl
    )
    films_df = create_small_table(spark, [(1,)], "film int")
    incoming_df = create_small_table(
        spark, [(2, "a", 1), (3, None, 7), (3, None, None)], table.ddl
    )
    assert collect_sorted_rows(
        find_violations(table, incoming_df, existing_df, films_df)
    ) == [
        ("t foreign key (film)", '{"film":7}'),
        ("t not null (id, film)", '{"id":3}'),
        ("t unique (code)", '{"code":"a"}'),
        ("t unique (id)", '{"id":3}'),
    ]
    with pytest.raises(ConstraintViolation, match="unique"):
        enforce(table, incoming_df, existing_df, films_df)
    enforce(
        table,
        create_small_table(spark, [(2, None, 1), (3, None, 1)], table.ddl),
        existing_df,
        films_df,
    )


def test_candidate_key_task_count_scales_with_table_size(spark):
    def count_tasks(num_rows: int) -> int:
        df = spark.range(0, num_rows, numPartitions=2).selectExpr(
            "id % 2 AS a", "nullif(id DIV 4, 0) AS b"
        )
        actual = []
        key_stats_df = evaluate_candidate_keys(df, [["a"], ["a", "b"]], task_keys=200)
        num_pairs = num_rows // 2 - 2
        task_count = measure_counter_delta(
            spark,
            "succeededTasks",
            lambda: actual.extend(collect_sorted_rows(key_stats_df)),
        )
        assert actual == [
            ("a", 0, 2, 2, num_rows - 2, num_rows // 2, False),
            ("a,b", 4, num_pairs, num_pairs, num_pairs, 2, False),
        ]
        return task_count

    cores = spark.sparkContext.defaultParallelism
    assert count_tasks(400 * cores) - count_tasks(100 * cores) >= 5 * cores


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (2000, 2000),
    ]
    components_df = find_connected_components(
        create_small_table(spark, edges, "a int, b int")
    )
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 100)
    ] + [(node, 500) for node in [*range(501, 800), 999]]


def test_find_near_matches_agrees_with_brute_force(spark):
    rng = random.Random(6)

    def generate_variant() -> tuple[str, date]:
        text = rng.choice(["a", "ab", "abab" * 4, "aab電" * 4 + "a", "ba🎬" * 15])
        for _ in range(rng.randint(0, 2)):
            i = rng.randint(0, len(text))
            text = text[:i] + rng.choice(["", "a", "c"]) + text[i + rng.randint(0, 1) :]
        return text or "c", date(1969, 12, 20) + timedelta(rng.randint(0, 25))

    probes, targets = ({generate_variant() for _ in range(90)} for _ in range(2))
    expected = [
        (*probe, *target, distance)
        for probe in probes
        for target in targets
        if abs((probe[1] - target[1]).days) <= 5
        and (distance := edit_distance(probe[0], target[0])) <= 1
    ]
    matches_df = find_near_matches(
        *(
            create_small_table(spark, rows, "text string, day date")
            for rows in (probes, targets)
        ),
        max_days=5,
    )
    assert collect_sorted_rows(matches_df) == sorted(expected)


def test_find_near_matches_skips_segment_shuffle_for_texts_with_no_matching_half(spark):
    targets_df = spark.range(5000).selectExpr(
        "md5(string(id)) AS text", "DATE '2020-02-01' AS day"
    )
    probes_df = spark.range(10).selectExpr(
        "md5(string(id)) || 's' AS text", "DATE '2020-02-03' AS day"
    )
    matches = []
    shuffled_records = measure_counter_delta(
        spark,
        "shuffleRecordsWritten",
        lambda: matches.extend(
            collect_sorted_rows(find_near_matches(probes_df, targets_df, 5))
        ),
    )
    assert [
        (text.removeprefix(target), distance)
        for text, _, target, _, distance in matches
    ] == [("s", 1)] * 10
    assert shuffled_records < 4 * 5000


def test_find_frequent_values_includes_uniformly_distributed_columns(spark):
    df = spark.range(0, 50_000, numPartitions=3).selectExpr(
        "id AS flat", "IF(id % 2 = 0, id % 4, NULL) AS few"
    )
    actual = collect_sorted_rows(
        find_frequent_values(df, ["flat", "few"], top=3, error=0.0005)
    )
    assert actual[:2] == [
        ("few", 1, "0", 12_500, 25_000),
        ("few", 2, "2", 12_500, 25_000),
    ]
    assert [(rank, count, total) for _, rank, _, count, total in actual[2:]] == [
        (rank, 1, 50_000) for rank in (1, 2, 3)
    ]


def test_distinct_estimate_ignores_duplicates_and_order(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 2)
    df = spark.range(200_000)
    estimate = estimate_distinct_counts(df, "id", []).first().estimate
    estimate_with_duplicates = (
        estimate_distinct_counts(df.union(df).coalesce(1), "id", []).first().estimate
    )
    assert estimate == estimate_with_duplicates == pytest.approx(200_000, rel=0.03)


def test_estimated_quantiles_are_within_tolerance_with_exact_min_and_max(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 2)
    df = spark.range(0, 1_000_001, numPartitions=9).selectExpr("double(id) AS value")
    minimum, *quartiles, maximum = (
        estimate_quantiles(df, "value", [0, 0.25, 0.5, 0.75, 1], []).first().quantiles
    )
    assert (minimum, maximum) == (0, 1_000_000)
    assert quartiles == pytest.approx([250_000, 500_000, 750_000], abs=2_000)


def test_row_numbers_are_assigned_via_join_with_many_partitions(spark):
    numbered_df = with_row_numbers(
        spark.range(0, 200, numPartitions=40).where("id NOT BETWEEN 50 AND 99"), "place"
    )
    assert numbered_df.columns == ["id", "place"]
    assert collect_sorted_rows(numbered_df, "place") == [
        (row_number,) for row_number in range(1, 151)
    ]
