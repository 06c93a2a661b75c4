import random
from collections import defaultdict

import pytest

from billsieve.operators.skew import (
    build_key_set,
    restrict,
    with_running_totals,
    salted_join,
    adaptive_skew_join,
)
from tests.helpers import assert_rows_equal, executed_plan, make_df


def test_join_to_aggregate_splits_skewed_partition(spark, like_a_cluster, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "IF(id % 10 = 0, id, 1) AS key", "id"
    )
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in executed_plan(skewed_df.join(counts_df, "key"))
    assert "skew=true" in executed_plan(
        adaptive_skew_join(skewed_df, counts_df, ["key"])
    )
    assert "skew=true" in executed_plan(
        adaptive_skew_join(skewed_df, counts_df, ["key"])
        .groupBy("key")
        .max("id", "count")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_adaptive_skew_join_matches_standard_join(spark, how):
    left = make_df(
        spark, "key string, a int", [("x", 1), ("x", 1), ("y", 2), (None, 3)]
    )
    right = make_df(
        spark, "key string, b int", [("x", 4), ("x", 5), ("z", 6), (None, 7)]
    )
    assert_rows_equal(
        adaptive_skew_join(left, right, ["key"], how),
        left.join(right, "key", how).collect(),
    )


def test_salted_join_distributes_hot_keys_and_matches_each_row_once(
    spark, like_a_cluster
):
    left = make_df(
        spark,
        "key string, n int",
        [(key, n) for key in ("hot", "cold", "absent") for n in range(200)],
    )
    right = make_df(
        spark, "key string, heavy boolean", [("hot", True), ("cold", False)]
    )
    joined_df = salted_join(left, right, ["key"], "heavy", salt_by=["n"])
    assert_rows_equal(joined_df, left.join(right, "key").collect())
    assert (
        joined_df.filter("heavy").selectExpr("spark_partition_id()").distinct().count()
        > 1
    )


@pytest.mark.parametrize(("threshold", "broadcast"), [("1m", True), ("100", False)])
def test_key_set_is_broadcast_only_when_small(odd, configure, threshold, broadcast):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    filtered_df = restrict(
        odd.po_receipts, build_key_set(odd.invoice_lines, "po_number")
    )
    assert ("BroadcastHashJoin" in executed_plan(filtered_df)) == broadcast
    assert_rows_equal(
        filtered_df,
        odd.po_receipts.join(odd.invoice_lines, "po_number", "left_semi").collect(),
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_running_totals_accumulate_across_partitions(spark, like_a_cluster, group):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 6 + [None] * 3 + [str(n % 9)]), n, rng.randint(-5, 9))
        for n in range(600)
    ]
    totals, expected = defaultdict(int), []
    for key, position, value in rows:
        totals[key if group else None] += value
        expected.append((key, position, value, totals[key if group else None]))
    df = make_df(spark, "key string, place int, term int", rng.sample(rows, len(rows)))
    assert_rows_equal(
        with_running_totals(df, group, ["place"], so_far="term"), expected
    )
