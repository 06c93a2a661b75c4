import pytest

from billsieve.operators.bloom import MAX_BYTES_CONFIG_KEY, BloomFilter
from billsieve.operators.skew import Lookup
from tests.helpers import assert_rows_equal, executed_plan, make_df


def make_orders(spark, start: int, stop: int):
    return spark.range(start, stop).selectExpr("concat('PO-', id) AS po_number")


@pytest.mark.parametrize(
    ("max_bytes", "others"), [(2**20, range(1, 1000)), (10_000, range(25_000, 40_000))]
)
def test_has_no_false_negatives_and_bounded_false_positives(
    spark, configure, max_bytes, others
):
    configure({MAX_BYTES_CONFIG_KEY: str(max_bytes)})
    apply_filter = BloomFilter(make_orders(spark, 0, 20_000), 20_000).sift
    assert apply_filter(make_orders(spark, 0, 20_000)).count() == 20_000
    assert apply_filter(make_orders(spark, 20_000, 120_000)).count() in others


def test_handles_null_duplicate_and_composite_keys_and_empty_key_set(spark):
    keys_df = make_df(spark, "a string, b int", [("x", 1), ("x", 1), (None, 2)])
    probe_df = make_df(
        spark,
        "b int, a string, c int",
        [(1, "x", 7), (1, "x", 7), (2, None, 8), (1, "y", 9)],
    )
    assert_rows_equal(
        BloomFilter(keys_df, 2).sift(probe_df), [(1, "x", 7), (1, "x", 7), (2, None, 8)]
    )
    assert BloomFilter(keys_df.limit(0), 0).sift(probe_df).isEmpty()


def test_lookup_falls_back_from_exact_filter_to_bloom_filter_to_no_filter(
    spark, configure
):
    lookup = Lookup.of(make_orders(spark, 0, 5000))
    orders_df = make_orders(spark, 0, 50_000)
    assert lookup.count == 5000 and lookup.narrow(orders_df).count() == 5000
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    assert 5000 < lookup.narrow(orders_df).count() < 5500
    assert "SortMergeJoin" not in executed_plan(lookup.narrow(orders_df))
    configure({MAX_BYTES_CONFIG_KEY: "1000"})
    assert lookup.narrow(orders_df) is orders_df
