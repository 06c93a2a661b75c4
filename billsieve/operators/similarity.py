"""Detect near-duplicate invoices by their items, regardless of invoice number, date or order.

To avoid an all-pairs comparison, each file gets *blocking keys* that similar files share and unrelated files
rarely do. Files that share keys are then compared item by item. There are no false negatives or false positives
at any file size.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from billsieve.functions.sql import literal, aliased_columns, union_by_name
from billsieve.operators.duplicates import find_identical_files
from billsieve.operators.rollups import filter_eligible_invoices, with_exact_price
from billsieve.operators.skew import (
    broadcast_if_small,
    restrict,
    salted_join,
    adaptive_skew_join,
)
from billsieve.rules import DEFAULT_RULES, Rules
from billsieve.storage import materialize

_ITEM_KEY = ("sku", "quantity", "price")

# With n bits, a part has 2**n - 1 keys and tolerates n - 1 differences. More bits mean more items per key.
_MASK_BITS = 6

# Files that share a key are paired directly only up to this count. Affects the plan, not the result.
_HOT_KEY_THRESHOLD = 16


def _band_width(threshold: Fraction) -> str:
    """Return SQL for the size ratio between bands, chosen so similar files fall in the same or adjacent bands."""
    return f"{1.01 / threshold}D"


def _explode_size_bands(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit each row for its file's size band and for the band below, which may contain smaller matches."""
    own_band = aliased_columns(own_band=f"floor(log({_band_width(threshold)}, size))")
    return items.select("*", *own_band).select(
        "*", *aliased_columns(band="explode(array(own_band, own_band - 1))")
    )


def _build_prefix_filter_keys(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Build blocking keys using prefix filtering (Xiao et al., WWW 2008).

    With items sorted by ascending frequency, two similar files must share an item in their prefixes, so common
    items generate no candidates. `reach` is an upper bound on the overlap from that item onward.
    """
    numerator, denominator = threshold.as_integer_ratio()
    frequencies = (
        items.groupBy(*_ITEM_KEY)
        .agg(*aliased_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    frequency_rank = f"row_number() OVER (PARTITION BY filename ORDER BY holders DESC, {', '.join(_ITEM_KEY)})"
    prefix_keys = (
        adaptive_skew_join(items, frequencies, _ITEM_KEY)
        .select(
            "filename",
            "size",
            *aliased_columns(
                key=f"xxhash64({', '.join(_ITEM_KEY)})", reach=frequency_rank
            ),
        )
        .filter(f"bigint(reach) * {denominator} >= size * {numerator}")
    )
    return _explode_size_bands(prefix_keys, threshold)


def _build_covering_lsh_keys(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Build blocking keys on which similar files always collide in at least two parts (CoveringLSH; Pagh, SODA 2016).

    Items are hashed into enough parts that, for similar files, at least two parts have fewer than `bits`
    differences. A key is the fingerprint of the items in a part whose hash has odd parity under a mask, and at
    least one mask of that width excludes all of those differences.
    """
    max_differences = f"floor(power({_band_width(threshold)}, band + 1) * {float(1 / threshold - 1)}D + 1e-6)"

    def with_bands_and_part_count(df: DataFrame) -> DataFrame:
        part_count = aliased_columns(
            parts=f"ceil(({max_differences} + 1) / {_MASK_BITS}) + 1"
        )
        return _explode_size_bands(df, threshold).select("*", *part_count)

    hashed_items = with_bands_and_part_count(
        items.select(
            "filename",
            "size",
            *aliased_columns(item=f"xxhash64({', '.join(_ITEM_KEY)})"),
        )
    )
    files = with_bands_and_part_count(items.select("filename", "size").distinct())
    # Empty parts need keys too, since they may be the parts on which two files match.
    part_assignments = union_by_name(
        hashed_items.select(
            "*", *aliased_columns(part=f"pmod(shiftright(item, {_MASK_BITS}), parts)")
        ),
        files.select("*", *aliased_columns(part="explode(sequence(0, parts - 1))")),
    )
    fingerprint = "aggregate(held, 0L, (so_far, item) -> IF(bit_count(item & mask) % 2 = 1, so_far ^ item, so_far))"
    return (
        part_assignments.groupBy(
            "filename", "size", "own_band", "band", "parts", "part"
        )
        .agg(
            *aliased_columns(
                held="collect_list(item)",
                bits=f"int(ceil(({max_differences} + 1) / (parts - 1)))",
            )
        )
        .select(
            "*", *aliased_columns(mask="explode(sequence(1, shiftleft(1, bits) - 1))")
        )
        .select(
            "filename",
            "size",
            "own_band",
            "band",
            "part",
            *aliased_columns(key=f"xxhash64(part, mask, {fingerprint})"),
        )
    )


def _join_on_shared_keys(keys: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per key shared by a `small` and a `large` file whose `reach` can meet the threshold."""
    numerator, denominator = threshold.as_integer_ratio()

    def rename_for_side(side: str, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            {"filename": side, "size": f"{side}_size", "reach": f"{side}_reach"}
        )

    small = keys.filter(
        f"band = own_band AND reach * {numerator + denominator} >= size * {2 * numerator}"
    )
    small = rename_for_side(
        "small", small.select("key", "band", "filename", "size", "reach")
    )
    is_ordered_pair = (
        "(small_size < large_size OR small_size = large_size AND small < large)"
    )
    can_meet_threshold = f"least(small_reach, large_reach) * {numerator + denominator} >= (small_size + large_size) * {numerator}"
    return adaptive_skew_join(
        rename_for_side("large", keys),
        small,
        ["key", "band"],
        where=f"{is_ordered_pair} AND {can_meet_threshold}",
    )


def find_candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate (`small`, `large`) file pairs, a superset of the pairs that meet the threshold.

    A hot key, such as one built from very common items, would pair all of its files with each other. Those files
    are matched among themselves by prefix filtering instead, which also has no false negatives.
    """
    pair_columns = ("small", "small_size", "large", "large_size")
    join_keys = ["key", "band"]
    lsh_keys = _build_covering_lsh_keys(items, threshold)
    key_counts = (
        lsh_keys.groupBy(*join_keys)
        .agg(*aliased_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    shared_keys = materialize(adaptive_skew_join(lsh_keys, key_counts, join_keys))

    lsh_candidates = (
        _join_on_shared_keys(
            shared_keys.filter(f"holders <= {_HOT_KEY_THRESHOLD}").selectExpr(
                "*", "size AS reach"
            ),
            threshold,
        )
        .groupBy(*pair_columns)
        .agg(*aliased_columns(in_two_parts="min(part) < max(part)"))
        .filter("in_two_parts")
    )
    hot_key_items = restrict(
        items,
        shared_keys.filter(f"holders > {_HOT_KEY_THRESHOLD}")
        .select("filename")
        .distinct(),
    )
    prefix_candidates = _join_on_shared_keys(
        materialize(_build_prefix_filter_keys(hot_key_items, threshold)), threshold
    )
    return (
        lsh_candidates.select(*pair_columns)
        .union(prefix_candidates.select(*pair_columns))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity meets the threshold."""
    small_items = adaptive_skew_join(
        items.selectExpr("filename AS small", *_ITEM_KEY),
        broadcast_if_small(candidates),
        ["small"],
    )
    return (
        restrict(small_items, items.selectExpr("filename AS large", *_ITEM_KEY))
        .groupBy("small", "small_size", "large", "large_size")
        .agg(
            *aliased_columns(
                shared="count(*)", either="small_size + large_size - count(*)"
            )
        )
        .filter(f"shared * {threshold.denominator} >= either * {threshold.numerator}")
        .selectExpr("small", "large", "shared", "shared / either AS similarity")
    )


def _expand_identical_files(
    pairs: DataFrame, side: str, duplicates: DataFrame
) -> DataFrame:
    """Return `pairs` plus a corresponding pair for every duplicate of the file in column `side`."""
    side_duplicates = duplicates.selectExpr(f"original AS {side}", "filename", "copies")
    expanded_pairs = salted_join(
        pairs, side_duplicates, [side], heavy="copies > 100", salt_by=["small", "large"]
    )
    return pairs.unionByName(
        expanded_pairs.drop(side, "copies").withColumnRenamed("filename", side)
    )


def build_item_sets(
    lines: DataFrame, min_items: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct (SKU, quantity, price) items of files with at least `min_items`, and their count as `size`."""
    items = (
        with_exact_price(filter_eligible_invoices(lines, rules))
        .select("filename", *_ITEM_KEY)
        .dropna()
        .distinct()
    )
    sizes = (
        items.groupBy("filename")
        .agg(*aliased_columns(size="count(*)"))
        .filter(f"size >= {literal(min_items)}")
    )
    return adaptive_skew_join(items, sizes, ["filename"])


def find_near_duplicates(
    lines: DataFrame,
    threshold: float = 0.8,
    min_items: int = 4,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return pairs of files whose item sets have a Jaccard similarity of at least `threshold`.

    Files with fewer than `min_items` items are excluded because they can match by chance. Files with identical
    item sets are deduplicated before the search and expanded again in the result.
    """
    min_similarity = Fraction(str(threshold))
    items = materialize(build_item_sets(lines, min_items, rules))
    identical_files = find_identical_files(items)
    duplicates = identical_files.filter("filename <> original")
    originals = adaptive_skew_join(
        items,
        broadcast_if_small(duplicates.select("filename")),
        ["filename"],
        "left_anti",
    )

    self_pairs = identical_files.filter("filename = original").select(
        *aliased_columns(
            small="original", large="original", shared="lines", similarity="1D"
        )
    )
    pairs = materialize(
        _verify_candidates(
            find_candidate_pairs(originals, min_similarity), items, min_similarity
        ).unionByName(self_pairs)
    )
    pairs = _expand_identical_files(
        _expand_identical_files(pairs, "small", duplicates), "large", duplicates
    )
    file_columns = aliased_columns(
        file_a="least(small, large)", file_b="greatest(small, large)"
    )
    return pairs.filter("similarity < 1 OR small < large").select(
        *file_columns, "shared", "similarity"
    )
