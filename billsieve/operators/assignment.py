"""Assign billed SKUs to receipt lines whose SKU was deleted.

Within an order, an *orphan* is a billed SKU with no matching receipt and a *slot* is a receipt line whose SKU was
deleted. Matching is greedy: the unassigned orphan and slot with the closest amounts are paired first. Ties are
broken by the lowest SKU, then by the lowest ordered amount.

Mutual nearest neighbours are always paired, regardless of the other entries. An order too large for one task is
therefore range-partitioned into blocks by amount. Each block emits the pairs that no other block can affect,
and the remaining entries are repartitioned until they fit in one task.
"""

import itertools
from bisect import bisect_left
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsieve.functions import money
from billsieve.functions.sql import literal, aliased_columns, union_by_name
from billsieve.operators.rollups import filter_eligible_invoices
from billsieve.operators.skew import (
    build_key_set,
    restrict,
    with_running_totals,
    adaptive_skew_join,
)
from billsieve.rules import DEFAULT_RULES, Rules
from billsieve.schemas import ORDER_LINE_KEY
from billsieve.storage import materialize

# An entry is one orphan, or all slots of one amount (null SKU). Zero copies marks a boundary entry outside the block.
_ENTRY_COLUMNS = ("po_number", "cents", "sku", "copies")


def pair_closest(entries: list[tuple]) -> list[tuple[int, int]]:
    """Return the (orphan, slot) indices into `entries` of the pairs that can be resolved within the block.

    Follows a nearest-neighbour chain from each orphan until it finds a mutual pair. If a chain reaches a
    boundary entry, it is abandoned and all orphans on it are left unresolved.
    """
    index_by_key = {
        (int(cents), sku): index for index, (cents, sku, _) in enumerate(entries)
    }
    copies = {(int(cents), sku): count for cents, sku, count in entries}
    orphans = sorted(key for key in index_by_key if key[1] is not None)
    slots = sorted(cents for cents, sku in index_by_key if sku is None)
    unresolved = {key for key, count in copies.items() if not count}

    def find_nearest_slot(cents: int) -> int:
        index = bisect_left(slots, cents)
        return min(
            slots[max(index - 1, 0) : index + 1],
            key=lambda slot: (abs(slot - cents), slot),
        )

    def find_nearest_orphan(cents: int) -> tuple[int, str]:
        index = bisect_left(orphans, (cents,))
        nearest = (
            orphans[bisect_left(orphans, (amount,))]
            for amount, _ in orphans[max(index - 1, 0) : index + 1]
        )
        return min(nearest, key=lambda orphan: (abs(orphan[0] - cents), orphan[1]))

    pairs = []
    for start in list(orphans):
        chain = [start] if copies[start] else []
        while chain and slots:
            slot = find_nearest_slot(chain[-1][0])
            candidate = find_nearest_orphan(slot)
            if candidate in unresolved or (slot, None) in unresolved:
                unresolved.update(chain)
                break
            if candidate != chain[-1]:
                chain.append(candidate)
                continue
            pairs.append((index_by_key[chain.pop()], index_by_key[slot, None]))
            del orphans[bisect_left(orphans, candidate)]
            copies[candidate] -= 1
            copies[slot, None] -= 1
            if not copies[slot, None]:
                del slots[bisect_left(slots, slot)]
    return pairs


def _pair_within_blocks(entries: DataFrame) -> DataFrame:
    pair_udf = F.udf(
        pair_closest, "array<struct<orphan: int, slot: int>>", useArrow=True
    )
    pair = "struct(entries[p.orphan].sku AS sku, entries[p.orphan].cents AS billed, entries[p.slot].cents AS ordered)"
    return (
        entries.groupBy("po_number", "block")
        .agg(*aliased_columns(entries="collect_list(struct(cents, sku, copies))"))
        .withColumn("pairs", pair_udf("entries"))
        .selectExpr("po_number", f"inline(transform(pairs, p -> {pair}))")
    )


def _split_into_blocks(entries: DataFrame, block_size: int, shift: int) -> DataFrame:
    """Assign entries to a `block`, adding the nearest orphan and slot on each side as boundary entries.

    Entries with the same amount share a block. If there are too many, the higher SKUs are deferred to a later
    pass, and the first deferred SKU is kept as a boundary entry so that slots still take them into account.
    """
    orphan_limit = block_size // 4
    ranked = with_running_totals(
        entries, ["po_number", "cents"], ["sku"], turn="int(sku IS NOT NULL)"
    )
    copies = F.expr(f"IF(turn > {orphan_limit}, 0, copies)")
    active_entries = ranked.filter(f"turn <= {orphan_limit + 1}").withColumn(
        "copies", copies
    )
    counts_by_amount = active_entries.groupBy("po_number", "cents").agg(
        *aliased_columns(entries="count(*)")
    )
    block_ids = with_running_totals(
        counts_by_amount, ["po_number"], ["cents"], place="entries"
    ).selectExpr("po_number", "cents", f"(place + {shift}) DIV {block_size} AS block")
    block_entries = adaptive_skew_join(
        active_entries, block_ids, ["po_number", "cents"]
    ).select(*_ENTRY_COLUMNS, "block")

    nearest_exprs = {}
    for kind, condition in (("orphan", "sku IS NOT NULL"), ("slot", "sku IS NULL")):
        for side, distance, direction in (
            ("below", "-cents", "ASC"),
            ("above", "cents", "DESC"),
        ):
            block_min = f"min(IF({condition}, struct({distance} AS distance, sku, cents), NULL))"
            preceding_blocks = f"ORDER BY block {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            nearest_exprs[f"{kind}_{side}"] = (
                f"min({block_min}) OVER (PARTITION BY po_number {preceding_blocks})"
            )
    boundary_entries = (
        block_entries.groupBy("po_number", "block")
        .agg(*aliased_columns(**nearest_exprs))
        .selectExpr(
            "po_number",
            "block",
            f"inline(array_compact(array({', '.join(nearest_exprs)})))",
        )
    )
    return union_by_name(
        block_entries,
        boundary_entries.selectExpr(
            "po_number", "cents", "sku", "0 AS copies", "block"
        ),
    )


def _get_unassigned_entries(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    assigned_orphans = pairs.selectExpr(
        "po_number", "billed AS cents", "sku", "-1 AS copies"
    )
    assigned_slots = pairs.selectExpr("po_number", "ordered AS cents", "-1 AS copies")
    grouped = union_by_name(entries, assigned_orphans, assigned_slots).groupBy(
        "po_number", "cents", "sku"
    )
    return grouped.agg(*aliased_columns(copies="sum(copies)")).filter("copies > 0")


def _build_assignment_entries(
    lines: DataFrame, receipts: DataFrame, rules: Rules
) -> DataFrame:
    def to_cents(amount: str) -> str:
        return f"CAST({amount} * 100 AS DECIMAL(38, 0))"

    deleted_sku_receipts = receipts.filter(f"sku = {literal(rules.deleted_sku)}")
    order_keys = build_key_set(deleted_sku_receipts, "po_number")
    slots = (
        deleted_sku_receipts.select(
            "po_number",
            *aliased_columns(
                cents=to_cents(
                    money.round_to_cents(f"quantity * {money.to_price('unit_price')}")
                )
            ),
        )
        .groupBy("po_number", "cents")
        .agg(*aliased_columns(sku="string(NULL)", copies="count(*)"))
    )
    orphans = (
        restrict(filter_eligible_invoices(lines, rules), order_keys)
        .groupBy(*ORDER_LINE_KEY)
        .agg(*aliased_columns(cents=to_cents(money.total("quantity")), copies="1L"))
        .join(
            restrict(receipts, order_keys).select(*ORDER_LINE_KEY).distinct(),
            list(ORDER_LINE_KEY),
            "left_anti",
        )
    )
    return slots.unionByName(orphans).filter(
        "po_number IS NOT NULL AND cents IS NOT NULL"
    )


def assign_deleted_skus(
    lines: DataFrame,
    receipts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    block_size: int = 100_000,
) -> DataFrame:
    """Return one row per orphan assigned to a slot, with both amounts and their absolute difference.

    `block_size` limits the number of entries one task holds at a time. It does not affect the result.
    """
    if block_size < 12:
        raise ValueError("block_size must be at least 12")
    entries = _build_assignment_entries(lines, receipts, rules)
    pair_dfs = []
    for pass_no in itertools.count():
        sizes = entries.groupBy("po_number").agg(
            *aliased_columns(size="count(*)", orphans="count(sku)")
        )
        candidates = materialize(
            adaptive_skew_join(
                entries, sizes.filter("0 < orphans AND orphans < size"), ["po_number"]
            )
        )
        pair_dfs.append(
            _pair_within_blocks(
                candidates.filter(f"size <= {block_size}").withColumn("block", F.lit(0))
            )
        )
        oversized = candidates.filter(f"size > {block_size}").select(*_ENTRY_COLUMNS)
        if oversized.isEmpty():
            break
        # Shift the block boundaries on alternate passes so neighbours split in one pass share a block in the next.
        blocks = _split_into_blocks(
            oversized, block_size, shift=pass_no % 2 * (block_size // 2)
        )
        pair_dfs.append(materialize(_pair_within_blocks(blocks)))
        entries = _get_unassigned_entries(oversized, pair_dfs[-1])

    amounts = {
        "billed_amount": "billed",
        "ordered_amount": "ordered",
        "gap": "abs(billed - ordered)",
    }
    amount_columns = aliased_columns(
        **{name: money.to_amount(f"{cents} / 100") for name, cents in amounts.items()}
    )
    return reduce(DataFrame.union, pair_dfs).select(*ORDER_LINE_KEY, *amount_columns)
