"""Find connected components within each group without enumerating its pairs or loading it into a single task.

Each task flood-fills a tile of members and emits only a spanning forest, so a group of n near duplicates takes about
n comparisons and produces about n edges. A group too large for one tile is split across several, with a few pivots
replicated to each. Members connected to the largest pivot cluster form the group's core and need no further
comparison with each other. Non-core members are then compared with each other and the core, so no connection is missed.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsieve.functions.sql import aliased_columns
from billsieve.llm.corpus import stored
from billsieve.operators.skew import Lookup, coalesce_by_row_count, adaptive_skew_join
from billsieve.storage import write_with_metrics

# Takes a tile and returns a predicate that compares one member with several others, all given as row indices.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

TILE_ROWS = 512

_TILE_BYTES = 2**24
_NUM_PIVOTS = 12


def flood_fill(
    size: int, is_match: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each of `size` members with the lowest index in its connected component. No pair is compared twice."""
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = is_match(frontier.pop(), unvisited)
            roots[unvisited[is_neighbor]] = root
            frontier += unvisited[is_neighbor].tolist()
            unvisited = unvisited[~is_neighbor]
    return roots


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `tile` so that no tile spans two batches."""
    buffered = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start or buffered and buffered[0]["tile"][0].as_py() != tiles[0]:
            yield pa.concat_batches([*buffered, batch[:last_tile_start]])
            buffered = []
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _find_tile_components(
    members: DataFrame, payload_cols: list[str], matcher: Matcher
) -> DataFrame:
    """Return each `node` connected to a lower node, with the minimum `root` reachable within its tile.

    For groups split across tiles (`is_dealt`), return every member with its payload and an `in_core` flag.
    """

    def flood_fill_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            tiles, groups, nodes, known_roots, is_pivot, is_split = map(
                np.asarray, batch.drop_columns(payload_cols).columns
            )
            roots = known_roots.copy()
            labels = np.arange(len(batch))
            in_core = np.zeros(len(batch), bool)
            for start, stop in pairwise(
                [0, *np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, len(batch)]
            ):
                is_match = matcher(batch[start:stop])
                tile_labels = flood_fill(stop - start, is_match)
                labels[start:stop] = start + tile_labels
                if is_pivot[start]:
                    core_pivot = np.bincount(
                        flood_fill(np.count_nonzero(is_pivot[start:stop]), is_match)
                    ).argmax()
                    in_core[start:stop] = tile_labels == tile_labels[core_pivot]
            np.minimum.at(roots, labels, known_roots)
            roots = roots[labels]
            split_payload = batch.select(payload_cols).take(
                pa.array(np.arange(len(batch)), mask=~is_split)
            )
            columns = [groups, nodes, roots, in_core, is_split, *split_payload.columns]
            yield pa.record_batch(columns, names=list(output_types)).filter(
                (roots != nodes) | is_split
            )

    output_types = dict(
        members.selectExpr(
            "group", "node", "root", "is_dealt AS in_core", "is_dealt", *payload_cols
        ).dtypes
    )
    tiles = members.select(
        "tile", "group", "node", "root", "is_pivot", "is_dealt", *payload_cols
    ).repartition("tile")
    tiles = tiles.sortWithinPartitions("tile", F.desc("is_pivot"), "node")
    return tiles.mapInArrow(
        flood_fill_tiles,
        ", ".join(f"`{name}` {dtype}" for name, dtype in output_types.items()),
    )


def _build_non_core_tiles(
    split_members: DataFrame, shard_counts: DataFrame
) -> DataFrame:
    """Build tiles that pair each non-core shard of a group with every other non-core shard and every core shard."""
    shard_pair_cols = aliased_columns(
        own="IF(in_core, outer_parts + pmod(xxhash64(node), core_parts), pmod(xxhash64(node), outer_parts))",
        other="explode(sequence(0, outer_parts + IF(in_core, 0, core_parts) - 1))",
    )
    tile_cols = aliased_columns(
        tile="xxhash64(group, least(own, other), greatest(own, other))",
        is_pivot="false",
        is_dealt="false",
    )
    paired = adaptive_skew_join(
        split_members.drop("is_dealt"), shard_counts, ["group"]
    ).select("*", *shard_pair_cols)
    return paired.filter("own <> other").select("*", *tile_cols)


def find_spanning_edges(
    members: DataFrame, matcher: Matcher, size_sql: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return (`high`, `low`) edges that span exactly the connected components `matcher` defines within each group.

    `members` has long columns `group` and `node`, plus payload columns for `matcher`. `size_sql` is a SQL expression
    for the payload size in bytes. `tile_rows` limits the rows a task compares at once and does not affect the result.
    """
    payload_cols = [name for name in members.columns if name not in ("group", "node")]
    members, metrics = write_with_metrics(members, stored, count="count(*)")
    tile_fraction = f"greatest({1 / tile_rows}D, ({size_sql}) / {_TILE_BYTES})"
    groups = members.groupBy("group").agg(
        *aliased_columns(
            members="count(*)", least="min(node)", parts=f"ceil(sum({tile_fraction}))"
        )
    )
    large_groups = Lookup.of(
        coalesce_by_row_count(groups.filter("parts > 1"), **metrics)
    )

    is_pivot = f"nvl(node = least OR pmod(xxhash64(group, node), members) < {_NUM_PIVOTS}, false)"
    shard_sql = f"explode(IF({is_pivot}, sequence(0, parts - 1), array(pmod(xxhash64(node), parts))))"
    sharded = adaptive_skew_join(members, large_groups.rows, ["group"], "left")
    sharded = sharded.select(
        "*",
        *aliased_columns(
            is_pivot=is_pivot, is_dealt="parts IS NOT NULL", part=shard_sql
        ),
    )
    components = _find_tile_components(
        sharded.select(
            "*", *aliased_columns(tile="xxhash64(group, part)", root="node")
        ),
        payload_cols,
        matcher,
    )
    if large_groups.count:
        components = stored(components)
        shard_counts = aliased_columns(
            outer_parts=f"ceil(sum({tile_fraction}) FILTER (WHERE NOT in_core))",
            core_parts=f"nvl(ceil(sum({tile_fraction}) FILTER (WHERE in_core)), 1)",
        )
        split_members = components.filter("is_dealt")
        shard_counts = coalesce_by_row_count(
            split_members.groupBy("group").agg(*shard_counts), **metrics
        )
        pending_groups = Lookup.of(shard_counts.filter("outer_parts > 0"))
        if pending_groups.count:
            components = components.union(
                _find_tile_components(
                    _build_non_core_tiles(split_members, pending_groups.rows),
                    payload_cols,
                    matcher,
                )
            )
    return components.filter("node <> root").selectExpr("node AS high", "root AS low")
