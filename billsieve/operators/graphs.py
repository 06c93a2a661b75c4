"""Graph algorithms for transitively linked orders and invoices.

Both algorithms shorten all paths by a factor per iteration, so even long chains converge quickly, and only linked
rows are processed. Every iteration is checkpointed, so losing an executor costs at most the current iteration.
"""

from pyspark.sql import DataFrame

from billsieve.functions import text, x12
from billsieve.functions.sql import aliased_columns
from billsieve.operators import documents
from billsieve.operators.skew import Lookup, coalesce_by_row_count, adaptive_skew_join
from billsieve.rules import DEFAULT_RULES, Rules
from billsieve.storage import materialize


def _get_min_neighbours(edges: DataFrame, edge_count: int) -> DataFrame:
    return coalesce_by_row_count(
        edges.groupBy("high").agg(*aliased_columns(least="min(low)")), edge_count
    )


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges, edge_count).withColumnRenamed(
        "high", "low"
    )
    return adaptive_skew_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges, edge_count)
    return adaptive_skew_join(edges, min_neighbours, ["high"]).selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    )


def _is_star_forest(edges: DataFrame, edge_count: int) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, 1 AS lower), struct(low AS node, 0 AS lower)))"
    )
    nodes = endpoints.groupBy("node").agg(
        *aliased_columns(is_inner="sum(lower) > 0 AND count(*) > 1")
    )
    return coalesce_by_row_count(nodes.filter("is_inner"), edge_count).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from `high` to `low`, map each `high` node to its component's minimum node, returned as `low`.

    Implements the large-star/small-star algorithm of Kiveris et al. (SoCC 2014). A node's neighbours are only
    reduced to their minimum, never collected, and the edge count never grows.
    """
    graph = Lookup.of(edges.distinct())
    while not _is_star_forest(graph.stored, count := graph.count):
        graph = Lookup.of(
            coalesce_by_row_count(
                _small_star(_large_star(graph.stored, count), count).distinct(), count
            )
        )
    return graph.stored


def cluster_linked_orders(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cluster orders linked by shared invoice numbers, using the minimum order number as the cluster ID."""
    eligible_lines = lines.filter(
        f"po_number <> '' AND NOT {text.equals_ignore_case('po_number', rules.excluded_order)}"
    )
    links = (
        eligible_lines.filter("invoice_number <> ''")
        .select("invoice_number", "po_number")
        .distinct()
    )
    # Linking each invoice number's orders to their minimum yields the same components as linking every pair.
    hubs = (
        links.groupBy("invoice_number")
        .agg(*aliased_columns(low="min(po_number)", orders="count(*)"))
        .filter("orders > 1")
    )
    edges = adaptive_skew_join(
        links, hubs, ["invoice_number"], where="po_number > low"
    ).selectExpr("po_number AS high", "low")

    members = connected_components(edges).selectExpr(
        "high AS po_number", "low AS cluster"
    )
    sizes = members.groupBy("cluster").agg(
        *aliased_columns(cluster_size="count(*) + 1")
    )
    clustered = adaptive_skew_join(members, sizes, ["cluster"]).unionByName(
        sizes.selectExpr("*", "cluster AS po_number")
    )
    return (
        eligible_lines.select("po_number")
        .distinct()
        .join(clustered, "po_number", "left")
        .select(
            "po_number",
            *aliased_columns(
                cluster="coalesce(cluster, po_number)",
                cluster_size="coalesce(cluster_size, 1)",
            ),
        )
    )


def extract_correction_links(parsed: DataFrame) -> DataFrame:
    """Return each invoice number and the invoice it `corrects`, if any, according to its earliest valid delivery."""
    is_original_ref = f"place > header.pos AND {x12.element('place', 1)} = 'OI'"
    corrects_expr = x12.element(
        f"get(filter({x12.segment_positions('REF')}, place -> {is_original_ref}), 0)", 2
    )
    return (
        documents.filter_valid(parsed)
        .select(
            "filename",
            "arrived_at",
            *aliased_columns(
                invoice_number="header.invoice_number", corrects=corrects_expr
            ),
        )
        .filter("invoice_number <> ''")
        .groupBy("invoice_number")
        .agg(
            *aliased_columns(
                corrects="nullif(min_by(corrects, struct(arrived_at, filename)), '')"
            )
        )
    )


def _apply_pointer_jumping(paths: DataFrame) -> DataFrame:
    """Extend each unfinished path by the path that starts at its current endpoint."""
    next_paths = paths.selectExpr(
        "invoice_number AS root", "struct(root, depth, root_seen, finished) AS onward"
    )
    extended_paths = adaptive_skew_join(
        paths.filter("NOT finished"), next_paths, ["root"]
    ).select(
        "invoice_number",
        "corrects",
        *aliased_columns(root="onward.root", depth="depth + onward.depth"),
        *aliased_columns(root_seen="onward.root_seen", finished="onward.finished"),
    )
    return paths.filter("finished").unionByName(extended_paths).hint("rebalance")


def resolve_correction_chains(links: DataFrame) -> DataFrame:
    """Follow the `corrects` links to resolve each invoice number's `root` and `depth`.

    A root is an invoice that corrects nothing or was never delivered (`root_seen` is false). Root and depth
    are null for paths that lead into a cycle.
    """
    links = materialize(links)
    targets = links.selectExpr(
        "invoice_number AS corrects", "corrects IS NULL AS is_original"
    )
    first_hop_cols = aliased_columns(
        root="corrects",
        depth="1L",
        root_seen="is_original IS NOT NULL",
        finished="is_original IS NOT FALSE",
    )
    paths = adaptive_skew_join(
        links.filter("corrects IS NOT NULL"), targets, ["corrects"], "left"
    )
    paths = materialize(paths.select("invoice_number", "corrects", *first_hop_cols))

    # Each iteration resolves at least one path while acyclic paths remain. Once progress stops, only cycles are left.
    unfinished_count = paths.filter("NOT finished").count()
    previous_count = None
    while unfinished_count not in (0, previous_count):
        paths = materialize(_apply_pointer_jumping(paths))
        unfinished_count, previous_count = (
            paths.filter("NOT finished").count(),
            unfinished_count,
        )

    root_cols = aliased_columns(
        root="IF(finished, root, NULL)",
        depth="int(IF(finished, depth, NULL))",
        root_seen="finished AND root_seen",
    )
    originals = links.filter("corrects IS NULL").select(
        "*", *aliased_columns(root="invoice_number", depth="0", root_seen="true")
    )
    return paths.select("invoice_number", "corrects", *root_cols).unionByName(originals)
