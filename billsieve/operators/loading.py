"""Select the delivered invoice files to load into the invoice table.

Files are deduplicated by filename and loaded atomically. A rejected or empty delivery does not mark its filename
as loaded, so the supplier can resend a corrected file.
"""

from pyspark.sql import DataFrame

from billsieve.functions import text
from billsieve.functions.sql import case_when, aliased_columns, union_by_name
from billsieve.operators import documents
from billsieve.operators.bloom import BloomFilter
from billsieve.operators.skew import (
    Lookup,
    build_key_set,
    looks_small,
    restrict,
    adaptive_skew_join,
)
from billsieve.rules import INVOICE_GLOB
from billsieve.schemas import DELIVERY_KEY, INVOICE_LINES

IS_LOADABLE = "reject_reason IS NULL AND size(items) > 0"


def count_files(files: DataFrame) -> DataFrame:
    """Return a single row with the number of deliveries, regardless of their content."""
    return files.agg(*aliased_columns(files="count(*)"))


def get_loaded_filenames(stored: DataFrame, among: DataFrame) -> DataFrame:
    """Return the filenames in `among` that already exist in the stored table.

    The history is first filtered to the incoming filenames. When the inbox is small, Spark broadcasts those
    filenames and scans a single column of the history without shuffling it.
    """
    return (
        stored.select("filename")
        .distinct()
        .join(among.select("filename").distinct(), "filename", "left_semi")
    )


def filter_new_files(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of `incoming` whose filename is not in the stored table."""
    return adaptive_skew_join(
        incoming, get_loaded_filenames(stored, incoming), ["filename"], "left_anti"
    )


def _deduplicate_deliveries(
    parsed: DataFrame, agg_func: str, loaded_filenames: DataFrame | None = None
) -> DataFrame:
    """Keep one loadable delivery per filename not in `loaded_filenames`, selected by `agg_func` on arrival time.

    Filenames are counted first so that only the items of resent files are shuffled. If there are too many duplicate
    filenames to broadcast, a Bloom filter selects them; if the input is small, all deliveries are shuffled once. In both
    cases a loaded filename is added as a row with null arrival time and items, which sorts first and excludes its deliveries.
    """

    def deduplicate_by_filename(df: DataFrame) -> DataFrame:
        agg_cols = aliased_columns(
            chosen=f"{agg_func}(struct(arrived_at, header, items), struct(arrived_at))"
        )
        return df.groupBy("filename").agg(*agg_cols).select("filename", "chosen.*")

    loadable = parsed.filter(IS_LOADABLE).select(*DELIVERY_KEY, "header", "items")
    candidates = (
        loadable
        if loaded_filenames is None
        else union_by_name(loadable, loaded_filenames)
    )
    if not looks_small(loadable):
        count_cols = aliased_columns(claims="count(*)", deliveries="count(items)")
        duplicates = Lookup.of(
            candidates.groupBy("filename")
            .agg(*count_cols)
            .filter("claims > 1 AND deliveries > 0")
        )
        if duplicates.is_small:
            unique = adaptive_skew_join(
                loadable, duplicates.rows, ["filename"], "left_anti"
            )
            resent = restrict(
                loadable,
                duplicates.rows.filter("claims = deliveries").select("filename"),
            )
            return union_by_name(unique, deduplicate_by_filename(resent))
        bloom = BloomFilter(duplicates.stored.select("filename"), duplicates.count)
        return union_by_name(
            bloom.stopped(loadable),
            deduplicate_by_filename(bloom.sift(candidates)).filter("items IS NOT NULL"),
        )
    return deduplicate_by_filename(candidates).filter("items IS NOT NULL")


def get_new_deliveries(parsed: DataFrame, loaded_filenames: DataFrame) -> DataFrame:
    """Return the earliest loadable delivery for each filename not in `loaded_filenames`.

    `parsed` may be read several times, so it should be materialized.
    """
    return _deduplicate_deliveries(parsed, "min_by", loaded_filenames)


def get_new_lines(parsed: DataFrame, loaded_filenames: DataFrame) -> DataFrame:
    """Return the invoice lines of the deliveries selected by `get_new_deliveries`."""
    return documents.extract_lines(get_new_deliveries(parsed, loaded_filenames))


def get_first_usable_deliveries(
    deliveries: DataFrame, loaded_filenames: DataFrame
) -> DataFrame:
    """Return the earliest delivery with `usable_rows` for each filename not yet loaded, with that count as `rows_loaded`."""
    candidates = union_by_name(
        deliveries.filter("usable_rows > 0").selectExpr(
            *DELIVERY_KEY, "usable_rows AS rows_loaded"
        ),
        loaded_filenames,
    )
    earliest = candidates.groupBy("filename").agg(
        *aliased_columns(claim="min(struct(arrived_at, rows_loaded))")
    )
    return earliest.select("filename", "claim.*").filter("rows_loaded > 0")


def get_latest_deliveries(parsed: DataFrame) -> DataFrame:
    """Return the latest loadable delivery for each filename, whether or not it was already loaded."""
    return _deduplicate_deliveries(parsed, "max_by")


def classify_deliveries(
    files: DataFrame, stored: DataFrame, glob: str = INVOICE_GLOB
) -> DataFrame:
    """Dry-run a load, returning each delivery's outcome, rejection reason and the number of lines it would add."""
    invoices = documents.filter_invoice_files(files, glob)
    parse_results = documents.parse(invoices).selectExpr(
        *DELIVERY_KEY, "reject_reason", "size(items) AS item_count"
    )
    # Only duplicate filenames can conflict with an earlier delivery, so only those files are parsed again.
    resent_filenames = (
        invoices.groupBy("filename").count().filter("count > 1").select("filename")
    )
    loadable = (
        documents.parse(restrict(invoices, resent_filenames))
        .filter(IS_LOADABLE)
        .select(*DELIVERY_KEY)
    )
    load_state = (
        union_by_name(
            loadable,
            get_loaded_filenames(stored, invoices).selectExpr(
                "filename", "true AS is_stored"
            ),
        )
        .groupBy("filename")
        .agg(
            *aliased_columns(taken_at="min(arrived_at)", is_stored="bool_or(is_stored)")
        )
    )
    outcome = case_when(
        [
            ("ALREADY_LOADED", "is_stored OR taken_at < arrived_at"),
            ("REJECTED", "reject_reason IS NOT NULL"),
            ("NO_ITEMS", "item_count = 0"),
        ],
        otherwise="LOADED",
    )
    detail_cols = aliased_columns(
        reason="IF(outcome = 'REJECTED', reject_reason, NULL)",
        lines="IF(outcome = 'LOADED', item_count, 0L)",
    )
    classified = adaptive_skew_join(
        parse_results, load_state, ["filename"], "left"
    ).select("*", *aliased_columns(outcome=outcome))
    ignored = files.filter(f"NOT {text.matches_glob('filename', glob)}")
    outcomes = union_by_name(
        classified, ignored.selectExpr(*DELIVERY_KEY, "'IGNORED' AS outcome")
    )
    return outcomes.select(*DELIVERY_KEY, "outcome", *detail_cols)


def compare_resent_files(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each valid delivery of an already loaded filename with its stored lines, as multisets.

    'HALF_LOADED' means the stored lines are a strict subset of the delivery; 'CHANGED' means some are not in it.
    The line total is derived, so it is not compared.
    """
    compare_cols = [name for name in INVOICE_LINES.names if name != "total"]
    normalized_cols = [
        "round(unit_price, 6) + 0D AS unit_price" if name == "unit_price" else name
        for name in compare_cols
    ]
    loaded_filenames = build_key_set(get_loaded_filenames(stored, files), "filename")
    resent = documents.filter_valid(documents.parse(restrict(files, loaded_filenames)))

    sent_groups = (
        documents.extract_lines(resent)
        .selectExpr("arrived_at", *normalized_cols)
        .groupBy("arrived_at", *compare_cols)
    )
    stored_groups = (
        restrict(stored, loaded_filenames)
        .selectExpr(*normalized_cols)
        .groupBy(*compare_cols)
    )
    matched = adaptive_skew_join(
        sent_groups.agg(*aliased_columns(sent="count(*)")),
        stored_groups.agg(*aliased_columns(kept="count(*)")),
        compare_cols,
    )
    deliveries = (
        resent.selectExpr(*DELIVERY_KEY, "size(items) AS sent", "0L AS paired")
        .unionByName(
            matched.selectExpr(
                *DELIVERY_KEY, "least(sent, kept) AS paired", "0 AS sent"
            )
        )
        .groupBy(*DELIVERY_KEY)
        .agg(*aliased_columns(sent_lines="sum(sent)", paired="sum(paired)"))
    )
    verdict_expr = case_when(
        [("CHANGED", "stored_lines > paired"), ("HALF_LOADED", "sent_lines > paired")],
        "SAME",
    )
    stored_counts = stored.groupBy("filename").agg(
        *aliased_columns(stored_lines="count(*)")
    )
    return adaptive_skew_join(deliveries, stored_counts, ["filename"]).select(
        *DELIVERY_KEY,
        "stored_lines",
        "sent_lines",
        *aliased_columns(
            only_stored="stored_lines - paired",
            only_sent="sent_lines - paired",
            verdict=verdict_expr,
        ),
    )
