"""DuckDB SQL equivalents of the queries in `queries.documents`, built on a flat segments table."""


def parse_integer(expr: str, sql_type: str = "INTEGER") -> str:
    """Return SQL that parses a string as an optionally signed integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}, ' ') AS {sql_type}) END"


def parse_finite_number(expr: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or null if invalid."""
    value = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def to_micros(price: str) -> str:
    """Return SQL that converts a stored price to integer micros (millionths)."""
    return f"CAST(try_cast({price}::VARCHAR AS DECIMAL(18, 6))::DECIMAL(38, 6) * 1000000 AS HUGEINT)"


def divide_half_up(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers and rounds to the nearest integer, with ties away from zero."""
    magnitude = f"(2 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"(sign({numerator}) * sign({denominator}) * ({magnitude}))"


def to_cents(micros: str) -> str:
    """Return SQL that rounds micros to integer cents."""
    return divide_half_up(micros, "10000")


INVOICE_FILES = "SELECT * FROM edi_files WHERE starts_with(filename, '810_') AND ends_with(filename, '.txt')"

NORMALIZED_FILES = rf"""
SELECT filename, arrived_at, regexp_replace(regexp_replace(text, '^\x{{FEFF}}', ''), '[\r\n]', '', 'g') AS text
FROM ({INVOICE_FILES})"""

SEGMENTS = f"""
SELECT filename, arrived_at, (n - 1)::INTEGER AS pos, segment,
       string_split(segment, '*')[1] AS tag, string_split(segment, '*') AS elements
FROM (SELECT filename, arrived_at, unnest(pieces) AS segment, generate_subscripts(pieces, 1) AS n
      FROM (SELECT filename, arrived_at, string_split(text, '~') AS pieces FROM ({NORMALIZED_FILES})))"""

# DuckDB lists are 1-indexed, so element n is elements[n + 1].
PARSED_CTES = f"""
segments AS MATERIALIZED ({SEGMENTS}),
headers AS (
    SELECT filename, arrived_at, pos, segment, len(elements) AS width, elements[3] AS invoice_number,
           CASE WHEN regexp_full_match(elements[2], '[0-9]{{8}}') AND elements[2] >= '0001'
                THEN try_strptime(elements[2], '%Y%m%d')::DATE END AS invoice_date,
           elements[5] AS po_number, elements[8] AS doc_type,
           pos = max(pos) OVER (PARTITION BY filename, arrived_at) AS is_last
    FROM segments WHERE tag = 'BIG'),
items AS (
    SELECT s.filename, s.arrived_at, s.pos, s.segment, elements[2] AS line_number, elements[8] AS sku,
           {parse_integer("elements[3]")} AS quantity, elements[4] AS measure_unit,
           CASE WHEN elements[5] = '' THEN 0 ELSE {parse_finite_number("elements[5]")} END AS unit_price,
           next_elements[6] AS description, next_elements[1] AS next_tag,
           h.pos AS header_pos, coalesce(h.is_last, false) AS attached
    FROM (SELECT *, lead(elements) OVER (PARTITION BY filename, arrived_at ORDER BY pos) AS next_elements
          FROM segments) s
    ASOF LEFT JOIN headers h ON s.filename = h.filename AND s.arrived_at = h.arrived_at AND s.pos > h.pos
    WHERE tag = 'IT1'),
rejects AS (
    SELECT *, reason NOT IN ('ITEM_NOT_ATTACHED', 'NEXT_NOT_PID') AS fatal
    FROM (SELECT filename, arrived_at, -1 AS pos, NULL::VARCHAR AS segment, 'NO_HEADER' AS reason
          FROM ({INVOICE_FILES}) ANTI JOIN headers USING (filename, arrived_at)
          UNION ALL
          SELECT filename, arrived_at, pos, segment,
                 CASE WHEN width < 3 THEN 'SHORT_HEADER' WHEN invoice_date IS NULL THEN 'BAD_DATE'
                      WHEN width < 8 THEN 'SHORT_HEADER' END
          FROM headers
          UNION ALL
          SELECT filename, arrived_at, pos, segment,
                 CASE WHEN NOT attached THEN 'ITEM_NOT_ATTACHED' WHEN sku IS NULL THEN 'SHORT_ITEM'
                      WHEN quantity IS NULL THEN 'BAD_QUANTITY' WHEN unit_price IS NULL THEN 'BAD_PRICE'
                      WHEN description IS NULL THEN 'NO_DESCRIPTION' WHEN next_tag <> 'PID' THEN 'NEXT_NOT_PID' END
          FROM items SEMI JOIN headers USING (filename, arrived_at))
    WHERE reason IS NOT NULL),
valid AS (
    SELECT * FROM headers ANTI JOIN (SELECT * FROM rejects WHERE fatal) USING (filename, arrived_at) WHERE is_last),
billed AS (
    SELECT i.filename, i.arrived_at, i.pos, header_pos, po_number, invoice_number, invoice_date, doc_type,
           quantity, unit_price, round_even(quantity * unit_price * 100, 0) / 100 AS total,
           replace(description, '''', '') AS description, sku, measure_unit, NOT attached AS recovered
    FROM (SELECT * FROM items SEMI JOIN valid USING (filename, arrived_at)) i
    JOIN headers h ON i.filename = h.filename AND i.arrived_at = h.arrived_at AND i.header_pos = h.pos),
sent_lines AS (SELECT * EXCLUDE (header_pos, recovered) FROM billed WHERE NOT recovered),
envelopes AS (
    SELECT filename, arrived_at, coalesce(trim(isa[7], ' '), '') AS sender, trim(isa[14], ' ') AS control
    FROM (SELECT filename, arrived_at, arg_min(elements, pos) FILTER (tag = 'ISA') AS isa
          FROM segments GROUP BY ALL))"""

ELEMENTS = f"""
SELECT filename, arrived_at, pos, tag, (n - 1)::INTEGER AS element_no, value
FROM (SELECT *, unnest(elements) AS value, generate_subscripts(elements, 1) AS n FROM ({SEGMENTS})) WHERE n > 1"""

HEADER_AND_ITEM_SEGMENTS = f"SELECT * FROM ({SEGMENTS}) WHERE tag IN ('BIG', 'IT1')"

HEADERS = f"WITH {PARSED_CTES} SELECT * EXCLUDE (segment, width) FROM headers"

LAST_HEADERS = f"SELECT * EXCLUDE (is_last) RENAME (pos AS header_pos) FROM ({HEADERS}) WHERE is_last"

ITEMS = f"WITH {PARSED_CTES} SELECT * EXCLUDE (segment) FROM items"

DESCRIBED_ITEMS = f"SELECT * EXCLUDE (header_pos, attached) FROM ({ITEMS})"

ATTACHED_ITEMS = f"""
SELECT * EXCLUDE (attached) FROM ({ITEMS}) JOIN ({LAST_HEADERS}) USING (filename, arrived_at, header_pos)"""

REJECTS = f"WITH {PARSED_CTES} SELECT * FROM rejects"

NESTED_INVOICES = f"""
WITH {PARSED_CTES}
SELECT filename, arrived_at, invoice_number, invoice_date, po_number, doc_type, coalesce(listed, []) AS items
FROM valid LEFT JOIN (
    SELECT filename, arrived_at,
           list(struct_pack(line_number, sku, quantity, measure_unit, unit_price, description) ORDER BY pos) AS listed
    FROM items WHERE attached GROUP BY ALL) USING (filename, arrived_at)"""

SENT_LINES = f"WITH {PARSED_CTES} SELECT * FROM sent_lines"

LINES_OF_EVERY_INVOICE = f"""
WITH {PARSED_CTES}
SELECT * FROM billed ANTI JOIN (
    SELECT * FROM billed WHERE sku IS NULL OR quantity IS NULL OR unit_price IS NULL OR description IS NULL
) USING (filename, arrived_at)"""

INVOICES_BY_ORDER = f"""
SELECT po_number, count(*) AS invoice_count, sum(len(items))::BIGINT AS item_count,
       list(struct_pack(filename, arrived_at, invoice_number, invoice_date, doc_type, item_count := len(items)::INTEGER)
            ORDER BY filename, arrived_at) AS invoices
FROM ({NESTED_INVOICES}) GROUP BY po_number"""

CONTROL_TOTALS = f"""
WITH {PARSED_CTES},
trailers AS (
    SELECT filename, arrived_at, arg_max(elements, pos) FILTER (tag = 'TDS') AS tds,
           arg_max(elements, pos) FILTER (tag = 'CTT') AS ctt, arg_max(elements, pos) FILTER (tag = 'SE') AS se,
           max(pos) FILTER (tag = 'SE') AS se_pos
    FROM segments SEMI JOIN valid USING (filename, arrived_at) GROUP BY ALL),
sums AS (
    SELECT filename, arrived_at, count(*) AS n, sum(quantity * {to_micros("unit_price")}) AS millionths
    FROM sent_lines GROUP BY ALL)
SELECT *, coalesce(declared_cents = actual_cents AND declared_items = actual_items
                   AND declared_segments = actual_segments, false) AS balanced
FROM (SELECT filename, arrived_at,
             {parse_integer("tds[2]", "BIGINT")} AS declared_cents,
             try_cast({to_cents("if(n IS NULL, 0, millionths)")} AS BIGINT) AS actual_cents,
             {parse_integer("ctt[2]", "BIGINT")} AS declared_items, coalesce(n, 0) AS actual_items,
             {parse_integer("se[2]", "BIGINT")} AS declared_segments,
             se_pos::BIGINT + 1 - (SELECT max(pos) FROM segments s WHERE s.filename = t.filename
                 AND s.arrived_at = t.arrived_at AND tag = 'ST' AND pos < se_pos) AS actual_segments
      FROM trailers t LEFT JOIN sums USING (filename, arrived_at))"""

SENDER_QUALITY = f"""
WITH {PARSED_CTES},
verdicts AS (SELECT filename, arrived_at, bool_or(fatal) AS is_rejected FROM rejects GROUP BY ALL),
reasons AS (
    SELECT sender, reason, count(DISTINCT (filename, arrived_at)) AS n
    FROM rejects JOIN envelopes USING (filename, arrived_at) WHERE fatal GROUP BY ALL)
SELECT sender, count(*) AS deliveries, count(DISTINCT filename) AS file_names,
       count(*) FILTER (is_rejected) AS rejected, count(*) FILTER (NOT is_rejected) AS warned,
       rejected / deliveries AS reject_rate,
       (SELECT reason FROM reasons r WHERE r.sender = e.sender ORDER BY n DESC, reason LIMIT 1) AS top_reason
FROM envelopes e LEFT JOIN verdicts USING (filename, arrived_at) GROUP BY sender"""

INTERCHANGE_GAPS = f"""
WITH {PARSED_CTES},
seen AS (
    SELECT DISTINCT sender, control::BIGINT AS n FROM envelopes
    WHERE sender <> '' AND regexp_full_match(control, '[0-9]{{1,9}}'))
SELECT sender, n + 1 AS first_missing, next_n - 1 AS last_missing, next_n - n - 1 AS missing
FROM (SELECT *, lead(n) OVER (PARTITION BY sender ORDER BY n) AS next_n FROM seen) WHERE next_n > n + 1"""

SEGMENT_PROFILE = f"""
SELECT tag, element_no, count(*) AS segments, count(DISTINCT (filename, arrived_at)) AS deliveries,
       count(nullif(value, '')) AS filled, count(DISTINCT nullif(value, '')) AS distinct_values,
       max(length(value))::INTEGER AS longest
FROM ({ELEMENTS}) GROUP BY ALL"""

CORRECTION_CHAINS = f"""
WITH RECURSIVE {PARSED_CTES},
speakers AS (
    SELECT * FROM valid WHERE invoice_number <> ''
    QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY arrived_at, filename) = 1),
links AS MATERIALIZED (
    SELECT invoice_number,
           (SELECT nullif(elements[3], '') FROM segments s WHERE s.filename = v.filename AND s.arrived_at = v.arrived_at
            AND s.pos > v.pos AND tag = 'REF' AND elements[2] = 'OI' ORDER BY s.pos LIMIT 1) AS corrects
    FROM speakers v),
walks AS (
    SELECT invoice_number, invoice_number AS reached, [invoice_number] AS path FROM links
    UNION ALL
    SELECT w.invoice_number, corrects, list_append(path, corrects)
    FROM walks w JOIN links l ON l.invoice_number = reached WHERE NOT list_contains(path, corrects)),
roots AS (
    SELECT w.invoice_number, reached AS root, (len(path) - 1)::INTEGER AS depth, l.invoice_number IS NOT NULL AS seen
    FROM walks w LEFT JOIN links l ON l.invoice_number = reached WHERE corrects IS NULL)
SELECT invoice_number, corrects, root, depth, coalesce(seen, false) AS root_seen
FROM links LEFT JOIN roots USING (invoice_number)"""
