"""DuckDB reference SQL for the queries expressible in SQL, defining their results independently of their algorithms."""

# Compares the rendered text of every pair of conversations.
FORMATTED_CHATS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), written AS (
    SELECT conv_id, role, '<|im_start|>' || role || chr(10) AS head,
           replace(replace(text, '<|im_start|>', '< |im_start|>'), '<|im_end|>', '< |im_end|>') || '<|im_end|>' AS body,
           row_number() OVER (
               PARTITION BY conv_id
               ORDER BY turn NULLS FIRST, list_position(['system', 'user', 'assistant'], role) NULLS FIRST,
                        md5(length(role) || ':' || role || text)
           ) AS place
    FROM turns
), placed AS (
    SELECT *, sum(length(head) + length(body) + 1) OVER (PARTITION BY conv_id ORDER BY place) - 1 AS stop FROM written
), chats AS (
    SELECT conv_id, count(*) AS n_turns, string_agg(head || body || chr(10), '' ORDER BY place) AS text
    FROM placed GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS conv_id, n_turns, count(*) AS n_copies FROM chats
    WHERE NOT EXISTS (FROM chats AS other WHERE other.n_turns > chats.n_turns AND starts_with(other.text, chats.text))
    GROUP BY n_turns, text
)
SELECT conv_id, n_turns, n_copies, place, (stop - length(head || body))::BIGINT AS start,
       head || body || chr(10) AS text,
       if(role = 'assistant', stop - length(body), NULL)::BIGINT AS loss_start,
       if(role = 'assistant', stop, NULL)::BIGINT AS loss_end
FROM maximal JOIN placed USING (conv_id)
"""

_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Counts the shared shingles of every document pair that has at least one.
SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (s) WHERE a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

_TERM = rf"unnest(regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"

# Scores every document against every benchmark item.
RANKED_DOCUMENTS = f"""
WITH postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM} FROM documents) GROUP BY ALL
), totals AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings
), lengths AS (
    SELECT doc_id, 50 + (50 * sum(tf) * n_docs) // n_terms AS m FROM postings, totals GROUP BY doc_id, n_docs, n_terms
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals GROUP BY term, n_docs
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERM} FROM benchmark)
    JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
