"""Brute-force DuckDB reference SQL for the corpus queries with exact results, for testing on small tables."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Connected components: label each row of ``nodes`` with the smallest id reachable via the symmetric ``links`` table.
_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all({_LOWER.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
nodes AS (
    SELECT id, CASE WHEN len(words) < 2 THEN words
        ELSE list_distinct(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]))
        END AS shingles
    FROM worded),
postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT x.id AS a, y.id AS b FROM postings x JOIN postings y ON x.shingle = y.shingle AND x.id <> y.id
    GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))),
{_COMPONENTS}
SELECT id AS doc_id, len(shingles)::BIGINT AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)"""

ARCHIVED_PAGES = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages)
SELECT page_id, payload_bytes::BIGINT AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i: substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + ((('0x' || substr(hex, 1 + 10 * (i // 8), 10))::BIGINT >> (35 - 5 * (i % 8))) & 31), 1)),
        '') AS payload_digest,
    CASE WHEN page_id = last_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(last_id, page_id) AS refers_to
FROM hashed"""

DEDUPLICATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS number FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWER.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM numbered),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
        AND len(list_filter(vector, lambda x: x <> 0)) > 0),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON x.label = y.label AND x.id <> y.id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.93),
{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components"""
