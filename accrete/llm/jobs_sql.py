"""DuckDB SQL equivalents of selected corpus jobs, over views named after the raw inputs."""

from string import ascii_lowercase, ascii_uppercase

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
listed AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda n: array_to_string(words[n:n + 4], ' ')
    )) AS own
    FROM split WHERE len(words) > 0),
shingles AS (SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM listed),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, coalesce(len(own), 0) AS n_shingles, component_id
FROM (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN listed USING (doc_id)
"""

DOCUMENTS_WITHOUT_REPEATS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, count(*) OVER ahead = 50 AS is_full, md5(string_agg(word, ' ') OVER ahead) AS content
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT *, is_full AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_repeat
    FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

_TERMS_SQL = rf"""unnest(regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BENCHMARK_MATCHES = f"""
WITH held AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents)
    GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM held GROUP BY ALL),
norms AS (SELECT doc_id, 25 + 75 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term,
        floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM held GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)
    JOIN held USING (term) JOIN weights USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
