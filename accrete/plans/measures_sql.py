"""DuckDB reference queries for information measures, run on views named after the raw inputs."""

DISTRIBUTION_ENTROPY_CHECK = """
SELECT pair_id, side, count(*) AS n_outcomes, round(sum(p), 9) AS total,
       bool_and(p >= 0) AND abs(sum(p) - 1) <= 1e-6 AS is_valid,
       round(sum(CASE WHEN p > 0 THEN -p * log2(p) ELSE 0 END), 9) AS entropy
FROM (SELECT *, CASE WHEN isfinite(prob) THEN prob ELSE 0 END AS p FROM outcome_probs)
GROUP BY pair_id, side
"""

DISTRIBUTION_KL_DIVERGENCE = """
WITH scaled AS (
    SELECT pair_id, side, outcome, prob / sum(prob) OVER (PARTITION BY pair_id, side) AS share
    FROM outcome_probs WHERE isfinite(prob) AND prob > 0),
p AS (SELECT * FROM scaled WHERE side = 'p'),
q AS (SELECT * FROM scaled WHERE side = 'q'),
divergences AS (
    SELECT pair_id, sum(coalesce(p.share * ln(p.share / q.share), 'infinity'::DOUBLE)) AS nats
    FROM p LEFT JOIN q USING (pair_id, outcome)
    WHERE pair_id IN (SELECT pair_id FROM q) GROUP BY pair_id)
SELECT pair_id, round(nats, 9) AS kl_divergence
FROM (SELECT DISTINCT pair_id FROM outcome_probs) LEFT JOIN divergences USING (pair_id)
"""

DOCUMENT_CHARACTER_ENTROPY = """
SELECT doc_id, len(characters) AS n_characters, list_unique(characters)::BIGINT AS n_distinct,
       CASE WHEN text = '' THEN 0 ELSE round(list_entropy(characters), 9) END AS entropy
FROM (SELECT *, regexp_extract_all(text, '(?s).') AS characters FROM documents)
"""
