"""DuckDB reference queries for the feature scores, run on views named after the raw inputs."""


def _unpivot_features_sql(feature_pattern: str) -> str:
    return f"""
    SELECT * FROM (SELECT sample_name, (sample_name LIKE 'C%')::INT AS label,
                          COLUMNS('{feature_pattern}')::TEXT FROM mutations)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('{feature_pattern}')))"""


def _information_scores_sql(pairs_sql: str, group_by: str) -> str:
    """Build SQL for entropies and mutual information in nats, given one (x, y) row per sample."""
    return f"""
    SELECT {group_by}, sum(n)::BIGINT AS n_samples, count(DISTINCT [x]) AS n_values,
           sum(n / total * ln(total / with_x)) AS entropy,
           sum(n / total * ln(with_y / n)) AS conditional_entropy,
           sum(n / total * ln(n * total / with_x / with_y)) AS information
    FROM (SELECT *, sum(n) OVER (PARTITION BY {group_by}) AS total,
                 sum(n) OVER (PARTITION BY {group_by}, x) AS with_x,
                 sum(n) OVER (PARTITION BY {group_by}, y) AS with_y
          FROM (SELECT {group_by}, x, y, count(*) AS n FROM ({pairs_sql}) GROUP BY ALL))
    GROUP BY {group_by}"""


def _class_scores_sql(unpivoted_sql: str) -> str:
    return _information_scores_sql(
        f"SELECT feature, value AS x, label AS y FROM ({unpivoted_sql})", "feature"
    )


_UNPIVOTED_MUTATIONS = _unpivot_features_sql("^m[0-9]+$")

CLASS_SCORES = _class_scores_sql(_UNPIVOTED_MUTATIONS)

MUTATION_INFORMATION_GAIN = f"""
SELECT feature, round(entropy / ln(2), 9) AS entropy,
       round(conditional_entropy / ln(2), 9) AS conditional_entropy,
       round(information / ln(2), 9) AS gain,
       row_number() OVER (ORDER BY gain DESC, feature) = 1 AS is_best
FROM ({CLASS_SCORES})
"""

MUTATION_FEATURE_RANKING = f"""
SELECT feature, round(information, 9) AS mutual_information,
       row_number() OVER (ORDER BY mutual_information DESC, feature)::INT AS place
FROM ({CLASS_SCORES})
"""

MUTATION_CLASS_ENTROPIES = f"""
SELECT feature, label, count(*) AS n_samples, round(entropy(coalesce(value, 'null')), 9) AS entropy
FROM ({_UNPIVOTED_MUTATIONS}) GROUP BY feature, label
"""

MUTATION_GAIN_RATIO_SELECTION = f"""
WITH scores AS (
    SELECT feature, round(raw.entropy / ln(2), 9) AS entropy, round(information / ln(2), 9) AS gain,
           CASE WHEN n_values > 1 THEN round(information / raw.entropy, 9) END AS gain_ratio
    FROM ({_class_scores_sql(_unpivot_features_sql("^(m[0-9]+|plate_code)$"))}) raw),
judged AS (
    SELECT *, round(gain * 1e9) * 17 >= sum(round(gain * 1e9)) OVER () AS is_candidate FROM scores)
SELECT *, feature IN (SELECT feature FROM judged WHERE is_candidate AND gain_ratio IS NOT NULL
                      ORDER BY gain_ratio DESC, feature LIMIT 1) AS is_selected
FROM judged
"""

_FEATURE_PAIRS = f"""
    WITH cells AS ({_UNPIVOTED_MUTATIONS})
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
    FROM cells a JOIN cells b USING (sample_name) WHERE a.feature < b.feature"""

MUTATION_PAIRWISE_MUTUAL_INFORMATION = f"""
SELECT feature_a, feature_b, round(information, 9) AS mutual_information
FROM ({_information_scores_sql(_FEATURE_PAIRS, "feature_a, feature_b")})
"""

_BRANCH_SAMPLES = f"""
    SELECT if(m03 = 1, 'L', 'R') AS side, feature, value AS x, label AS y
    FROM ({_UNPIVOTED_MUTATIONS}) JOIN mutations USING (sample_name)
    WHERE m03 IN (0, 1) AND feature <> 'm03'"""

MUTATION_BRANCH_INFORMATION_GAIN = f"""
SELECT side, feature, n_samples, round(entropy / ln(2), 9) AS entropy,
       round(information / ln(2), 9) AS gain
FROM ({_information_scores_sql(_BRANCH_SAMPLES, "side, feature")})
"""
