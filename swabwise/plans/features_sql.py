"""DuckDB reference SQL for the queries in `features` that involve no randomness."""

from swabwise.plans.inputs_sql import CASES, FEATURES, render_per_column


def _correlation_sql(left: str, right: str) -> str:
    expr = f"corr({left}, {right})"
    return f"CASE WHEN abs({expr}) < 1e-12 THEN 0 WHEN isfinite({expr}) THEN {expr} END"


CORRELATION_MATRIX = f"""
WITH {CASES},
codes AS (SELECT case_id, name, code FROM cases UNPIVOT (code FOR name IN ({FEATURES}, label)))
SELECT a.name AS column_a, b.name AS column_b, {_correlation_sql("a.code", "b.code")} AS correlation
FROM codes a JOIN codes b USING (case_id) GROUP BY 1, 2
"""

SITE_LABEL_CORRELATION = f"""
WITH {CASES}
SELECT site_id, feature, count(*) AS cases, {_correlation_sql("code", "label")} AS correlation
FROM cases UNPIVOT (code FOR feature IN ({FEATURES})) GROUP BY 1, 2
"""

FEATURE_SCREENING = f"""
WITH {CASES}
SELECT feature, {_correlation_sql("code", "label")} AS correlation,
    (abs(correlation) >= 0.05) IS TRUE AS kept
FROM cases UNPIVOT (code FOR feature IN ({FEATURES})) GROUP BY 1
"""

CLASS_WEIGHTS = f"""
WITH {CASES}
SELECT label, count(*) AS cases, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM cases GROUP BY label
"""

WEIGHTED_FEATURE_VECTORS = f"""
WITH {CASES}
SELECT case_id, [{render_per_column(FEATURES, "{0}::DOUBLE")}] AS features, label,
    (SELECT count(*) / count(DISTINCT label) FROM cases) / count(*) OVER (PARTITION BY label)
        AS weight
FROM cases
"""
