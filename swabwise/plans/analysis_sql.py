"""DuckDB reference SQL for the queries in `analysis`."""

from swabwise.plans.inputs_sql import (
    CASES,
    ENCODED_REQUESTS,
    FEATURES,
    POSITIVES,
    PREVALENCES,
    SYMPTOMS,
    render_per_column,
)

_SYMPTOM_TEMPLATE = """
    SELECT '{0}' AS symptom, count(*) FILTER ({0} = 1) AS positives_with, avg({0}) AS prevalence
    FROM cases WHERE label = 1"""
_SYMPTOM_COUNTS = render_per_column(SYMPTOMS, _SYMPTOM_TEMPLATE, " UNION ALL ")

TOTAL_CASES = f"WITH {CASES} SELECT count(*) AS cases FROM cases"

OUTCOME_COUNTS = (
    f"WITH {CASES} SELECT corona, count(*) AS cases FROM cases GROUP BY ALL"
)

SYMPTOM_PREVALENCE = f"WITH {CASES} SELECT {PREVALENCES} FROM cases"

AGE_BY_OUTCOME = f"""
WITH {CASES} SELECT age_60_above, corona, count(*) AS cases FROM cases GROUP BY ALL
"""

CONTACT_BY_OUTCOME = f"""
WITH {CASES} SELECT known_contact, corona, count(*) AS cases FROM cases GROUP BY ALL
"""

CASE_TALLY = (
    f"WITH {CASES} SELECT {FEATURES}, label, count(*) AS cases FROM cases GROUP BY ALL"
)

INSIGHT_REPORT = f"""
WITH {CASES}
SELECT 'symptom' AS insight, symptom AS item, 'positive' AS outcome, positives_with AS cases,
    prevalence
FROM ({_SYMPTOM_COUNTS})
UNION ALL SELECT 'total', 'all', 'all', count(*), NULL FROM cases
UNION ALL SELECT 'outcome', 'all', corona, count(*), NULL FROM cases GROUP BY 3
UNION ALL SELECT 'age', age_60_above::VARCHAR, corona, count(*), NULL FROM cases GROUP BY 2, 3
UNION ALL SELECT 'contact', known_contact::VARCHAR, corona, count(*), NULL FROM cases GROUP BY 2, 3
"""

SYMPTOM_RANKING = f"""
WITH {CASES}
SELECT *, (row_number() OVER (ORDER BY positives_with DESC, symptom))::INT AS place
FROM ({_SYMPTOM_COUNTS})
"""

CONTACT_LIFT = f"""
WITH {CASES},
rates AS (
    SELECT known_contact, count(*) AS cases, {POSITIVES} AS positives, avg(label) AS positive_rate
    FROM cases GROUP BY 1)
SELECT r.*, r.positive_rate / base.positive_rate AS lift,
    10 * r.positives::HUGEINT * base.cases > 17 * base.positives::HUGEINT * r.cases
        AS over_70_percent
FROM rates r LEFT JOIN rates base ON base.known_contact = 0 AND base.positives > 0
"""

_INDICATOR_TEMPLATE = """
    SELECT '{0}' AS indicator,
        count(*) FILTER ({0} = 1 AND label = 1) AS a, count(*) FILTER ({0} = 1 AND label = 0) AS b,
        count(*) FILTER ({0} = 0 AND label = 1) AS c, count(*) FILTER ({0} = 0 AND label = 0) AS d
    FROM flags"""
_INDICATORS = f"{SYMPTOMS}, age_60_above, sex, abroad, confirmed_contact"

INDICATOR_STRENGTH = f"""
WITH {CASES},
flags AS (
    SELECT *, (known_contact = 1)::INT AS abroad, (known_contact = 2)::INT AS confirmed_contact
    FROM cases)
SELECT indicator,
    a AS with_positive, b AS with_negative, c AS without_positive, d AS without_negative,
    (a / nullif(a + b, 0)) / (nullif(c, 0) / (c + d)) AS risk_ratio,
    a::DOUBLE * d / nullif(b::DOUBLE * c, 0) AS odds_ratio,
    (a + b + c + d) * pow(a::HUGEINT * d - b::HUGEINT * c, 2)
        / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0) AS chi_square
FROM ({render_per_column(_INDICATORS, _INDICATOR_TEMPLATE, " UNION ALL ")})
"""

SYMPTOM_COMBINATION_RATES = f"""
WITH {CASES}
SELECT *, positives / nullif(sum(positives) OVER (), 0) AS share_of_positives,
    (rank() OVER (ORDER BY positive_rate DESC))::INT AS place
FROM (
    SELECT {SYMPTOMS}, count(*) AS cases, {POSITIVES} AS positives,
        {POSITIVES} / count(*) AS positive_rate
    FROM cases GROUP BY ALL)
"""

SEGMENT_TOTALS = f"""
WITH {CASES}
SELECT age_60_above, sex, known_contact, count(*) AS cases, {POSITIVES} AS positives,
    avg(label) AS positive_rate, {PREVALENCES}
FROM cases GROUP BY CUBE (age_60_above, sex, known_contact) HAVING count(*) > 0
"""

TOP_SYMPTOMS = f"""
WITH {CASES},
counted AS (
    SELECT district, age_60_above, symptom,
        count(*) FILTER (present = 1) AS positives_with, avg(present) AS prevalence
    FROM (SELECT * FROM cases LEFT JOIN test_sites USING (site_id) WHERE label = 1)
        UNPIVOT (present FOR symptom IN ({SYMPTOMS}))
    GROUP BY ALL)
SELECT district, age_60_above,
    (row_number() OVER (PARTITION BY district, age_60_above ORDER BY positives_with DESC, symptom)
        )::INT AS place,
    symptom, positives_with, prevalence
FROM counted WHERE positives_with > 0 QUALIFY place <= 2
"""

SITE_INSIGHTS = f"""
WITH {CASES}
SELECT site_id, site_name, district, count(label) AS cases, {POSITIVES} AS positives,
    count(*) FILTER (age_60_above = 1) AS age60_cases,
    count(*) FILTER (age_60_above = 1 AND label = 1) AS age60_positives,
    count(*) FILTER (known_contact = 2) AS confirmed_cases,
    count(*) FILTER (known_contact = 2 AND label = 1) AS confirmed_positives,
    avg(label) AS positive_rate,
    avg(label) / (SELECT nullif(avg(label), 0) FROM cases) AS rate_ratio,
    {PREVALENCES}
FROM cases FULL JOIN test_sites USING (site_id) GROUP BY 1, 2, 3
"""

POSITIVITY_TREND = f"""
WITH {CASES},
daily AS (
    SELECT district, test_date, count(*) AS cases, {POSITIVES} AS positives
    FROM cases LEFT JOIN test_sites USING (site_id) WHERE test_date IS NOT NULL GROUP BY ALL)
SELECT d.*, sum(w.cases)::BIGINT AS cases_7d, sum(w.positives)::BIGINT AS positives_7d,
    sum(w.positives) / sum(w.cases) AS positive_rate_7d
FROM daily d JOIN daily w ON d.district IS NOT DISTINCT FROM w.district
    AND d.test_date - w.test_date BETWEEN 0 AND 6
GROUP BY ALL
"""

REQUEST_DRIFT = f"""
WITH {CASES}, {ENCODED_REQUESTS},
codes (feature, code) AS (VALUES {render_per_column(FEATURES, "('{0}', 0), ('{0}', 1)")}, ('known_contact', 2)),
asked AS (
    SELECT date_trunc('month', received_at)::DATE AS month_start, feature, code,
        count(*) FILTER (given = code) AS requests, avg((given = code)::INT) AS request_share
    FROM (SELECT DISTINCT * FROM coded_requests) UNPIVOT (given FOR feature IN ({FEATURES}))
        JOIN codes USING (feature)
    GROUP BY ALL),
tested AS (
    SELECT feature, code, avg((given = code)::INT) AS case_share
    FROM cases UNPIVOT (given FOR feature IN ({FEATURES})) JOIN codes USING (feature)
    GROUP BY ALL)
SELECT asked.*, case_share,
    (request_share - case_share) * ln(nullif(request_share, 0) / nullif(case_share, 0)) AS drift
FROM asked LEFT JOIN tested USING (feature, code)
"""
