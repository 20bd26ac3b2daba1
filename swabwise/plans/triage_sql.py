"""DuckDB SQL equivalents of the queries in `triage`."""

from swabwise.plans.inputs_sql import POSITIVES, PREDICTIONS

ACCURACY_AND_LOSS = f"""
WITH {PREDICTIONS}
SELECT model_name, count(*) AS predictions, count(*) FILTER (says = label) AS correct,
    avg((says = label)::INT) AS accuracy, avg(-ln(if(label = 1, p, 1 - p))) AS log_loss
FROM (SELECT *, least(greatest(risk, 1e-7), 1 - 1e-7) AS p FROM predictions)
GROUP BY model_name
"""

CLASS_REPORT = f"""
WITH {PREDICTIONS}
SELECT model_name, wanted AS label,
    count(*) FILTER (p.label = wanted) AS support,
    count(*) FILTER (says = wanted) AS predicted,
    count(*) FILTER (p.label = wanted AND says = wanted) AS hits,
    hits / nullif(predicted, 0) AS precision_score,
    hits / nullif(support, 0) AS recall_score,
    2 * hits / nullif(support + predicted, 0) AS f1_score
FROM (SELECT *, unnest([0, 1]) AS wanted FROM predictions) p
GROUP BY model_name, wanted
"""

THRESHOLD_SWEEP = f"""
WITH {PREDICTIONS},
decided AS (
    SELECT model_name, label, k::INT AS threshold_percent, risk >= k / 100 AS alarm
    FROM (SELECT *, unnest(range(101)) AS k FROM predictions)),
counted AS (
    SELECT model_name, threshold_percent,
        count(*) FILTER (alarm AND label = 1) AS true_positives,
        count(*) FILTER (alarm AND label = 0) AS false_positives,
        count(*) FILTER (NOT alarm AND label = 1) AS false_negatives,
        count(*) FILTER (NOT alarm AND label = 0) AS true_negatives,
        avg((alarm::INT = label)::INT) AS accuracy
    FROM decided GROUP BY ALL)
SELECT *, row_number() OVER (
    PARTITION BY model_name ORDER BY true_positives + true_negatives DESC, threshold_percent
    ) = 1 AS best
FROM counted
"""

RANKING_METRICS = f"""
WITH {PREDICTIONS},
ranked AS (
    SELECT model_name, label,
        rank() OVER (PARTITION BY model_name ORDER BY risk)
            + (count(*) OVER (PARTITION BY model_name, risk) - 1) / 2 AS mid_rank,
        avg(label) OVER (PARTITION BY model_name ORDER BY risk DESC) AS share_from_here
    FROM predictions)
SELECT model_name, {POSITIVES} AS positives, count(*) FILTER (label = 0) AS negatives,
    (avg(mid_rank) FILTER (label = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc,
    avg(share_from_here) FILTER (label = 1) AS average_precision
FROM ranked GROUP BY model_name
"""

CALIBRATION = f"""
WITH {PREDICTIONS}
SELECT model_name, least(floor(risk * 10), 9)::INT AS band, count(*) AS predictions,
    {POSITIVES} AS positives, avg(risk) AS mean_risk, avg(label) AS positive_rate,
    avg(pow(risk - label, 2)) AS brier_score
FROM predictions GROUP BY ALL
"""

SEGMENT_ERROR_RATES = f"""
WITH {PREDICTIONS}
SELECT model_name, age_60_above, sex, known_contact, count(*) AS predictions,
    {POSITIVES} AS positives, avg((says = label)::INT) AS accuracy,
    avg(1 - says) FILTER (label = 1) AS miss_rate, avg(says) FILTER (label = 0) AS false_alarm_rate
FROM predictions GROUP BY ALL
"""

DISAGREEMENT = f"""
WITH {PREDICTIONS},
latest AS (
    SELECT case_id, model_name, risk, says = label AS hit FROM predictions
    QUALIFY row_number() OVER (
        PARTITION BY case_id, model_name ORDER BY scored_at DESC NULLS LAST, score_id DESC) = 1)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_cases,
    count(*) FILTER (a.hit AND b.hit) AS both_right,
    count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
    count(*) FILTER (NOT a.hit AND b.hit) AS only_b_right,
    count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
    avg(abs(a.risk - b.risk)) AS mean_risk_gap
FROM latest a JOIN latest b ON a.case_id = b.case_id AND a.model_name < b.model_name
GROUP BY ALL
"""

VERDICTS = """
SELECT score_id, (p >= 0.5)::INT AS prediction, p * 100 AS risk_percent,
    printf('%s Likelihood (%.1f%%)', if(p >= 0.5, 'High', 'Low'), abs(p * 100)) AS verdict
FROM (SELECT *, if(risk BETWEEN 0 AND 1 AND NOT isnan(risk), risk, NULL) AS p FROM triage_scores)
"""
