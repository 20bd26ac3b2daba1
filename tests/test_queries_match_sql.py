"""Every query expressible in SQL matches its DuckDB reference query on the same tables."""

import pytest

from swabwise.plans import (
    analysis,
    analysis_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    replays,
    replays_sql,
    triage,
    triage_sql,
)
from tests.support import assert_tables_equal, run_sql

REFERENCE_SQL = {
    loading.load_case_files: loading_sql.LOADED_CASES,
    loading.infer_file_types: loading_sql.FILE_TYPES,
    loading.file_load_audit: loading_sql.LINE_COUNTS,
    loading.encode_cases: loading_sql.ENCODED_CASES,
    loading.preview_cases: loading_sql.FIRST_CASES,
    loading.high_risk_segment: loading_sql.HIGH_RISK_CASES,
    loading.raw_value_audit: loading_sql.RAW_VALUE_COUNTS,
    loading.site_unknown_rates: loading_sql.UNKNOWN_RATES,
    loading.unknown_answer_outcomes: loading_sql.UNKNOWN_OUTCOMES,
    loading.encode_requests: loading_sql.REQUEST_FEATURES,
    loading.validate_requests: loading_sql.INVALID_REQUESTS,
    loading.upsert_case_updates: loading_sql.UPDATED_CASES,
    loading.refresh_insights: loading_sql.COUNT_DELTAS,
    analysis.total_cases: analysis_sql.TOTAL_CASES,
    analysis.outcome_counts: analysis_sql.OUTCOME_COUNTS,
    analysis.symptom_prevalence: analysis_sql.SYMPTOM_PREVALENCE,
    analysis.age_by_outcome: analysis_sql.AGE_BY_OUTCOME,
    analysis.contact_by_outcome: analysis_sql.CONTACT_BY_OUTCOME,
    analysis.case_tally: analysis_sql.CASE_TALLY,
    analysis.insight_report: analysis_sql.INSIGHT_REPORT,
    analysis.symptom_ranking: analysis_sql.SYMPTOM_RANKING,
    analysis.contact_lift: analysis_sql.CONTACT_LIFT,
    analysis.indicator_strength: analysis_sql.INDICATOR_STRENGTH,
    analysis.symptom_combination_rates: analysis_sql.SYMPTOM_COMBINATION_RATES,
    analysis.risk_segment_totals: analysis_sql.SEGMENT_TOTALS,
    analysis.top_symptoms_by_segment: analysis_sql.TOP_SYMPTOMS,
    analysis.site_insights: analysis_sql.SITE_INSIGHTS,
    analysis.district_positivity_trend: analysis_sql.POSITIVITY_TREND,
    analysis.request_feature_drift: analysis_sql.REQUEST_DRIFT,
    features.correlation_matrix: features_sql.CORRELATION_MATRIX,
    features.site_label_correlation: features_sql.SITE_LABEL_CORRELATION,
    features.select_features: features_sql.FEATURE_SCREENING,
    features.class_weights: features_sql.CLASS_WEIGHTS,
    features.weighted_feature_vectors: features_sql.WEIGHTED_FEATURE_VECTORS,
    triage.score_accuracy_and_loss: triage_sql.ACCURACY_AND_LOSS,
    triage.class_report: triage_sql.CLASS_REPORT,
    triage.threshold_sweep: triage_sql.THRESHOLD_SWEEP,
    triage.score_auc: triage_sql.RANKING_METRICS,
    triage.score_calibration: triage_sql.CALIBRATION,
    triage.segment_accuracy: triage_sql.SEGMENT_ERROR_RATES,
    triage.model_disagreement: triage_sql.DISAGREEMENT,
    triage.render_verdicts: triage_sql.VERDICTS,
    replays.stream_load_case_files: replays_sql.LOADED_CASES,
    replays.stream_insights: replays_sql.GROUP_INSIGHTS,
    replays.stream_case_updates: replays_sql.CASE_STATUSES,
    replays.stream_request_hours: replays_sql.HOURLY_REQUESTS,
    replays.stream_live_accuracy: replays_sql.DAILY_ACCURACY,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_tables_equal(
        query(spark, data_dir).toArrow(), run_sql(data_dir, REFERENCE_SQL[query])
    )
