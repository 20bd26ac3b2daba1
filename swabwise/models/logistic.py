"""Adjusted odds ratios from a multivariable logistic regression on aggregated case counts.

The counts are sufficient statistics for the likelihood, so Spark scans the cases once and Newton's
method runs on at most 384 profiles. MLlib could fit the same model, but does not detect when the
maximum likelihood estimate (MLE) does not exist and just reports its last iteration's coefficients.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swabwise.functions.columns import alias_columns
from swabwise.operators.insights import INDICATORS
from swabwise.operators.tally import CaseAggregator
from swabwise.schema import columns_to_ddl
from swabwise.sources.small_frames import from_rows

_Z_95 = 1.96
_ODDS_RATIO_COLUMNS = ("odds_ratio", "odds_ratio_low", "odds_ratio_high")


def compute_adjusted_odds_ratios(cases_df: DataFrame) -> DataFrame:
    """Return each indicator's `cases_with` count, adjusted `odds_ratio` and 95% confidence interval.

    Constant indicators are excluded from the model and get null ratios. All ratios are null if
    there is no unique finite MLE, for example under perfect separation or collinearity.
    """
    aggregator = CaseAggregator(cases_df)
    indicator_columns = alias_columns(
        {name: F.expr(f"int({condition})") for name, condition in INDICATORS.items()}
    )
    profiles = (
        cases_df.groupBy(*indicator_columns)
        .agg(aggregator.negatives(), aggregator.positives())
        .collect()
    )
    contingency_table = np.array(sorted(profiles), np.int64).reshape(
        -1, len(INDICATORS) + 2
    )
    contingency_table = contingency_table[contingency_table[:, -2:].any(axis=1)]
    indicators = contingency_table[:, :-2]
    label_counts = contingency_table[:, -2:]

    has_variance = indicators.any(axis=0) & ~indicators.all(axis=0)
    design = np.column_stack(
        [np.ones(len(contingency_table)), indicators[:, has_variance]]
    )
    odds_ratios = np.full((len(INDICATORS), len(_ODDS_RATIO_COLUMNS)), None)
    if _has_finite_mle(design, label_counts) and (
        fit := _fit_newton(design, label_counts, max_steps=500)
    ):
        coefficients, fisher_info = fit
        std_errors = np.sqrt(np.diag(np.linalg.inv(fisher_info)))
        odds_ratios[has_variance] = np.exp(
            coefficients[1:, None] + std_errors[1:, None] * [0, -_Z_95, _Z_95]
        )
    rows = zip(
        INDICATORS, (label_counts.sum(axis=1) @ indicators).tolist(), *odds_ratios.T
    )
    schema = f"indicator string, cases_with bigint, {columns_to_ddl(_ODDS_RATIO_COLUMNS, 'double')}"
    return from_rows(cases_df.sparkSession, rows, schema)


def _has_finite_mle(design: np.ndarray, label_counts: np.ndarray) -> bool:
    """Check whether a unique finite MLE exists.

    Existence depends only on which labels occur for each profile, so counts are capped at 1.
    Newton's method then either converges in a few steps or diverges without its steps shrinking.
    """
    if len(design) == 0 or np.linalg.matrix_rank(design) < design.shape[1]:
        return False
    return _fit_newton(design, np.sign(label_counts), max_steps=20) is not None


def _fit_newton(
    design: np.ndarray, label_counts: np.ndarray, max_steps: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the MLE coefficients and Fisher information, or None if the fit does not converge."""
    negatives, positives = label_counts.T.astype(float)
    coefficients = np.zeros(design.shape[1])
    for _ in range(max_steps):
        logits = design @ coefficients
        p_positive, p_negative = np.exp(-np.logaddexp(0, [-logits, logits]))
        fisher_info = (
            design.T * ((negatives + positives) * p_positive * p_negative) @ design
        )
        try:
            step = np.linalg.solve(
                fisher_info,
                design.T @ (positives * p_negative - negatives * p_positive),
            )
        except np.linalg.LinAlgError:
            return None
        max_logit_change = np.abs(design @ step).max()
        coefficients += step * min(1, 2 / max(max_logit_change, 2))
        if max_logit_change < 1e-9:
            return coefficients, fisher_info
    return None
