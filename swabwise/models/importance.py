"""Model-agnostic feature importance, both global and per prediction."""

from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swabwise.functions.coding import FEATURE_CARDINALITIES
from swabwise.functions.columns import alias_columns, explode_rows
from swabwise.functions.stats import log_loss
from swabwise.models.scoring import predict
from swabwise.operators.drift import compute_code_distribution
from swabwise.schema import FEATURES


def compute_permutation_importance(
    counts_df: DataFrame, risks_df: DataFrame
) -> DataFrame:
    """Compute each feature's permutation importance (`loss_rise`) from materialized case counts.

    This is the exact mean log loss increase over all permutations: each case is scored with every
    code of the feature, weighted by that code's frequency. `place` 1 has the largest increase.
    """
    loss = log_loss(F.col("label"), F.col("p_positive"))
    feature_codes = explode_rows(
        {"feature": feature, "code": code}
        for feature, cardinality in FEATURE_CARDINALITIES.items()
        for code in range(cardinality)
    )
    # Safe to broadcast: `compute_code_distribution` returns 17 rows, one per (feature, code).
    permuted_df = (
        predict(counts_df, risks_df)
        .select(*counts_df.columns, loss.alias("own_loss"), feature_codes)
        .join(F.broadcast(compute_code_distribution(counts_df)), ["feature", "code"])
        .withColumns(
            {name: F.expr(f"if(feature = '{name}', code, {name})") for name in FEATURES}
        )
    )
    weight = F.col("cases") * F.col("share")
    loss_increase = F.try_divide(
        F.sum((loss - F.col("own_loss")) * weight), F.sum(weight)
    )
    return (
        predict(permuted_df, risks_df)
        .groupBy("feature")
        .agg(loss_increase.alias("loss_rise"))
        .withColumn(
            "place", F.row_number().over(Window.orderBy(F.desc("loss_rise"), "feature"))
        )
    )


def compute_shapley_values(risks_df: DataFrame) -> DataFrame:
    """Return `p_positive`, `p_blank` and `effect_<feature>` for each profile in a risk table.

    `p_blank` is the baseline risk, with all features set to 0. Each effect is an exact Shapley
    value: the feature's marginal contribution averaged over all feature orderings. Effects
    therefore sum to `p_positive - p_blank`, and a feature with code 0 contributes nothing.
    """
    features = [column for column in risks_df.columns if column in FEATURES]
    num_features = len(features)
    coalition_mask = F.col("given")
    p_positive = F.col("p_positive")
    in_coalition = {
        name: F.bit_get(coalition_mask, F.lit(bit)) == 1
        for bit, name in enumerate(features)
    }
    coalitions_df = risks_df.select(
        F.struct(*features).alias("form"),
        F.explode(F.sequence(F.lit(0), F.lit(2**num_features - 1))).alias("given"),
    ).withColumns(
        {
            name: F.col("form")[name] * in_coalition[name].cast("int")
            for name in features
        }
    )
    weights = F.lit(
        [
            1 / (num_features * comb(num_features - 1, size))
            for size in range(num_features)
        ]
    )

    def shapley_value(name: str) -> Column:
        coalition_size = F.bit_count(coalition_mask)
        weight = F.when(in_coalition[name], weights[coalition_size - 1]).otherwise(
            -weights[coalition_size]
        )
        return F.sum(
            F.when(F.col("form")[name] != 0, weight * p_positive).otherwise(0.0)
        )

    return (
        predict(coalitions_df, risks_df)
        .groupBy("form")
        .agg(
            F.max_by(p_positive, coalition_mask).alias("p_positive"),
            F.min_by(p_positive, coalition_mask).alias("p_blank"),
            *alias_columns(
                {f"effect_{name}": shapley_value(name) for name in features}
            ),
        )
        .select("form.*", "*")
        .drop("form")
    )
