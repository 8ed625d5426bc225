"""Predict shortage duration with ridge regression of ln(1 + days) on product and package features."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, sqrt

from shortlens.functions.classes import package_type
from shortlens.functions.dates import days_until_update
from shortlens.functions.text import fold
from shortlens.models.traits import (
    TrainingResult,
    cell_columns,
    aggregate_cells,
    fit,
    product_features,
    with_baseline,
)
from shortlens.operators.joins import lookup_join
from shortlens.scratch import materialize


def train_duration_model(
    enriched: DataFrame, hold_out_every: int = 5
) -> TrainingResult:
    """Train on resolved notices, holding out and scoring those whose id is a multiple of ``hold_out_every``.

    Reports the RMSE of ln(1 + days) for the model and for a baseline that predicts each dosage form's mean.
    """
    features = {**product_features("ndc_dosage_form"), "package": package_type()}
    resolved = enriched.filter(fold("status") == "resolved").select(
        "shortage_id",
        days_until_update().alias("actual_days"),
        *cell_columns(
            features, "shortage_id", col("shortage_id") % hold_out_every == 0
        ),
    )
    examples = materialize(resolved, "duration-examples").filter(
        col("actual_days") >= 0
    )
    cells = aggregate_cells(examples, log1p("actual_days"))
    estimator = LinearRegression(solver="normal")
    model, cells, effects = fit(
        cells, estimator, lambda mean: mean, lambda x: greatest(x, lit(0.0))
    )

    squared_error = col("spread") + (col("label") - col("estimate")) ** 2
    metrics = (
        with_baseline(cells)
        .unpivot(
            ["weight", "label", "spread"],
            ["model", "baseline"],
            "predictor",
            "estimate",
        )
        .groupBy("predictor")
        .agg(
            F.sum("weight").alias("held_out_examples"),
            sqrt(F.sum(col("weight") * squared_error) / F.sum("weight")).alias(
                "log_days_rmse"
            ),
        )
    )
    predictions = lookup_join(
        examples.filter("is_held_out"),
        cells.select("cell", "model"),
        "cell",
        ["shortage_id"],
    ).select("shortage_id", "actual_days", expm1("model").alias("predicted_days"))
    return TrainingResult(model, predictions, metrics, effects)
