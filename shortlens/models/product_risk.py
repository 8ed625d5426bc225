"""Predict product shortage risk with logistic regression on product and package features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    exp,
    floor,
    log,
    log2,
    substring,
    try_divide,
)

from shortlens.functions.classes import PACKAGE_RULES, package_type
from shortlens.models.traits import (
    TrainingResult,
    cell_columns,
    aggregate_cells,
    fit,
    product_features,
    with_baseline,
)
from shortlens.operators.joins import lookup_join
from shortlens.operators.ordering import SLICE_COLUMN, Slices
from shortlens.operators.supply import flag_packages_in_shortage
from shortlens.scratch import materialize

# Products whose NDC ends in one of these digits form the holdout set.
HELD_OUT_DIGITS = ("0", "5")

# Keeps the log odds finite when the shortage rate is 0 or 1.
_LOG_ODDS_EPSILON = 1e-6


def train_product_risk_model(
    notices: DataFrame, packages: DataFrame, products: DataFrame
) -> TrainingResult:
    """Train a classifier and predict each product's shortage probability. Notices are used only for the labels.

    Reports ROC AUC for the model and for a baseline that predicts each dosage form's shortage rate.
    """
    package_flags = {f"has_{keyword}": label for keyword, label in PACKAGE_RULES}
    packaging = (
        flag_packages_in_shortage(notices, packages)
        .withColumn("package_type", package_type("description"))
        .groupBy("product_ndc")
        .agg(
            bool_or("is_short").alias("is_short"),
            floor(log2(count("*"))).alias("size_class"),
            *(
                bool_or(col("package_type") == label).alias(name)
                for name, label in package_flags.items()
            ),
        )
    )
    features = {
        **product_features("dosage_form"),
        **{name: col(name) for name in ("size_class", *package_flags)},
    }
    examples = materialize(
        products.join(packaging, "product_ndc", "left").select(
            "product_ndc",
            col("is_short").eqNullSafe(True).alias("is_short"),
            *cell_columns(
                features,
                "product_ndc",
                substring("product_ndc", -1, 1).isin(*HELD_OUT_DIGITS),
            ),
        ),
        "risk-examples",
    )
    cells = aggregate_cells(examples, col("is_short").cast("double"), "is_short")
    estimator = LogisticRegression(family="binomial", tol=1e-5)
    model, cells, effects = fit(
        cells, estimator, _log_odds, lambda logit: 1 / (1 + exp(-logit))
    )

    scores = with_baseline(cells).unpivot(
        ["weight", "label"], ["model", "baseline"], "predictor", "score"
    )
    risk_scores = cells.groupBy("cell").agg(F.max("model").alias("risk_score"))
    predictions = lookup_join(examples, risk_scores, "cell", ["product_ndc"]).drop(
        "cell", "traits", "fold"
    )
    return TrainingResult(model, predictions, area_under_roc(scores), effects)


def _log_odds(share: Column) -> Column:
    return log((share + _LOG_ODDS_EPSILON) / (1 - share + _LOG_ODDS_EPSILON))


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC per ``predictor``: the probability that a positive has a higher ``score`` than a negative.

    Ties count as half. Distinct scores are range-partitioned into slices, so the number of negatives below a score is
    the running total within its slice plus the totals of all preceding slices.
    """
    positives = col("short")
    negatives = col("others")
    score_counts = scores.groupBy("predictor", "score").agg(
        F.sum(col("weight") * col("label")).alias("short"),
        F.sum(col("weight") * (1 - col("label"))).alias("others"),
    )
    score_counts = materialize(score_counts, "score-levels")
    local_rank = (
        F.sum(negatives).over(
            Window.partitionBy(SLICE_COLUMN, "predictor").orderBy("score")
        )
        - negatives / 2
    )
    slice_offset = (
        F.sum(negatives).over(Window.partitionBy("predictor").orderBy(SLICE_COLUMN))
        - negatives
    )
    return (
        Slices.of(score_counts, ["predictor", "score"])
        .deal(score_counts)
        .withColumn("wins", positives * local_rank)
        .groupBy("predictor", SLICE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in ("wins", "short", "others")))
        .withColumn("wins", col("wins") + positives * slice_offset)
        .groupBy("predictor")
        .agg(
            (F.sum(positives) + F.sum(negatives))
            .cast("long")
            .alias("held_out_examples"),
            try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias(
                "roc_auc"
            ),
        )
    )
