"""Feature encoding, baseline and result type shared by the two predictive models.

All features are categorical, so examples with the same feature values and fold are aggregated into one weighted *cell*.
Training and evaluation run on the cells, and the raw examples are scanned only twice: to aggregate and to score them.

Each feature is target-encoded as a single number (``signal``): the difference between the category's smoothed mean
label and the global training mean. This supports any cardinality without dropping categories. Training examples use
out-of-fold encodings, since features with many rare categories would otherwise cause target leakage.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    greatest,
    least,
    lit,
    map_from_entries,
    md5,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    try_divide,
    unhex,
    var_pop,
    when,
)

from shortlens.functions.text import fold, is_non_empty
from shortlens.operators.joins import lookup_join
from shortlens.scratch import materialize

_NUM_FOLDS = 10

# Bounds on the prior weight (pseudo-count) used to shrink each category's mean towards the global mean.
_LEAST_PRIOR, _GREATEST_PRIOR = 0.05, 1000.0


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its predictions, evaluation metrics and feature effects."""

    model: Model | None
    """The fitted model, or None if the training set was empty."""
    predictions: DataFrame
    quality: DataFrame
    """Holdout metrics, with one row per ``predictor`` ('model' and 'baseline')."""
    effects: DataFrame
    """The learned ``coefficient`` of each feature value (``trait``). Higher means longer duration or greater risk."""


def product_features(dosage_form_col: str) -> dict[str, Column]:
    """Return the product feature expressions by name. The dosage form, read from ``dosage_form_col``, comes first."""
    return {
        "form": fold(dosage_form_col),
        "route": fold("route"),
        "type": fold("product_type"),
        "approval": fold("marketing_category"),
        "branded": is_non_empty("brand_name"),
        "finished": col("finished"),
    }


def cell_columns(
    features: Mapping[str, Column], key: str, is_held_out: Column
) -> list[Column]:
    """Return the columns ``is_held_out``, ``traits`` ('name=value' strings), ``fold`` and their hash, ``cell``.

    A null feature is encoded as its name alone. Holdout examples are assigned to a separate fold.
    """
    tokens = array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )
    fold_id = when(is_held_out, _NUM_FOLDS).otherwise(
        pmod(F.hash(key), lit(_NUM_FOLDS))
    )
    key_cols = [
        is_held_out.alias("is_held_out"),
        tokens.alias("traits"),
        fold_id.alias("fold"),
    ]
    return [*key_cols, unhex(md5(to_json(struct(*key_cols)))).alias("cell")]


def aggregate_cells(examples: DataFrame, label: Column, *group_cols: str) -> DataFrame:
    """Compute the count (``weight``), mean ``label`` and label variance (``spread``) per cell and ``group_cols``."""
    aggs = (
        F.count("*").alias("weight"),
        avg(label).alias("label"),
        var_pop(label).alias("spread"),
    )
    return materialize(
        examples.groupBy("cell", "is_held_out", "traits", "fold", *group_cols).agg(
            *aggs
        ),
        "cells",
    )


def fit(
    cells: DataFrame,
    estimator: Estimator,
    link: Callable[[Column], Column],
    inverse_link: Callable[[Column], Column],
) -> tuple[Model | None, DataFrame, DataFrame]:
    """Fit a linear estimator on the training cells. Return the model, all cells with predictions in ``model``, and the
    feature effects. ``link`` maps a mean label to the linear predictor scale, and ``inverse_link`` maps it back.
    """
    weight, label = col("weight"), col("label")
    moments = (
        F.sum(weight * moment) / F.sum(weight)
        for moment in (label, label * label + col("spread"))
    )
    num_examples, global_mean, mean_square = (
        cells.filter(~col("is_held_out")).agg(F.sum(weight), *moments).first()
    )
    if not num_examples:
        null_double = lit(None).cast("double")
        empty_effects = cells.limit(0).select(
            lit("").alias("trait"), null_double.alias("coefficient")
        )
        return None, cells.withColumn("model", null_double), empty_effects

    exploded = cells.select("*", posexplode("traits").alias("place", "trait"))
    encodings = materialize(
        _compute_target_encodings(
            exploded, global_mean, mean_square - global_mean**2, link
        ),
        "signals",
    )
    fold_encoding = struct("place", col("by_fold")[col("fold")].alias("signal"))
    features = (
        lookup_join(
            exploded.select("cell", "fold", "trait"), encodings, "trait", ["cell"]
        )
        .groupBy("cell")
        .agg(sort_array(collect_set(fold_encoding))["signal"].alias("signals"))
    )
    encoded = materialize(cells.join(features, "cell"), "features")
    estimator.setParams(
        weightCol="weight", regParam=1 / num_examples, standardization=False
    )
    model = estimator.fit(
        encoded.filter(~col("is_held_out")).withColumn(
            "features", array_to_vector("signals")
        )
    )

    coefficients = model.coefficients.toArray().tolist()
    raw_prediction = (
        sum(coef * col("signals")[i] for i, coef in enumerate(coefficients))
        + model.intercept
    )
    effects = encodings.select(
        "trait", (lit(coefficients)[col("place")] * col("signal")).alias("coefficient")
    )
    return (
        model,
        encoded.select(*cells.columns, inverse_link(raw_prediction).alias("model")),
        effects,
    )


def _compute_target_encodings(
    exploded: DataFrame,
    global_mean: float,
    variance: float,
    link: Callable[[Column], Column],
) -> DataFrame:
    """Compute each category's target encoding on the full training set (``signal``) and out of fold (``by_fold``)."""
    weight = when(col("is_held_out"), 0.0).otherwise(col("weight"))
    sums = F.sum(weight * (col("label") - global_mean)).alias("excess"), F.sum(
        weight
    ).alias("examples")
    fold_stats = materialize(
        exploded.groupBy("place", "trait", "fold").agg(*sums), "trait-folds"
    )
    prior = lit(_estimate_prior_weights(fold_stats, variance))[col("place")]

    def encode(residual_sum: Column, count: Column) -> Column:
        return link(global_mean + residual_sum / (count + prior)) - link(
            lit(global_mean)
        )

    out_of_fold_sums = (
        F.sum(name).over(Window.partitionBy("trait")) - col(name)
        for name in ("excess", "examples")
    )
    return (
        fold_stats.withColumn("outside", encode(*out_of_fold_sums))
        .groupBy("place", "trait")
        .agg(
            encode(F.sum("excess"), F.sum("examples")).alias("signal"),
            map_from_entries(collect_list(struct("fold", "outside"))).alias("by_fold"),
        )
    )


def _estimate_prior_weights(fold_stats: DataFrame, variance: float) -> list[float]:
    """Estimate each feature's prior weight as the ratio of within-category to between-category label variance."""
    count = col("examples")
    num_categories = F.count("*")
    ss_between = F.sum(col("excess") ** 2 / count)
    var_within = try_divide(
        F.sum(count) * variance - ss_between, F.sum(count) - num_categories
    )
    var_between = try_divide(
        ss_between - (num_categories - 1) * var_within,
        F.sum(count) - F.sum(count * count) / F.sum(count),
    )
    prior = greatest(
        least(when(var_between > 0, var_within / var_between), lit(_GREATEST_PRIOR)),
        lit(_LEAST_PRIOR),
    )
    category_stats = fold_stats.groupBy("place", "trait").agg(
        F.sum("excess").alias("excess"), F.sum(count).alias("examples")
    )
    return [
        weight
        for _, weight in sorted(
            category_stats.filter(count > 0).groupBy("place").agg(prior).collect()
        )
    ]


def with_baseline(cells: DataFrame) -> DataFrame:
    """Return holdout cells with ``baseline``: their dosage form's mean training label, or the global mean if unseen."""
    cells = cells.withColumn("form", col("traits")[0])
    training = cells.filter(~col("is_held_out"))
    mean = (F.sum(col("label") * col("weight")) / F.sum("weight")).alias("baseline")
    held_out = lookup_join(
        cells.filter("is_held_out"),
        training.groupBy("form").agg(mean),
        "form",
        ["cell"],
    )
    return held_out.withColumn(
        "baseline", coalesce("baseline", training.agg(mean).scalar())
    )
