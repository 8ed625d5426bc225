"""Approximate aggregations and ML models. These have no reference SQL; the tests check error bounds instead."""

from pyspark.sql import DataFrame, SparkSession

from shortlens.models import segments
from shortlens.models.duration import train_duration_model
from shortlens.models.product_risk import train_product_risk_model
from shortlens.operators import sketches
from shortlens.plans.modelling import publish_predictions
from shortlens.queries import inputs


def approx_manufacturer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of packages and products in shortage, per company and overall."""
    return sketches.approx_manufacturer_risk(
        inputs.load_counts_with_packages(spark, data_dir, "company_name", "status")
    )


def approx_duration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper tail of shortage duration for each product type."""
    return sketches.approx_duration_quartiles(inputs.load_enriched(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent packages and companies in the notices, with approximate counts."""
    return sketches.approx_frequent_values(inputs.notices(spark, data_dir))


def shortage_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a time-to-resolution model, publish its holdout error, and return predictions for the holdout notices."""
    trained_model = train_duration_model(inputs.load_enriched(spark, data_dir))
    return publish_predictions(
        trained_model, inputs.create_empty_warehouse(spark), "predicted_durations"
    )


def product_shortage_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a product shortage risk model, publish its holdout metrics, and score every product."""
    trained_model = train_product_risk_model(
        *inputs.load_notices_and_directory(spark, data_dir)
    )
    return publish_predictions(
        trained_model, inputs.create_empty_warehouse(spark), "product_risk"
    )


def manufacturer_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into four risk segments by breadth of shortages, current share and branded share."""
    return segments.cluster_manufacturers_by_risk(
        inputs.load_counts_with_products(spark, data_dir, "company_name", "status")
    )
