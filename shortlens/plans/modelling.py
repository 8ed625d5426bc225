"""Publish a model's predictions together with its evaluation metrics and feature effects."""

import logging

from pyspark.sql import DataFrame

from shortlens.models.traits import TrainingResult
from shortlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_predictions(
    result: TrainingResult, output: Warehouse, name: str
) -> DataFrame:
    """Publish the predictions as table ``name`` and return the stored table.

    Also publishes ``<name>_quality`` (holdout metrics compared with the baseline) and ``<name>_effects``.
    """
    snapshot = output.publish(
        {
            name: result.predictions,
            f"{name}_quality": result.quality,
            f"{name}_effects": result.effects,
        }
    )
    if log.isEnabledFor(logging.INFO):
        for row in snapshot.table(f"{name}_quality").collect():
            log.info("Held-out quality of %s: %s", name, row.asDict())
    return snapshot.table(name)
