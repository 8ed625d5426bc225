"""Deterministic, size-bounded sampling of whole texts for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from shortlens.llm.blocks import sanitized_text
from shortlens.operators.joins import lookup_join
from shortlens.scratch import materialize

_OVERSAMPLE_TEXTS = 100


def sample_texts(
    docs: DataFrame, label: Column, max_texts: int, max_bytes: int
) -> dict[str, list[str]]:
    """For each non-null label, sample up to ``max_texts`` distinct, non-empty texts totalling at most ``max_bytes``.

    Texts are selected in hash order, so the sample is independent of partitioning. Texts that individually exceed the
    byte limit are ranked last, and one is selected only if its label has no other candidates.
    """
    texts = docs.select(label.alias("label"), sanitized_text().alias("text")).filter(
        "label IS NOT NULL AND text != ''"
    )
    texts = texts.withColumn("draw", xxhash64("text"))
    hashes = materialize(
        texts.select("label", "draw", octet_length("text").alias("size")).distinct(),
        "lots",
    )
    # Prefilter to about twice the requested sample size before ranking, regardless of how many texts a label has.
    is_candidate = (
        pmod("draw", ceil(col("count") / (2 * max_texts + _OVERSAMPLE_TEXTS))) == 0
    )
    rank_window = Window.partitionBy("label").orderBy(
        greatest("size", lit(max_bytes)), "draw"
    )
    selected = (
        lookup_join(
            hashes,
            materialize(hashes.groupBy("label").count().coalesce(1), "labels"),
            "label",
            ["draw"],
        )
        .filter(is_candidate)
        .withColumn("turn", row_number().over(rank_window))
        .filter(col("turn") <= max_texts)
        .withColumn(
            "taken", F.sum("size").over(Window.partitionBy("label").orderBy("turn"))
        )
        .filter((col("taken") <= max_bytes) | (col("turn") == 1))
    )
    texts_by_label: dict[str, list[str]] = {}
    for row in sorted(
        texts.join(broadcast(selected), ["label", "draw"], "left_semi")
        .distinct()
        .collect()
    ):
        texts_by_label.setdefault(row.label, []).append(row.text)
    return texts_by_label
