"""Segment companies by risk profile using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    get,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from shortlens.functions.text import fold, is_current, is_non_empty
from shortlens.operators.enrich import count_notices
from shortlens.scratch import materialize

FEATURES = ("log_packages", "current_share", "branded_share")


def build_company_features(enriched: DataFrame) -> DataFrame:
    """Compute each company's log count of affected packages and its shares of current and branded notices."""
    return (
        enriched.filter(col("company_name").isNotNull())
        .groupBy(fold("company_name").alias("company_key"))
        .agg(
            log1p(count_distinct("package_ndc")).alias("log_packages"),
            (count_notices(enriched, is_current()) / count_notices(enriched)).alias(
                "current_share"
            ),
            (
                count_notices(enriched, is_non_empty("brand_name"))
                / count_notices(enriched)
            ).alias("branded_share"),
        )
    )


def cluster_manufacturers_by_risk(
    enriched: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster companies on standardised features and return each company's features and ``segment``.

    Segments are numbered in ascending order of their centroid's log count of affected packages.
    """
    companies = materialize(build_company_features(enriched), "company-features")
    stats = companies.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        )
    ).first()
    standardised = [
        (col(name) - mean) / std
        for name, (mean, std, varies) in zip(FEATURES, stats)
        if varies
    ]
    if not standardised:
        return companies.withColumn("segment", lit(0))

    features_df = companies.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *companies.columns, get(ranks, col("prediction")).alias("segment")
    )
