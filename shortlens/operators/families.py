"""Group companies and labelers linked by shortage notices into supply families."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_distinct, explode, when

from shortlens.functions.text import is_current, normalize_name_key
from shortlens.operators.components import connected_components
from shortlens.operators.joins import lookup_join
from shortlens.scratch import materialize


def build_manufacturer_families(enriched: DataFrame) -> DataFrame:
    """Return each firm with its family's name, size and number of packages currently in shortage.

    A notice of any status forms an edge between its company and its product's labeler. A family is a connected
    component of that graph, named after the member that sorts first. One family may contain most firms, so its
    members are only counted, never collected.
    """
    edges = materialize(
        enriched.select(
            normalize_name_key("company_name").alias("company"),
            normalize_name_key("manufacturer").alias("labeler"),
            when(is_current(), col("package_ndc")).alias("current_package"),
        ).distinct(),
        "ties",
    )
    nodes = (
        edges.select(explode(array("company", "labeler")).alias("node"))
        .dropna()
        .distinct()
    )
    members = materialize(
        connected_components(nodes, edges.select("company", "labeler")).toDF(
            "firm_name", "family_name"
        ),
        "members",
    )
    firm_packages = edges.select(
        col("company").alias("firm_name"), "current_package"
    ).dropna()
    family_packages = lookup_join(
        firm_packages, members, "firm_name", ["current_package"], "inner"
    ).drop("firm_name")
    families = (
        members.unionByName(family_packages, allowMissingColumns=True)
        .groupBy("family_name")
        .agg(
            count("firm_name").alias("family_size"),
            count_distinct("current_package").alias("family_current_packages"),
        )
    )
    return lookup_join(members, families, "family_name", ["firm_name"]).select(
        "firm_name", *families.columns
    )
