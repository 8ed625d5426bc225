"""Register warehouse tables and views in the Spark SQL catalog.

A warehouse with a namespace publishes its tables and views there as persistent views, which every session that shares
the catalog can query without this library. Any warehouse can also be attached to one session as temporary views.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shortlens import schemas
from shortlens.operators.views import VIEWS
from shortlens.session import run_concurrently
from shortlens.sources.warehouse import Snapshot

# Persistent views are stored as SQL text. These queries return the same rows as the operators of the same names.
VIEW_SQL = {
    "current_package_shortages": """
        SELECT min(shortage_generic_name) AS generic_name, min(company_name) AS company_name, min(status) AS status,
               min(product_ndc) AS product_ndc, package_ndc, min(package_description) AS package_description,
               min(therapeutic_category) AS therapeutic_category, initial_posting_date, update_date
        FROM {enriched} WHERE lower(status) = 'current'
        GROUP BY package_ndc, initial_posting_date, update_date,
                 lower(shortage_generic_name), lower(company_name), lower(therapeutic_category)""",
    "multi_package_shortages": """
        SELECT product_ndc, min(shortage_generic_name) AS generic_name, min(company_name) AS manufacturer,
               count(DISTINCT package_ndc) AS affected_packages
        FROM (SELECT DISTINCT product_ndc, package_ndc, shortage_generic_name, company_name
              FROM {enriched} WHERE product_ndc IS NOT NULL)
        GROUP BY product_ndc, lower(shortage_generic_name), lower(company_name) HAVING affected_packages > 1""",
    "manufacturer_risk_analysis": """
        SELECT min_by(DISTINCT company_name, company_name) AS company_name,
               count(DISTINCT package_ndc) AS affected_packages, count(DISTINCT product_ndc) AS affected_products,
               count(DISTINCT if(lower(status) = 'current', package_ndc, NULL)) AS current_shortage_packages
        FROM {enriched} WHERE company_name IS NOT NULL GROUP BY lower(company_name)""",
    "current_manufacturer_risk": """
        SELECT min_by(DISTINCT company_name, company_name) AS company_name,
               count(DISTINCT package_ndc) AS current_affected_packages,
               count(DISTINCT product_ndc) AS current_affected_products
        FROM {enriched} WHERE company_name IS NOT NULL AND lower(status) = 'current' GROUP BY lower(company_name)""",
}

# Rank and broadcast the distinct package counts (`levels`) rather than the companies. This stays small because
# n packages in shortage yield at most sqrt(2n) + 1 distinct counts.
MANUFACTURER_SCORECARD = """
WITH levels AS (
    SELECT current_affected_packages, count(*) AS companies
    FROM current_manufacturer_risk
    GROUP BY current_affected_packages
), ranks AS (
    SELECT current_affected_packages,
           1 + sum(companies) OVER (ORDER BY current_affected_packages DESC) - companies AS risk_rank
    FROM levels
), spread AS (
    SELECT lower(manufacturer) AS company_key, count(*) AS product_groups
    FROM multi_package_shortages
    GROUP BY lower(manufacturer)
)
SELECT /*+ BROADCAST(ranks) */
       lower(present.company_name) AS company_key,
       ever.affected_packages,
       present.current_affected_packages,
       present.current_affected_products,
       coalesce(spread.product_groups, 0) AS multi_package_groups,
       ranks.risk_rank
FROM current_manufacturer_risk AS present
JOIN manufacturer_risk_analysis AS ever ON lower(ever.company_name) = lower(present.company_name)
LEFT JOIN spread ON spread.company_key = lower(present.company_name)
JOIN ranks ON ranks.current_affected_packages = present.current_affected_packages
"""


def register_views(enriched: DataFrame) -> None:
    """Register the enriched table and its four views as temporary views, replacing any existing definitions.

    A view that fails analysis because of a missing column is dropped instead, so that the monitor detects it.
    """
    enriched.createOrReplaceTempView(schemas.ENRICHED)
    for name, build_view in VIEWS.items():
        try:
            build_view(enriched).createOrReplaceTempView(name)
        except AnalysisException:
            enriched.sparkSession.catalog.dropTempView(name)


def attach(snapshot: Snapshot) -> None:
    """Register all of a snapshot's tables and published views as temporary views in its session."""
    for name in snapshot.tables:
        snapshot.table(name).createOrReplaceTempView(name)
    if snapshot.views:
        register_views(snapshot.table(schemas.ENRICHED))


def catalog_name(snapshot: Snapshot, name: str) -> str:
    """Return the SQL identifier of a warehouse table or view, qualified with the namespace if there is one."""
    return (
        _quote_identifier([*snapshot.namespace.split("."), name])
        if snapshot.namespace
        else name
    )


def publish(snapshot: Snapshot, namespace_path: str) -> None:
    """Create or replace persistent views over a snapshot's files. A missing namespace is created at ``namespace_path``.

    Views are replaced individually, not atomically, so a concurrent query over several tables may see two versions.
    """

    def create_view(name: str, query: str) -> None:
        snapshot.spark.sql(
            f"CREATE OR REPLACE VIEW {catalog_name(snapshot, name)} AS {query}"
        )

    def build_scan_query(name: str) -> str:
        table = snapshot.tables[name]
        columns = ", ".join(StructType.fromDDL(table.columns).names)
        return " UNION ALL ".join(
            f"SELECT {columns} FROM {_quote_identifier(['parquet', folder])}"
            for folder in table.folders
        )

    location = namespace_path.replace("\\", "\\\\").replace("'", "\\'")
    snapshot.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(snapshot.namespace.split('.'))} LOCATION '{location}'"
    )
    tables = {
        name: build_scan_query(name)
        for name in schemas.WAREHOUSE_TABLES
        if name in snapshot.tables
    }
    views = {
        name: VIEW_SQL[name].format(enriched=catalog_name(snapshot, schemas.ENRICHED))
        for name in snapshot.views
    }
    for queries in (tables, views):
        run_concurrently(
            snapshot.spark,
            {
                name: partial(create_view, name, query)
                for name, query in queries.items()
            },
        )


def _quote_identifier(parts: Iterable[str]) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)
