"""Queries for NDC code recovery, fuzzy name matching and firm entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from shortlens.operators import families, firms, matching
from shortlens.queries import inputs
from shortlens.queries import shared_sql as sql


def recover_unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve unmatched notice codes to packages, ignoring zero padding, spaces and missing hyphens."""
    return matching.recover_unmatched_codes(
        inputs.notices(spark, data_dir), inputs.packages(spark, data_dir)
    )


RECOVER_UNMATCHED_CODES_SQL = """
WITH codes AS (
    SELECT *, trim(package_ndc, ' ') AS code,
           if(regexp_full_match(code, '[0-9]+-[0-9]+-[0-9]+'), [ltrim(g, '0') FOR g IN split(code, '-')], NULL) AS parts
    FROM (SELECT package_ndc, count(*) AS notice_count
          FROM raw_drug_shortages ANTI JOIN raw_ndc_packaging USING (package_ndc)
          WHERE package_ndc IS NOT NULL GROUP BY 1
          UNION ALL BY NAME SELECT package_ndc, product_ndc FROM raw_ndc_packaging)
), unmatched AS (FROM codes WHERE notice_count IS NOT NULL
), listed AS (FROM codes WHERE notice_count IS NULL AND parts IS NOT NULL
), candidates (package_ndc, package, product) AS (
    SELECT unmatched.package_ndc, listed.package_ndc, listed.product_ndc FROM unmatched JOIN listed USING (parts)
    UNION ALL SELECT unmatched.package_ndc, listed.package_ndc, listed.product_ndc
              FROM unmatched JOIN listed ON unmatched.code = replace(listed.code, '-', '')
)
SELECT package_ndc, notice_count, count(package) AS candidate_count,
       if(candidate_count = 1, min(package), NULL) AS recovered_package_ndc,
       if(candidate_count = 1, min(product), NULL) AS recovered_product_ndc
FROM unmatched LEFT JOIN candidates USING (package_ndc) GROUP BY 1, 2
"""


def match_companies_to_labelers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each reporting company to the closest directory labeler, allowing for case, spacing and typos."""
    return matching.match_companies_to_labelers(
        inputs.notices(spark, data_dir), inputs.products(spark, data_dir)
    )


MATCH_COMPANIES_TO_LABELERS_SQL = """
WITH companies AS (
    SELECT trim(lower(company_name), ' ') AS company_key, count(*) AS notice_count
    FROM raw_drug_shortages WHERE company_key <> '' GROUP BY 1
), labelers AS (
    SELECT DISTINCT trim(lower(labeler_name), ' ') AS labeler FROM raw_ndc WHERE labeler <> ''
)
SELECT company_key, notice_count, nearest.labeler AS labeler_key, nearest.distance::INT AS edit_distance
FROM (SELECT *, (
        SELECT min({'distance': distance, 'labeler': labeler}) FILTER (distance <= 2)
        FROM (
            -- The distance function counts bytes, so each wide character of a pair first gets a one-byte stand-in.
            SELECT labeler,
                   levenshtein(translate(company_key, wide, narrow), translate(labeler, wide, narrow)) AS distance
            FROM (SELECT labeler, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow,
                         coalesce(array_to_string(list_distinct(
                             regexp_extract_all(company_key || labeler, '[^[:ascii:]]')), ''), '') AS wide
                  FROM labelers WHERE abs(length(labeler) - length(company_key)) <= 2))) AS nearest
      FROM companies)
"""


def manufacturer_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies and labelers connected by shared products into families, with each family's current exposure."""
    return families.build_manufacturer_families(
        inputs.load_counts_with_products(spark, data_dir, "company_name", "status")
    )


MANUFACTURER_FAMILIES_SQL = f"""
WITH RECURSIVE ties AS (
    SELECT nullif(trim(lower(company_name), ' '), '') AS company, nullif(trim(lower(manufacturer), ' '), '') AS labeler,
           if({sql.CURRENT}, package_ndc, NULL) AS current_package
    FROM {sql.ENRICHED}
), links (firm, other) AS (
    SELECT company, labeler FROM ties UNION SELECT labeler, company FROM ties
), reach (firm_name, reached) AS (
    SELECT firm, firm FROM links WHERE firm IS NOT NULL
    UNION SELECT other, reached FROM reach JOIN links ON firm = firm_name WHERE reached < other
), members AS (
    SELECT firm_name, min(reached) AS family_name FROM reach GROUP BY 1
), totals AS (
    SELECT family_name, count(DISTINCT firm_name) AS family_size,
           count(DISTINCT current_package) AS family_current_packages
    FROM members LEFT JOIN ties ON company = firm_name GROUP BY 1
)
FROM members JOIN totals USING (family_name)
"""


def resolve_manufacturer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each company or labeler name to its canonical firm, handling typos, legal suffixes and name changes."""
    return firms.resolve_manufacturer_names(
        inputs.load_counts_with_packages(
            spark, data_dir, "company_name", "generic_name"
        ),
        inputs.products(spark, data_dir),
        inputs.load_directory_feed(spark, data_dir),
    )


def resolved_manufacturer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current shortage exposure by canonical firm rather than by name variant."""
    notice_counts = inputs.load_counts_with_packages(
        spark, data_dir, "company_name", "status"
    )
    return firms.compute_firm_risk(
        notice_counts, resolve_manufacturer_names(spark, data_dir)
    )
