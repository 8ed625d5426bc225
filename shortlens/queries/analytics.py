"""Analyses that go beyond the standard reports: trends, supply coverage, early warnings and statistical tests."""

from pyspark.sql import DataFrame, SparkSession

from shortlens import schemas
from shortlens.operators import statistics, supply, timelines
from shortlens.queries import inputs
from shortlens.queries import shared_sql as sql
from shortlens.sources.tables import read_table

_MARKED_PRODUCTS = f"""(
    SELECT *, EXISTS (FROM {sql.CURRENT_NOTICES} AS notice WHERE notice.product_ndc = raw_ndc.product_ndc) AS is_short
    FROM raw_ndc)"""

_DRUG = "lower(generic_name) AS generic_name, lower(dosage_form) AS dosage_form, lower(route) AS route"

_SUPPLY_PER_DRUG = f"""(
    SELECT {_DRUG}, count(*) AS products, count(*) FILTER (is_short) AS short_products,
           count(DISTINCT lower(labeler_name)) AS labelers,
           labelers - count(DISTINCT lower(labeler_name)) FILTER (is_short) AS unaffected_labelers
    FROM {_MARKED_PRODUCTS} WHERE generic_name IS NOT NULL GROUP BY 1, 2, 3)"""


def monthly_shortage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shortages opened and closed in each month, and those still open at month end."""
    return timelines.monthly_shortage_trend(inputs.notices(spark, data_dir))


MONTHLY_SHORTAGE_TREND_SQL = f"""
WITH spans AS (
    SELECT date_trunc('month', {sql.POSTED_ON}) AS began,
           if({sql.CURRENT}, NULL, date_trunc('month', {sql.UPDATED_ON})) AS ended
    FROM raw_drug_shortages WHERE began IS NOT NULL AND ({sql.CURRENT} OR {sql.UPDATED_ON} >= {sql.POSTED_ON})
), months AS (
    SELECT unnest(generate_series(min(began), max(greatest(began, ended)), INTERVAL 1 MONTH)) AS first_day FROM spans
)
SELECT first_day::DATE AS month_start,
       (SELECT count(*) FROM spans WHERE began = first_day) AS opened,
       (SELECT count(*) FROM spans WHERE ended = first_day) AS closed,
       (SELECT count(*) FROM spans WHERE began <= first_day AND coalesce(ended > first_day, true)) AS open_at_end
FROM months
"""


def shortage_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly new shortages per therapeutic category with the trailing 12-month average and flag surges."""
    return timelines.shortage_surges(inputs.notices(spark, data_dir))


SHORTAGE_SURGES_SQL = f"""
WITH months AS (
    SELECT category, date_trunc('month', posted_on)::DATE AS month_start, count(*) AS new_shortages
    FROM (SELECT DISTINCT unnest(split(lower(therapeutic_category), ', ')) AS category, package_ndc,
                 {sql.POSTED_ON} AS posted_on
          FROM raw_drug_shortages)
    WHERE category <> '' AND posted_on IS NOT NULL GROUP BY 1, 2
), compared AS (
    SELECT *, (SELECT if(max(gap) >= 12, sum(if(gap BETWEEN 1 AND 12, n, 0)) / 12, NULL)
               FROM (SELECT date_diff('month', other.month_start, own.month_start) AS gap, other.new_shortages AS n
                     FROM months AS other WHERE other.category = own.category)) AS expected
    FROM months AS own
)
SELECT *, 2 * (sqrt(new_shortages) - sqrt(expected)) AS score, coalesce(score >= 3, false) AS is_surge FROM compared
"""


def package_shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each package's overlapping notice intervals into contiguous shortage episodes."""
    return timelines.package_shortage_episodes(
        inputs.notices(spark, data_dir), inputs.AS_OF
    )


PACKAGE_SHORTAGE_EPISODES_SQL = f"""
WITH spans AS (
    SELECT package_ndc, {sql.POSTED_ON} AS began, if({sql.CURRENT}, {sql.TODAY}, {sql.UPDATED_ON}) AS ended
    FROM raw_drug_shortages WHERE package_ndc IS NOT NULL AND began <= ended
), starts AS (
    SELECT DISTINCT package_ndc, began AS start_date FROM spans AS own
    WHERE NOT EXISTS (FROM spans WHERE package_ndc = own.package_ndc AND own.began - 1 BETWEEN began AND ended)
)
SELECT spans.package_ndc, start_date, max(ended) AS end_date, end_date - start_date + 1 AS episode_days,
       count(*) AS notice_count
FROM spans ASOF JOIN starts ON starts.package_ndc = spans.package_ndc AND began >= start_date
GROUP BY 1, 2
"""


def package_type_shortage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each package type's shortage rate and its risk relative to the whole directory."""
    return supply.package_type_shortage_rate(
        inputs.notices(spark, data_dir), inputs.packages(spark, data_dir)
    )


PACKAGE_TYPE_SHORTAGE_RATE_SQL = f"""
WITH listed AS (
    SELECT description AS package_description,
           EXISTS (FROM raw_drug_shortages WHERE package_ndc = package.package_ndc AND {sql.CURRENT})::INT AS short
    FROM raw_ndc_packaging AS package WHERE description IS NOT NULL
)
SELECT {sql.PACKAGE_TYPE} AS package_type, count(*) AS listed_packages, sum(short)::BIGINT AS short_packages,
       avg(short) AS shortage_rate, avg(short) / (SELECT nullif(avg(short), 0) FROM listed) AS relative_risk
FROM listed GROUP BY 1
"""


def drug_supply_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the equivalent products and labelers that remain unaffected for each drug in shortage."""
    return supply.drug_supply_cover(*inputs.load_notices_and_directory(spark, data_dir))


DRUG_SUPPLY_COVER_SQL = f"FROM {_SUPPLY_PER_DRUG} WHERE short_products > 0"


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of drugs in shortage, and the share with no unaffected labeler, grouped by labeler count."""
    return supply.supplier_concentration(
        *inputs.load_notices_and_directory(spark, data_dir)
    )


SUPPLIER_CONCENTRATION_SQL = f"""
SELECT labelers, count(*) AS drugs, count(nullif(short_products, 0)) AS short_drugs,
       {sql.count_where("short_products > 0 AND unaffected_labelers = 0")} AS uncovered_drugs,
       {sql.percent("short_drugs", "drugs")} AS short_pct, {sql.percent("uncovered_drugs", "drugs")} AS uncovered_pct
FROM {_SUPPLY_PER_DRUG} GROUP BY 1
"""


def delisting_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drugs in shortage with unaffected products that the new release delists or discontinues within 180 days."""
    release_df = inputs.load_directory_feed(spark, data_dir)
    return supply.delisting_watch(
        *inputs.load_notices_and_directory(spark, data_dir), release_df, inputs.AS_OF
    )


DELISTING_WATCH_SQL = f"""
WITH products AS (
    SELECT loaded.*, {sql.parse_date("marketing_end_date")} AS ends_on,
           CASE WHEN is_short THEN 'short' WHEN record_no IS NULL THEN 'dropped'
                WHEN ends_on - {sql.TODAY} <= 180 THEN 'ending' ELSE 'remaining' END AS fate
    FROM {_MARKED_PRODUCTS} AS loaded LEFT JOIN {sql.RELEASE_PRODUCTS} USING (product_ndc)
)
SELECT {_DRUG}, count(*) FILTER (is_short) AS short_products, count(*) - short_products AS unaffected_products,
       count(*) FILTER (fate = 'dropped') AS dropped_products, count(*) FILTER (fate = 'ending') AS ending_products,
       min(ends_on) FILTER (fate = 'ending') AS first_end_date,
       count(*) FILTER (fate = 'remaining') AS remaining_products
FROM products WHERE generic_name IS NOT NULL
GROUP BY 1, 2, 3 HAVING short_products > 0 AND remaining_products < unaffected_products
"""


def therapeutic_category_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current shortages per individual therapeutic category, with the most frequent reason in each."""
    return supply.therapeutic_category_exposure(inputs.shortage_feed(spark, data_dir))


THERAPEUTIC_CATEGORY_EXPOSURE_SQL = f"""
WITH members AS (
    SELECT DISTINCT *, lower(unnest(therapeutic_category)) AS category FROM shortage_feed WHERE {sql.CURRENT}
), reasons AS (
    SELECT category, shortage_reason AS top_reason, count(*) AS stated FROM members
    WHERE shortage_reason NOT IN ('', 'N/A') GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY stated DESC, top_reason) = 1
)
SELECT category, count(*) AS record_count, count(DISTINCT package_ndc) AS packages, {sql.COMPANY_COUNT} AS companies,
       min(top_reason) AS top_reason, coalesce(min(stated), 0) AS top_reason_count
FROM members LEFT JOIN reasons USING (category) WHERE category IS NOT NULL GROUP BY category
"""


def manufacturer_contact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each company's contacts for its current shortages, with the package count per contact."""
    contacts_df = read_table(spark, data_dir, schemas.CONTACTS)
    return supply.manufacturer_contact_sheet(
        inputs.notices(spark, data_dir), contacts_df
    )


MANUFACTURER_CONTACT_SHEET_SQL = f"""
SELECT company_key, contact_info, count(DISTINCT package_ndc) AS package_count,
       row_number() OVER (PARTITION BY company_key ORDER BY package_count DESC, contact_info) AS contact_rank
FROM (SELECT DISTINCT lower(company_name) AS company_key, package_ndc FROM raw_drug_shortages WHERE {sql.CURRENT})
JOIN shortage_contacts USING (package_ndc)
WHERE company_key IS NOT NULL AND trim(package_ndc, ' ') <> '' AND trim(contact_info, ' ') <> ''
GROUP BY 1, 2
"""


def brand_duration_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean durations of current branded and generic shortages using Welch's t-test."""
    return statistics.brand_duration_test(
        inputs.load_enriched(spark, data_dir), inputs.AS_OF
    )


BRAND_DURATION_TEST_SQL = f"""
WITH moments AS (
    SELECT count(b) AS branded_count, count(g) AS generic_count, avg(b) AS branded_mean, avg(g) AS generic_mean,
           var_samp(b) / count(b) AS vb, var_samp(g) / count(g) AS vg
    FROM (SELECT if(brand_name <> '', age, NULL) AS b, if(brand_name <> '', NULL, age) AS g FROM {sql.CURRENT_NOTICES})
)
SELECT * EXCLUDE (vb, vg), (branded_mean - generic_mean) / sqrt(nullif(vb + vg, 0)) AS t_statistic,
       nullif(vb + vg, 0) ** 2 / (vb ** 2 / (branded_count - 1) + vg ** 2 / (generic_count - 1)) AS degrees_of_freedom
FROM moments
"""


def shortage_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier time-to-resolution curves for branded and generic shortages, right-censoring open ones."""
    return statistics.shortage_survival_curve(
        inputs.load_enriched(spark, data_dir), inputs.AS_OF
    )


SHORTAGE_SURVIVAL_CURVE_SQL = f"""
WITH spells AS (
    SELECT {sql.DRUG_TYPE} AS drug_type, lower(status) = 'resolved' AS resolves,
           if(resolves, {sql.UPDATED_ON}, {sql.TODAY}) - {sql.POSTED_ON} AS duration_days,
           count(*) OVER (PARTITION BY drug_type ORDER BY duration_days DESC) AS at_risk
    FROM {sql.ENRICHED} WHERE lower(status) IN ('resolved', 'current') AND duration_days >= 0
)
SELECT drug_type, duration_days, at_risk, count(*) AS resolved_count,
       product(1 - count(*) / at_risk) OVER (PARTITION BY drug_type ORDER BY duration_days) AS still_open_share
FROM spells WHERE resolves GROUP BY 1, 2, 3
"""


def portfolio_size_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate labelers' log portfolio size with their share of products in shortage."""
    return statistics.portfolio_size_correlation(
        *inputs.load_notices_and_directory(spark, data_dir)
    )


PORTFOLIO_SIZE_CORRELATION_SQL = f"""
SELECT count(*) AS labeler_count, avg(y) AS mean_rate,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM (SELECT ln(count(*)) AS x, avg(is_short::INT) AS y FROM {_MARKED_PRODUCTS}
      WHERE labeler_name IS NOT NULL GROUP BY lower(labeler_name) HAVING count(*) >= 5)
"""
