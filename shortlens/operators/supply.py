"""Compare current shortages with the full directory to find affected products, remaining supply and contacts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    date_add,
    explode,
    grouping,
    lit,
    min_by,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from shortlens.functions.classes import package_type
from shortlens.functions.dates import as_of_date, parse_date
from shortlens.functions.ratios import percent
from shortlens.functions.text import fold, is_blank, is_current, real_value
from shortlens.operators import flatten
from shortlens.operators.joins import many_to_many_join
from shortlens.operators.ordering import rank_within
from shortlens.scratch import materialize

# Products that match on these columns, ignoring case, are treated as the same drug and are interchangeable.
_DRUG = ("generic_name", "dosage_form", "route")


def _flag_shortages(df: DataFrame, shortages: DataFrame, key: str) -> DataFrame:
    """Add ``is_short`` to ``df``, which is unique on ``key``. Shortage keys are deduplicated to avoid join skew."""
    shortage_flags = shortages.select(key).distinct().withColumn("is_short", lit(True))
    return df.join(shortage_flags, key, "left").withColumn(
        "is_short", col("is_short").isNotNull()
    )


def flag_packages_in_shortage(notices: DataFrame, packages: DataFrame) -> DataFrame:
    """Add ``is_short`` to each package, true if a current notice references it."""
    return _flag_shortages(packages, notices.filter(is_current()), "package_ndc")


def flag_products_in_shortage(
    notices: DataFrame, packages: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``is_short`` to each product, true if a current notice references any of its packages."""
    return _flag_shortages(
        products,
        flag_packages_in_shortage(notices, packages).filter("is_short"),
        "product_ndc",
    )


def package_type_shortage_rate(notices: DataFrame, packages: DataFrame) -> DataFrame:
    """Compute the shortage rate of listed packages per package type, and its ratio to the overall rate."""
    counts_by_type = (
        flag_packages_in_shortage(
            notices, packages.filter(col("description").isNotNull())
        )
        .groupBy(package_type("description").alias("package_type"))
        .agg(
            count("*").alias("listed_packages"),
            count_if("is_short").alias("short_packages"),
        )
    )
    # An unpartitioned window is safe here: there is one row per package type, six at most.
    global_window = Window.partitionBy()
    rate = col("short_packages") / col("listed_packages")
    overall_rate = F.sum("short_packages").over(global_window) / F.sum(
        "listed_packages"
    ).over(global_window)
    return counts_by_type.withColumns(
        {"shortage_rate": rate, "relative_risk": try_divide(rate, overall_rate)}
    )


def _drug_products(
    notices: DataFrame, packages: DataFrame, products: DataFrame
) -> DataFrame:
    """Return products with a non-null generic name, adding ``is_short`` and lowercasing the drug key columns."""
    flagged = flag_products_in_shortage(
        notices, packages, products.filter(col("generic_name").isNotNull())
    )
    return flagged.withColumns({name: fold(name) for name in _DRUG})


def _supply_per_drug(
    notices: DataFrame, packages: DataFrame, products: DataFrame
) -> DataFrame:
    return (
        _drug_products(notices, packages, products)
        .groupBy(*_DRUG, fold("labeler_name").alias("labeler"))
        .agg(count("*").alias("listed"), count_if("is_short").alias("short"))
        .groupBy(*_DRUG)
        .agg(
            F.sum("listed").alias("products"),
            F.sum("short").alias("short_products"),
            count("labeler").alias("labelers"),
            count(when(col("short") == 0, col("labeler"))).alias("unaffected_labelers"),
        )
    )


def drug_supply_cover(
    notices: DataFrame, packages: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarize remaining supply, in products and labelers, for each drug (ingredient, form and route) in shortage."""
    return _supply_per_drug(notices, packages, products).filter(
        col("short_products") > 0
    )


def supplier_concentration(
    notices: DataFrame, packages: DataFrame, products: DataFrame
) -> DataFrame:
    """Group drugs by labeler count, counting those in shortage and the subset with no unaffected labeler."""
    is_short = col("short_products") > 0
    return (
        _supply_per_drug(notices, packages, products)
        .groupBy("labelers")
        .agg(
            count("*").alias("drugs"),
            count_if(is_short).alias("short_drugs"),
            count_if(is_short & (col("unaffected_labelers") == 0)).alias(
                "uncovered_drugs"
            ),
        )
        .withColumn("short_pct", percent("short_drugs", "drugs"))
        .withColumn("uncovered_pct", percent("uncovered_drugs", "drugs"))
    )


def delisting_watch(
    notices: DataFrame,
    packages: DataFrame,
    products: DataFrame,
    release: DataFrame,
    as_of: date | None = None,
    horizon_days: int = 180,
) -> DataFrame:
    """Return the drugs in shortage that have unaffected products about to be delisted.

    A product is *dropped* if it is missing from the new release, and *ending* if its first record in that release has
    a marketing end date no later than ``horizon_days`` after ``as_of``. Zero ``remaining_products`` means that no
    unaffected products will remain.
    """
    relisted = release.groupBy("product_ndc").agg(
        min_by(parse_date("marketing_end_date"), "record_no").alias("ends_on"),
        lit(True).alias("is_relisted"),
    )
    is_short = col("is_short")
    is_ending = ~is_short & (
        col("ends_on") <= date_add(as_of_date(as_of), horizon_days)
    )
    delisting_count = col("dropped_products") + col("ending_products")
    return (
        _drug_products(notices, packages, products)
        .join(relisted, "product_ndc", "left")
        .groupBy(*_DRUG)
        .agg(
            count_if(is_short).alias("short_products"),
            count_if(~is_short).alias("unaffected_products"),
            count_if(~is_short & col("is_relisted").isNull()).alias("dropped_products"),
            count_if(is_ending).alias("ending_products"),
            F.min(when(is_ending, col("ends_on"))).alias("first_end_date"),
        )
        .filter((col("short_products") > 0) & (delisting_count > 0))
        .withColumn("remaining_products", col("unaffected_products") - delisting_count)
    )


def therapeutic_category_exposure(feed: DataFrame) -> DataFrame:
    """Count current records, packages and companies per therapeutic category, with its most common shortage reason."""
    records = feed.filter(is_current()).select(
        "record_no",
        "package_ndc",
        fold("company_name").alias("company"),
        real_value("shortage_reason", stand_ins=("", "N/A")).alias("reason"),
        "therapeutic_category",
    )
    categories = array_distinct(
        transform("therapeutic_category", lambda category: fold(category))
    )
    dimensions = ("package_ndc", "company", "reason")
    reason_sort_key = when(
        col("reason").isNotNull(), struct((-col("records")).alias("rank"), "reason")
    )
    return (
        flatten.deduplicate_records(records)
        .withColumn("category", explode(categories))
        .filter(col("category").isNotNull())
        .groupingSets(
            [["category", dimension] for dimension in dimensions],
            "category",
            *dimensions
        )
        .agg(when(grouping("reason") == 0, count("*")).alias("records"))
        .groupBy("category")
        .agg(
            F.sum("records").alias("record_count"),
            count("package_ndc").alias("packages"),
            count("company").alias("companies"),
            F.min(reason_sort_key)["reason"].alias("top_reason"),
            zeroifnull(-F.min(reason_sort_key)["rank"]).alias("top_reason_count"),
        )
    )


def manufacturer_contact_sheet(notices: DataFrame, contacts: DataFrame) -> DataFrame:
    """Rank the contacts for each company's packages in shortage by the number of those packages they cover.

    Both sides are deduplicated before the join, so duplicate notices and contacts do not multiply rows.
    """
    package_companies = (
        notices.filter(
            is_current() & col("company_name").isNotNull() & ~is_blank("package_ndc")
        )
        .select("package_ndc", fold("company_name").alias("company_key"))
        .distinct()
    )
    package_contacts = (
        contacts.filter(~is_blank("contact_info"))
        .select("package_ndc", "contact_info")
        .distinct()
    )
    coverage = (
        many_to_many_join(
            package_contacts,
            package_companies,
            "package_ndc",
            ["contact_info"],
            ["company_key"],
            "inner",
            keys_from=contacts,
        )
        .groupBy("company_key", "contact_info")
        .agg(count("*").alias("package_count"))
    )
    with_sort_key = materialize(coverage, "contact-coverage").withColumn(
        "most_first", -col("package_count")
    )
    return rank_within(
        with_sort_key, "contact_rank", ["company_key"], ["most_first", "contact_info"]
    ).drop("most_first")
