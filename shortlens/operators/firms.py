"""Entity resolution for firms, whose names are spelled inconsistently across notices and the directory.

A *normalized name* is a spelling with case, accents and punctuation removed; its *core* also omits the legal form.
Normalized names are linked by three rules, each of which favors precision over recall:

1. A name is linked to the nearest higher-ranked name that shares one of its labeler codes and whose core is within
   an edit distance of two.
2. Otherwise, a name that the directory never lists is linked to the only firm with the same core, or else to the only
   listed firm at an edit distance of one, provided that the two have a drug in common.
3. A labeler is treated as renamed if the new release drops its name and lists its products under a new one.

A name that matches two firms equally well stays unlinked. Firms are not merged just because one reports the other's
product, takes over a few of its products, or has the same core under a different labeler code.
"""

import re
import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    translate,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from shortlens.functions.text import fold, is_current, normalize_name_key, real_value
from shortlens.operators.components import connected_components
from shortlens.operators.enrich import count_notices, notice_weight
from shortlens.operators.joins import lookup_join
from shortlens.operators.similarity import find_nearest_names
from shortlens.scratch import materialize

# Legal-form suffixes of firm names, without periods.
LEGAL_FORMS = (
    "ag",
    "bv",
    "co",
    "company",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "llp",
    "lp",
    "ltd",
    "plc",
    "pvt",
    "sa",
)

# Maps lowercase Latin letters with diacritics to their base letters, derived from their Unicode names.
_UNACCENTED_LETTERS = {
    letter: described[1].lower()
    for letter in map(chr, range(0xC0, 0x1F00))
    if (
        described := re.fullmatch(
            r"LATIN SMALL LETTER (?:DOTLESS )?(\w)(?: WITH .*)?",
            unicodedata.name(letter, ""),
        )
    )
}

# ASCII transliterations of symbols and special letters.
_CHAR_EXPANSIONS = {"&": " and ", "ß": "ss", "æ": "ae", "œ": "oe", "þ": "th", "ð": "d"}

# Minimum share of a labeler's still-listed products that must move to the new name to count as a rename.
_MIN_RENAMED_SHARE = 0.8


def normalize_firm_name(spelling: Column | str) -> Column:
    """Case-fold a name and strip accents and punctuation. Return null for blanks and null placeholders."""
    normalized = translate(
        fold(real_value(spelling)),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    for char, replacement in _CHAR_EXPANSIONS.items():
        normalized = replace(normalized, lit(char), lit(replacement))
    words = regexp_replace(
        regexp_replace(normalized, r"[.'\u0300-\u036F]", ""),
        r"[^\p{L}\p{M}\p{N}]+",
        " ",
    )
    return nullif(trim(words), lit(""))


def strip_legal_forms(normalized_name: Column | str) -> Column:
    """Strip all trailing legal forms from a :func:`normalize_firm_name` result, always keeping the first word."""
    return regexp_replace(
        normalized_name, rf"(?:(?: and)? (?:{'|'.join(LEGAL_FORMS)})(?![^ ]))++\z", ""
    )


def resolve_manufacturer_names(
    enriched: DataFrame, products: DataFrame, release: DataFrame
) -> DataFrame:
    """Return one row per company or labeler ``spelling``, with its resolved firm and usage counts.

    ``firm_name`` is the firm's most frequent spelling in the newest source that has one. ``firm_key`` is its
    lexicographically smallest normalized name. ``match_basis`` records why the spelling was matched to the firm.
    """
    usage = materialize(_count_name_usage(enriched, products, release), "name-uses")
    names = materialize(_rank_names(usage), "firm-names")
    code_links = materialize(_link_by_labeler_code(names, usage), "code-links")
    links = code_links.union(_link_unlisted_names(names, usage, code_links)).union(
        _link_renamed_firms(names, products, release)
    )
    links = materialize(links, "name-links")
    components = connected_components(
        names.select(col("plain").alias("node")), links.select("plain", "parent")
    )
    link_bases = links.groupBy("plain").agg(F.min("basis").alias("basis"))
    members = components.toDF("plain", "firm_key").join(link_bases, "plain", "left")

    count_columns = ("release_product_count", "product_count", "notice_count")
    spellings = usage.groupBy("spelling", "plain").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    spellings = lookup_join(
        spellings, members, "plain", ["spelling"], keys_from=usage
    ).withColumn("core", strip_legal_forms("plain"))
    spellings = materialize(spellings, "spellings")
    former_core = when(col("basis") == "renamed", col("core"))
    firms = spellings.groupBy("firm_key").agg(
        F.min(
            struct(*(-col(name) for name in count_columns), "spelling", "core")
        ).alias("best"),
        F.min(former_core).alias("former_core"),
    )
    match_basis = (
        when(col("spelling") == col("best.spelling"), "preferred")
        .when(col("core") == col("best.core"), "same_core")
        .when(col("core") == coalesce(former_core, "former_core"), "renamed")
        .otherwise("typo")
    )
    return lookup_join(spellings, firms, "firm_key", ["spelling"]).select(
        "spelling",
        "firm_key",
        col("best.spelling").alias("firm_name"),
        match_basis.alias("match_basis"),
        *reversed(count_columns),
    )


def compute_firm_risk(enriched: DataFrame, identities: DataFrame) -> DataFrame:
    """Aggregate current shortage exposure by resolved firm, so that risk is not split across spellings."""
    firms = materialize(identities.select("spelling", "firm_key", "firm_name"), "firms")
    notice_counts = materialize(
        enriched.filter(is_current())
        .groupBy(col("company_name").alias("spelling"), "package_ndc", "product_ndc")
        .agg(count_notices(enriched).alias("notices")),
        "reported",
    )
    return (
        lookup_join(notice_counts, firms, "spelling", ["package_ndc"], "inner")
        .groupBy("firm_key", "firm_name")
        .agg(
            count_distinct("spelling").alias("spellings"),
            F.sum("notices").alias("current_notices"),
            count_distinct("package_ndc").alias("current_affected_packages"),
            count_distinct("product_ndc").alias("current_affected_products"),
        )
    )


def _count_name_usage(
    enriched: DataFrame, products: DataFrame, release: DataFrame
) -> DataFrame:
    """Count occurrences in each source by spelling, drug and labeler code (the first NDC segment)."""
    notice_columns = (
        "company_name",
        coalesce("product_ndc", "package_ndc"),
        "shortage_generic_name",
    )
    product_columns = "labeler_name", "product_ndc", "generic_name", lit(1)
    sources = {
        "notice_count": enriched.select(*notice_columns, notice_weight(enriched)),
        "product_count": products.select(*product_columns),
        "release_product_count": release.select(*product_columns),
    }
    mentions = reduce(
        DataFrame.union, (df.select("*", lit(name)) for name, df in sources.items())
    )
    labeler_code = nullif(regexp_extract("code", r"\A *0*([0-9]+)-", 1), lit("")).alias(
        "labeler_code"
    )
    drug_key = normalize_name_key(real_value("drug"))
    return (
        mentions.toDF("spelling", "code", "drug", "times", "source")
        .groupBy(
            "spelling",
            labeler_code,
            when(drug_key.isNotNull(), xxhash64(drug_key)).alias("drug"),
        )
        .agg(
            *(
                F.sum(when(col("source") == name, col("times")).otherwise(0)).alias(
                    name
                )
                for name in sources
            )
        )
        .withColumn(
            "plain", explode(array_compact(array(normalize_firm_name("spelling"))))
        )
    )


def _rank_names(usage: DataFrame) -> DataFrame:
    """Return each normalized name (``plain``) with its ``core``, ``digits`` and ``rank`` sort key.
    Higher-ranked names sort first: those with the most listings, then those with the most notices.
    ``is_known`` is true if the directory lists the core with any legal form."""
    product_count = F.sum("product_count")
    release_count = F.sum("release_product_count")
    rank = struct(
        (-product_count - release_count).alias("listings"),
        (-F.sum("notice_count")).alias("notices"),
        "plain",
    )
    return (
        usage.groupBy("plain")
        .agg(
            rank.alias("rank"),
            (product_count > 0).alias("was_listed"),
            (release_count > 0).alias("is_listed"),
        )
        .withColumns(
            {
                "core": strip_legal_forms("plain"),
                "digits": regexp_replace("plain", "[^0-9]", ""),
            }
        )
        .withColumn("is_known", bool_or(_is_listed()).over(Window.partitionBy("core")))
    )


def _is_listed() -> Column:
    return col("was_listed") | col("is_listed")


def _link_by_labeler_code(names: DataFrame, usage: DataFrame) -> DataFrame:
    """Link each name to the nearest higher-ranked name that shares a labeler code and contains the same digits.

    A firm may report another firm's products, so two listed names are linked only through a code that both are listed
    under, and an unknown target core must be within one edit. Distance ties prefer a name listed under the code,
    then the more frequently used code. If a tie remains, ``parent`` is null.
    """
    listing_count = F.sum("product_count") + F.sum("release_product_count")
    code_usage = usage.dropna(subset="labeler_code").groupBy("plain", "labeler_code")
    code_usage = code_usage.agg(
        (listing_count > 0).alias("is_holder"),
        (listing_count + F.sum("notice_count")).alias("times"),
    )
    names_by_code = materialize(
        lookup_join(code_usage, names, "plain", ["labeler_code"], keys_from=usage),
        "code-users",
    )

    # A code's top-ranked name has no eligible parent, so most correctly spelled names skip the search.
    top_ranks = names_by_code.groupBy("labeler_code").agg(F.min("rank").alias("leader"))
    target_holder_flags = when(~_is_listed(), lit([True, False])).when(
        col("is_holder"), lit([True])
    )
    query_names = lookup_join(
        names_by_code, top_ranks, "labeler_code", ["plain"]
    ).filter("rank != leader")
    query_names = query_names.withColumn("is_holder", explode(target_holder_flags))
    blocking_keys = ["labeler_code", "digits", "is_holder"]
    nearest = find_nearest_names(
        materialize(
            query_names.selectExpr(
                "core AS name", "plain", "rank AS own_rank", "times", *blocking_keys
            ),
            "followers",
        ),
        names_by_code.selectExpr("core AS target", "rank", "is_known", *blocking_keys),
        prefer=["rank", "is_known"],
        eligible=col("rank") < col("own_rank"),
        within=blocking_keys,
    )
    best_match = F.min(struct("distance", ~col("is_holder"), -col("times"), "rank"))
    last_tied_match = F.max(struct(-col("distance"), "is_holder", "times", "rank"))
    return (
        nearest.filter("distance < 2 OR is_known")
        .groupBy("plain")
        .agg(best_match.alias("best"), last_tied_match.alias("rival"))
        .select(
            "plain",
            when(col("best.rank") == col("rival.rank"), col("best.rank.plain")).alias(
                "parent"
            ),
            when(col("best.distance") == 0, "same_core")
            .otherwise("typo")
            .alias("basis"),
        )
    )


def _link_unlisted_names(
    names: DataFrame, usage: DataFrame, code_links: DataFrame
) -> DataFrame:
    """Link names that never appear in the directory and have no candidate match by labeler code."""
    unmatched = names.join(code_links, "plain", "left_anti")
    firms_per_core = unmatched.groupBy("core").agg(
        count_if(_is_listed()).alias("firms")
    )
    cores = names.groupBy("core", "digits", "is_known").agg(
        F.min("rank").alias("first")
    )
    parent = when(zeroifnull("firms") <= 1, col("first.plain")).alias("parent")
    cores = cores.join(firms_per_core, "core", "left").select(
        "core", "digits", "is_known", parent
    )
    cores = materialize(cores, "cores")
    unlisted = materialize(
        lookup_join(
            unmatched.filter(~_is_listed()).select("plain", "core"),
            cores,
            "core",
            ["plain"],
        ),
        "strays",
    )

    # Search with two opposite tie-break orders; the results agree only if the nearest target is unique.
    sort_direction = explode(array(lit(0), lit(-1))).alias("way")
    targets = cores.filter("is_known").select(
        col("core").alias("target"), "digits", "parent", sort_direction
    )
    typo_candidates = (
        find_nearest_names(
            unlisted.filter("plain = parent").select(
                col("core").alias("name"), "plain", "digits", sort_direction
            ),
            targets.withColumn("order", xxhash64("target").bitwiseXOR(col("way"))),
            prefer=["order", "parent"],
            within=["digits", "way"],
        )
        .filter("distance = 1")
        .groupBy("plain", "parent")
        .count()
        .filter("count = 2")
    )
    drugs = usage.select("plain", "drug").dropna().distinct()
    confirmed_typos = typo_candidates.join(drugs, "plain").join(
        drugs.toDF("parent", "drug"), ["parent", "drug"], "left_semi"
    )
    same_core_links = unlisted.filter("plain != parent").select(
        "plain", "parent", lit("same_core")
    )
    return same_core_links.union(
        confirmed_typos.select("plain", "parent", lit("typo")).distinct()
    )


def _link_renamed_firms(
    names: DataFrame, products: DataFrame, release: DataFrame
) -> DataFrame:
    """Link each name dropped from the release to the new name that took over nearly all its still-listed products."""
    dropped_names = names.filter(col("was_listed") & ~col("is_listed")).select("plain")
    new_names = names.filter(col("is_listed") & ~col("was_listed")).select(
        col("plain").alias("parent")
    )
    release_labelers = release.select(
        "product_ndc", col("labeler_name").alias("new_name")
    ).distinct()
    # Materialize so that names are normalized once per pair of spellings rather than once per product.
    transitions = materialize(
        products.join(release_labelers, "product_ndc")
        .groupBy("labeler_name", "new_name")
        .count(),
        "moves",
    )
    return (
        transitions.groupBy(
            normalize_firm_name("labeler_name").alias("plain"),
            normalize_firm_name("new_name").alias("parent"),
        )
        .agg(F.sum("count").alias("moved"))
        .filter(col("parent").isNotNull())
        .groupBy("plain")
        .agg(
            max_by("parent", "moved").alias("parent"),
            (F.max("moved") / F.sum("moved")).alias("share"),
        )
        .filter(col("share") >= _MIN_RENAMED_SHARE)
        .join(dropped_names, "plain")
        .join(new_names, "parent")
        .select("plain", "parent", lit("renamed"))
    )
