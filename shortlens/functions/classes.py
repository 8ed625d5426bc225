"""Classification of drugs, packages and routes into reporting categories."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from shortlens.functions.text import fold, is_non_empty

Rules = Sequence[tuple[str, str]]

BRANDED = "Branded Drug"
GENERIC = "Generic/Unbranded"

# (lowercase keyword, category) pairs, in order of precedence.
PACKAGE_RULES: Rules = (
    ("bottle", "Bottle"),
    ("vial", "Vial"),
    ("blister", "Blister Pack"),
    ("carton", "Carton"),
    ("kit", "Kit"),
)
ROUTE_RULES: Rules = (
    ("oral", "Oral"),
    ("intravenous", "Intravenous"),
    ("iv", "Intravenous"),
    ("injection", "Injection"),
    ("topical", "Topical"),
    ("inhalation", "Inhalation"),
)


def classify(text: Column | str, rules: Rules, default: str) -> Column:
    """Return the category of the first rule whose keyword is a substring of the lowercased text, else ``default``."""
    normalized = fold(text)
    return coalesce(
        *(when(normalized.contains(keyword), label) for keyword, label in rules),
        lit(default)
    )


def drug_type(brand: Column | str = "brand_name", label: str = BRANDED) -> Column:
    """Return ``label`` for drugs with a brand name. Notices that match no product have none and count as generic."""
    return when(is_non_empty(brand), label).otherwise(GENERIC)


def package_type(
    description: Column | str = "package_description", rules: Rules = PACKAGE_RULES
) -> Column:
    """Classify a package description by container type."""
    return classify(description, rules, "Other/Unknown")


def administration_route(
    route: Column | str = "route", rules: Rules = ROUTE_RULES
) -> Column:
    """Classify a product's route. Matching is by substring: SUBCONJUNCTIVAL contains 'iv', so it is intravenous."""
    return classify(route, rules, "Other")
