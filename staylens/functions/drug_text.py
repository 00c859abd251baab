"""Text normalization for drug ratings: condition categories and generic drug names."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords for each condition category. If several categories match, the last one listed takes precedence.
CONDITION_KEYWORDS = {
    "diabetes": ("diabetes", "type 2", "type 1", "blood sugar"),
    "heart": ("heart", "cardiac", "cardiovascular"),
    "respiratory": ("asthma", "copd", "respiratory", "lung"),
    "pain": ("pain", "arthritis", "inflammation"),
}

# Formulation markers in branded drug names, in removal order.
FORM_MARKERS = (" xr", " er", " sr", " cr", " ir", " dr", " xl", " hct")


def condition_category(condition: Column | str) -> Column:
    """Categorize a condition by keyword substring match, falling back to the text before its first comma."""
    lowercased = F.lower(condition)
    matches = [
        F.when(lowercased.rlike("|".join(keywords)), category)
        for category, keywords in CONDITION_KEYWORDS.items()
    ]
    return F.coalesce(*reversed(matches), F.substring_index(condition, ",", 1))


def generic_name(drug_name: Column | str, drug_type: Column | str) -> Column:
    """Lowercase the name and, for non-generic drugs, strip formulation markers even when they prefix a longer word."""
    lowercased = F.lower(drug_name)
    stripped = reduce(
        lambda name, marker: F.replace(name, F.lit(marker)), FORM_MARKERS, lowercased
    )
    return F.when(F.lower(drug_type) == "generic", lowercased).otherwise(stripped)
