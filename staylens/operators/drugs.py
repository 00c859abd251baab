"""Scores and rankings from the drug ratings."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import conform_to_schema
from staylens.functions.drug_text import condition_category, generic_name
from staylens.functions.parsing import plain_number
from staylens.operators.cleaning import parse_rating_numerics
from staylens.operators.ordered import with_sort_order, top_rows
from staylens.operators.skew import Tiling, size_aware_lookup_join
from staylens.operators.statistics import summarize_numeric
from staylens.sources.schemas import DRUG_NUMBERS, DRUG_PERFORMANCE, DRUG_RATINGS

log = logging.getLogger(__name__)

UNKNOWN = "Unknown"
NAME_COLUMNS = ("drug_name", "condition_name", "drug_type")
# The weight of each score in the composite.
SCORE_WEIGHTS = {"effective": 0.5, "ease_of_use": 0.2, "satisfaction": 0.3}
# A score column that never exceeds this is assumed to use a 10-point scale and is rescaled to 100 points.
SHORT_SCALE = 10
# Maps each numeric source column to its name in the stored ratings table.
STORED_NUMERIC_COLUMNS = {
    "reviews": "reviews_count",
    "effective": "effectiveness_score",
    "ease_of_use": "ease_of_use_score",
    "satisfaction": "satisfaction_score",
}


def normalize_names(ratings_df: DataFrame) -> DataFrame:
    """Add missing columns as nulls, fill null names with 'Unknown', and derive the category and generic name."""
    missing_cols = [
        name
        for name in (*NAME_COLUMNS, *DRUG_NUMBERS)
        if name not in ratings_df.columns
    ]
    if missing_cols:
        log.warning(
            "the drug ratings lack %s; treating them as null", ", ".join(missing_cols)
        )
    conformed_df = conform_to_schema(ratings_df, DRUG_PERFORMANCE.schema).fillna(
        UNKNOWN, list(NAME_COLUMNS)
    )
    return conformed_df.withColumns(
        {
            "condition_category": condition_category("condition_name"),
            "generic_name": generic_name("drug_name", "drug_type"),
        }
    )


def clean_ratings(ratings_df: DataFrame) -> DataFrame:
    """Normalize names, impute missing or unparseable numbers with the median, and put scores on a 100-point scale."""
    parsed_df = parse_rating_numerics(normalize_names(ratings_df))
    cleaned_cols = {}
    for stats in summarize_numeric(parsed_df, DRUG_NUMBERS, {"median": 0.5}).collect():
        name = stats.column_name
        needs_rescaling = (
            name in SCORE_WEIGHTS
            and stats.value_count > 0
            and stats.max_value <= SHORT_SCALE
        )
        cleaned_cols[name] = F.coalesce(name, F.lit(stats.median)) * (
            100 / SHORT_SCALE if needs_rescaling else 1
        )
    return parsed_df.withColumns(cleaned_cols)


def effectiveness_by_generic_name(cleaned_df: DataFrame) -> DataFrame:
    """Compute the mean effectiveness of the cleaned ratings for each generic name."""
    return cleaned_df.groupBy("generic_name").agg(
        F.avg("effective").alias("avg_drug_effectiveness")
    )


def score_ratings(ratings_df: DataFrame) -> DataFrame:
    """Clean the ratings and add the composite score and the mean effectiveness per generic name."""
    cleaned_df = clean_ratings(ratings_df)
    joined_df = size_aware_lookup_join(
        cleaned_df,
        effectiveness_by_generic_name(cleaned_df),
        ["generic_name"],
        "drug_id",
    )
    composite = sum(F.col(name) * weight for name, weight in SCORE_WEIGHTS.items())
    return joined_df.select(
        "drug_id",
        *NAME_COLUMNS,
        *DRUG_NUMBERS,
        composite.alias("composite_score"),
        "condition_category",
        "generic_name",
        "avg_drug_effectiveness",
    )


def cast_ratings(ratings_df: DataFrame) -> DataFrame:
    """Clean the ratings and cast them to the stored table's types, rounding half away from zero. Overflow is null."""
    cleaned_df = clean_ratings(ratings_df).withColumn("reviews", F.round("reviews"))
    schema = DRUG_RATINGS.schema
    casts = {
        target: F.col(source).try_cast(schema[target].dataType)
        for source, target in STORED_NUMERIC_COLUMNS.items()
    }
    typed_df = cleaned_df.withColumns(
        {**casts, "additional_info": F.col("information")}
    )
    return typed_df.select(*(name for name in schema.names if name in typed_df.columns))


def medication_generic_names(medications_df: DataFrame) -> DataFrame:
    """Lowercase each medication name to derive ``generic_name``, the join key to the ratings."""
    return medications_df.selectExpr(
        "medication_id", "stay_id", "lower(medication_name) AS generic_name"
    )


def rating_links(medications_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Return (``medication_id``, ``drug_id``) pairs by generic name. Filter either side first: the fan-out is large."""
    medications_df = medications_df.select("medication_id", "generic_name")
    ratings_df = ratings_df.select("drug_id", "generic_name")
    tiling = Tiling.find(medications_df, ratings_df, "generic_name")
    pairs_df = tiling.place_left(medications_df, "medication_id").join(
        tiling.place_right(ratings_df, "drug_id"), tiling.columns
    )
    return pairs_df.select("medication_id", "drug_id")


def with_link_counts(ratings_df: DataFrame, medications_df: DataFrame) -> DataFrame:
    """Add counts of linked medications and distinct stays to each stored rating, avoiding the many-to-many join."""
    counts_df = medications_df.groupBy("generic_name").agg(
        F.count("*").alias("linked_medications"),
        F.count_distinct("stay_id").alias("linked_stays"),
    )
    joined_df = size_aware_lookup_join(
        ratings_df, counts_df, ["generic_name"], "drug_id"
    ).fillna(0, counts_df.columns[1:])
    return joined_df.select(*ratings_df.columns, *counts_df.columns[1:])


def top_categories(ratings_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the condition categories with the most ratings, along with their distinct drug counts."""
    categories_df = (
        normalize_names(ratings_df)
        .groupBy("condition_category")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("drug_name").alias("drug_count"),
        )
    )
    ranked_df = top_rows(
        categories_df, limit, F.desc("row_count"), "condition_category"
    )
    return ranked_df.select(
        "condition_category", "sort_order", "row_count", "drug_count"
    )


def most_rated_drugs(ratings_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the drugs with the most ratings, ranked by mean raw effectiveness."""
    drugs_df = (
        ratings_df.dropna(subset="drug_name")
        .groupBy("drug_name")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(plain_number("effective")).alias("mean_effectiveness"),
        )
    )
    most_rated_df = drugs_df.orderBy(F.desc("row_count"), "drug_name").limit(limit)
    # Round to nine decimals so that floating-point summation order cannot break ties between equal means.
    ranked_df = with_sort_order(
        most_rated_df, F.round("mean_effectiveness", 9).desc_nulls_last(), "drug_name"
    )
    return ranked_df.select(
        "drug_name", "sort_order", "row_count", "mean_effectiveness"
    )
