"""Drug rating queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import drugs
from staylens.plans.folders import output_folder
from staylens.runtime import run_in_parallel
from staylens.sources.folder import DataFolder

log = logging.getLogger(__name__)


def score_drug_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and rescale the ratings, adding composite score, category and generic name. Also writes a summary report."""
    ratings = DataFolder(spark, data_dir)["drug_performance"]
    totals = drugs.normalize_names(ratings).selectExpr(
        "count(*) AS records", "count(DISTINCT drug_name) AS distinct_drugs"
    )
    scored, totals_row, categories = run_in_parallel(
        spark,
        [
            lambda: drugs.score_ratings(ratings),
            totals.first,
            drugs.top_categories(ratings).collect,
        ],
    )
    summary = {
        **totals_row.asDict(),
        "commonest_categories": {
            row.condition_category: row.row_count for row in categories
        },
    }
    log.info("scored the drug ratings: %s", summary)
    output_folder(spark, output_dir, "drugs").write_report("drug_summary", summary)
    return scored


def top_drug_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently rated drugs, ranked by mean effectiveness."""
    return drugs.most_rated_drugs(DataFolder(spark, data_dir)["drug_performance"])


def top_condition_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five condition categories with the most ratings."""
    return drugs.top_categories(DataFolder(spark, data_dir)["drug_performance"])
