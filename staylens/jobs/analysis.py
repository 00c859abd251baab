"""Analysis job: build a report covering readmission rates, three risk models and patient segments."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.bands import AGE_BANDS, STAY_LENGTH_BANDS
from staylens.functions.columns import find_outcome_column
from staylens.jobs.evaluation import (
    best_model,
    evaluate_models,
    save_model,
    write_feature_rankings,
)
from staylens.jobs.transform import FEATURE_TABLE
from staylens.ml import segments
from staylens.ml.metrics import METRICS
from staylens.ml.models import CLASSIFIERS, RiskModel
from staylens.ml.preparation import select_features
from staylens.ml.projection import with_principal_components
from staylens.ml.training import Experiment, id_columns, with_label
from staylens.operators import rates, views
from staylens.operators.statistics import correlations
from staylens.runtime import run_in_parallel, create_local_df, store_columns
from staylens.sources.folder import DataFolder
from staylens.sources.formats import read_files

log = logging.getLogger(__name__)

COMPARED_MODELS = ("logistic_regression", "decision_tree", "random_forest")
TOP_FEATURE_COUNT = 15
REPORT_SCHEMA = "section string, item string, metric string, value double"
# Maps each report section with binned rates to its source column and bands.
BANDED_SECTIONS = {
    "age_group": ("age", AGE_BANDS),
    "length_of_stay": ("length_of_stay", STAY_LENGTH_BANDS),
}

ReportRow = tuple[str, str, str, float | None]


@dataclass(frozen=True)
class ModelComparison:
    """Models fitted on the same training set, their test metrics, and the name of the best model."""

    experiment: Experiment
    models: dict[str, RiskModel]
    results: dict[str, dict]
    best: str


def run_analysis(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    input_file: str | None = None,
    processed_dir: str | None = None,
) -> DataFrame:
    """Analyse ``input_file`` if given, otherwise the stay summary, falling back to the latest feature table if empty.

    The report has one row per section, item and metric, and is also written as a timestamped JSON snapshot. Models and
    chart data are saved to ``output_dir``. If modelling or segmentation fails, the other sections are still produced.
    """
    output = DataFolder(spark, output_dir)
    input_dfs = map(
        store_columns,
        _iter_candidate_inputs(
            spark, warehouse_dir, input_file, processed_dir or warehouse_dir
        ),
    )
    stays = next((df for df in input_dfs if not df.isEmpty()), None)
    if stays is None:
        raise ValueError("there is no data to analyse")
    outcome = find_outcome_column(stays)
    stays = (
        with_label(stays, outcome)
        .withColumn(outcome, F.col("label"))
        .drop("label")
        .dropna(subset=outcome)
    )
    if "patient_id" not in stays.columns:
        stays = stays.withColumn("patient_id", F.lit(None).cast("string"))

    stats_df, model_rows, segment_rows = run_in_parallel(
        spark,
        [
            partial(_write_descriptive_stats, stays, outcome, output),
            partial(
                _run_optional_stage,
                "model",
                partial(_run_model_comparison, stays, outcome, output),
            ),
            partial(
                _run_optional_stage,
                "segment",
                partial(_run_segmentation, stays, outcome, output),
            ),
        ],
    )
    report_df = stats_df.union(
        create_local_df(spark, model_rows + segment_rows, REPORT_SCHEMA)
    )
    output.write_snapshot("analysis_report", report_df.hint("rebalance"), "json")
    return report_df


def compare_models(
    stays: DataFrame, outcome: str, output: DataFolder
) -> ModelComparison:
    """Fit and save the three models using a random 80/20 train/test split, and write their test metrics."""
    experiment = Experiment.set_up(
        stays, outcome, *select_features(stays, outcome), stratified=False
    )

    def fit_and_save(name: str) -> RiskModel:
        model = RiskModel.fit(CLASSIFIERS[name], experiment.training)
        save_model(output, name, model)
        return model

    models = dict(
        zip(
            COMPARED_MODELS,
            run_in_parallel(
                output.spark, [partial(fit_and_save, name) for name in COMPARED_MODELS]
            ),
        )
    )
    results = evaluate_models(models, experiment.test_rows, output)
    best_name = best_model(results)
    excluded_count = experiment.rows_without_admission
    output.write_report(
        "model_metrics",
        {
            "best_model": best_name,
            "models": results,
            "rows_without_admission": excluded_count,
        },
    )
    if best_name == "random_forest":
        write_feature_rankings(
            output, {best_name: models[best_name]}, TOP_FEATURE_COUNT
        )
    return ModelComparison(experiment, models, results, best_name)


def _iter_candidate_inputs(
    spark: SparkSession, warehouse_dir: str, input_file: str | None, processed_dir: str
) -> Iterator[DataFrame]:
    if input_file:
        yield read_files(spark, input_file)
        return
    warehouse = DataFolder(spark, warehouse_dir)
    processed = DataFolder(spark, processed_dir)
    if "hospital_stays" in warehouse:
        yield views.stay_summary(warehouse)
    log.warning(
        "there are no stays in %s; trying the newest feature table", warehouse_dir
    )
    if FEATURE_TABLE in processed:
        yield processed[FEATURE_TABLE]


def _write_descriptive_stats(
    stays: DataFrame, outcome: str, output: DataFolder
) -> DataFrame:
    """Write the descriptive statistics tables and return the report rows for overall and per-group rates."""
    overall_metrics = (
        "total_stays",
        "total_patients",
        "readmissions_count",
        "readmission_rate",
    )
    report_df = (
        rates.overview(stays, [outcome])
        .selectExpr(
            "'overall' AS section",
            "'all' AS item",
            *(f"double({name}) AS {name}" for name in overall_metrics),
        )
        .unpivot(["section", "item"], None, "metric", "value")
    )
    rate_dfs = [
        rates.rate_by_bins(stays, column, bands, "item", outcome).withColumn(
            "section", F.lit(section)
        )
        for section, (column, bands) in BANDED_SECTIONS.items()
        if column in stays.columns
    ]
    if demographic_cols := [
        name for name in ("gender", "race") if name in stays.columns
    ]:
        rate_dfs.append(
            rates.rate_by_each_column(
                stays, demographic_cols, "section", "item", outcome
            )
        )
    for rate_df in rate_dfs:
        report_df = report_df.union(
            rate_df.selectExpr(
                "section", "item", "'readmission_rate'", "readmission_rate"
            )
        )

    tables = {"rates": report_df, "correlations": correlations(stays)}
    if "primary_diagnosis" in stays.columns:
        tables["top_diagnoses"] = rates.rate_by_top_values(
            stays, "primary_diagnosis", flag=outcome
        )
    return run_in_parallel(
        output.spark, [partial(output.publish, name, df) for name, df in tables.items()]
    )[0]


def _run_optional_stage(
    stage: str, make_lines: Callable[[], list[ReportRow]]
) -> list[ReportRow]:
    try:
        return make_lines()
    except Exception:
        log.exception("the %s stage failed; the report goes on without it", stage)
        return []


def _run_model_comparison(
    stays: DataFrame, outcome: str, output: DataFolder
) -> list[ReportRow]:
    comparison = compare_models(stays, outcome, output)
    results = comparison.results
    best_name = comparison.best
    report_rows = [
        ("model", name, metric, result[metric])
        for name, result in results.items()
        for metric in METRICS
    ]
    return [
        *report_rows,
        ("best_model", best_name, "roc_auc", results[best_name]["roc_auc"]),
    ]


def _run_segmentation(
    stays: DataFrame, outcome: str, output: DataFolder
) -> list[ReportRow]:
    cluster_counts = segments.cluster_counts_for(stays.count())
    if not cluster_counts:
        return []
    candidates = segments.find_segments(stays, cluster_counts, with_silhouette=True)
    best_candidate = segments.best_segmentation(candidates)
    output.write_report("segmentation", best_candidate.as_dict())

    clustered_df = best_candidate.assign(stays)
    projected_df = with_principal_components(clustered_df, best_candidate.scales)
    output.write_snapshot(
        "projection",
        projected_df.drop(*set(stays.columns).difference(id_columns(stays))),
    )
    profiles = output.publish(
        "segment_profiles", segments.describe_segments(clustered_df, outcome)
    ).collect()

    report_rows = [
        ("silhouette", str(candidate.cluster_count), "silhouette", candidate.silhouette)
        for candidate in candidates
    ]
    for metric in ("stays", "patient_count", "readmission_rate"):
        report_rows += [
            ("cluster", str(row.cluster_no), metric, float(row[metric]))
            for row in profiles
        ]
    return report_rows
