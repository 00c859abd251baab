"""Training and scoring queries for readmission models. Most are trained on the diabetes registry."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.analysis import compare_models, run_analysis
from staylens.jobs.discharge_risk import predict_readmissions
from staylens.jobs.evaluation import save_model, score_with_models
from staylens.jobs.model_selection import RANKED_FEATURES
from staylens.jobs.transform import FEATURE_TABLE
from staylens.ml.metrics import THRESHOLD
from staylens.ml.models import CLASSIFIERS, RiskModel
from staylens.ml.preparation import Preparation, select_features
from staylens.ml.split import SEED, assign_splits
from staylens.ml.training import (
    Experiment,
    NoLabelsError,
    TrainingSet,
    labelled_rows,
    with_label,
)
from staylens.operators import views
from staylens.operators.cleaning import clean_admissions
from staylens.operators.features import with_model_features
from staylens.plans.folders import output_folder
from staylens.runtime import run_in_parallel, create_local_df, materialize
from staylens.sources.folder import DataFolder, new_run_timestamp

OUTCOME = "readmitted"
TREE_MODELS = (
    "decision_tree",
    "random_forest",
    "gradient_boosting",
    "regularized_boosting",
)
# Admission record features that describe the current stay rather than the patient's previous stay.
ADMISSION_NUMERIC_FEATURES = (
    "age",
    "length_of_stay",
    "age_los_interaction",
    "billing_amount",
)
ADMISSION_CATEGORICAL_FEATURES = (
    "gender",
    "race",
    "socioeconomic_status",
    "insurance",
    "medical_condition",
    "admission_type",
)

_IS_HIGH_RISK = f"probability > {THRESHOLD}D"
_SCORED_VISITS_SCHEMA = "row_id long, readmitted int, split string, neighbor_ids array<long>, probability double, prediction int"


def build_visit_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    """Split the labelled registry visits as in :func:`stratified_split` and preprocess their features."""
    visits_df = DataFolder(spark, data_dir)["raw_readmissions"]
    return Experiment.set_up(visits_df, OUTCOME, *select_features(visits_df, OUTCOME))


def fit_on_all_visits(visits_df: DataFrame) -> RiskModel:
    """Fit a logistic regression on all labelled visits, with no holdout set, for scoring new visits."""
    labelled_df = labelled_rows(visits_df, OUTCOME).withColumn("fold", F.lit(0))
    training_set = TrainingSet.fit(labelled_df, *select_features(visits_df, OUTCOME))
    return RiskModel.fit(CLASSIFIERS["logistic_regression"], training_set)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return the stratified 80/20 train/test split and training fold assignments for labelled visits."""
    labelled_df = labelled_rows(
        DataFolder(spark, data_dir)["raw_readmissions"], OUTCOME
    )
    return assign_splits(labelled_df, "row_key", "label", seed).select(
        "row_id", OUTCOME, "split", "fold"
    )


def model_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the preprocessor on the training split, save it, and return the feature matrix in long format."""
    visits_df = DataFolder(spark, data_dir)["raw_readmissions"]
    split_df = materialize(
        assign_splits(labelled_rows(visits_df, OUTCOME), "row_key", "label")
    )
    preprocessor = Preparation.fit(
        split_df.filter("split = 'train'"), *select_features(visits_df, OUTCOME)
    )
    preprocessor.save(
        output_folder(spark, output_dir, "models").child(
            "preparation", new_run_timestamp()
        )
    )
    features_df = preprocessor.list_features(preprocessor.apply(split_df))
    return features_df.select("row_id", "feature_name", "split", "feature_value")


def _train_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    try:
        experiment = build_visit_experiment(spark, data_dir)
    except NoLabelsError:
        return create_local_df(spark, [], _SCORED_VISITS_SCHEMA).drop("neighbor_ids")
    model = RiskModel.fit(CLASSIFIERS[name], experiment.training)
    save_model(output_folder(spark, output_dir, "models"), name, model)
    scored_df = model.scorer.score(experiment.rows)
    return scored_df.selectExpr(
        "row_id", OUTCOME, "split", "probability", f"int({_IS_HIGH_RISK}) AS prediction"
    )


def train_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a logistic regression with an L2 penalty, and score every labelled visit."""
    return _train_and_score(spark, data_dir, output_dir, "logistic_regression")


def train_decision_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a fully grown decision tree, and score every labelled visit."""
    return _train_and_score(spark, data_dir, output_dir, "decision_tree")


def train_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest of 100 trees, and score every labelled visit."""
    return _train_and_score(spark, data_dir, output_dir, "random_forest")


def train_gradient_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save 100 gradient-boosted trees of depth 3, and score every labelled visit."""
    return _train_and_score(spark, data_dir, output_dir, "gradient_boosting")


def train_regularized_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save 100 gradient-boosted trees of depth 6 with row subsampling, and score every labelled visit."""
    return _train_and_score(spark, data_dir, output_dir, "regularized_boosting")


def train_calibrated_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a linear SVM with calibrated probabilities, and score every labelled visit."""
    return _train_and_score(spark, data_dir, output_dir, "calibrated_svm")


def predict_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled visits, adding the five nearest training neighbors and k-NN prediction to test visits."""
    try:
        experiment = build_visit_experiment(spark, data_dir)
    except NoLabelsError:
        return create_local_df(spark, [], _SCORED_VISITS_SCHEMA)
    scored_test_df = (
        CLASSIFIERS["nearest_neighbors"]
        .fit(experiment.training)
        .score(experiment.test_rows)
    )
    return scored_test_df.unionByName(
        experiment.rows.filter("split = 'train'"), allowMissingColumns=True
    ).selectExpr(
        "row_id",
        OUTCOME,
        "split",
        "neighbor_ids",
        "probability",
        f"int({_IS_HIGH_RISK}) AS prediction",
    )


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by gain-based importance for each tree model."""
    training_set = build_visit_experiment(spark, data_dir).training
    models = run_in_parallel(
        spark,
        [
            partial(RiskModel.fit, CLASSIFIERS[name], training_set)
            for name in TREE_MODELS
        ],
    )
    rows = [
        (name, *feature)
        for name, model in zip(TREE_MODELS, models)
        for feature in model.top_features(RANKED_FEATURES)
    ]
    return create_local_df(
        spark,
        rows,
        "model string, sort_order int, feature_name string, importance double",
    )


def top_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 logistic regression coefficients by absolute value, preserving their signs."""
    model = RiskModel.fit(
        CLASSIFIERS["logistic_regression"],
        build_visit_experiment(spark, data_dir).training,
    )
    schema = "sort_order int, feature_name string, coefficient double"
    return create_local_df(spark, model.top_features(RANKED_FEATURES), schema)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score every visit, labelled or not, with a saved model, and write the scores as a table.

    If ``model_path`` is not provided, first fit a logistic regression on all labelled visits and save it.
    """
    visits_df = DataFolder(spark, data_dir)["raw_readmissions"]
    output = output_folder(spark, output_dir, "models")
    model_path = model_path or save_model(
        output, "logistic_regression", fit_on_all_visits(visits_df)
    )
    scores_df = with_label(
        RiskModel.load(spark, model_path).score(visits_df), OUTCOME
    ).selectExpr(
        "row_id",
        "patient_id",
        "label IS NOT NULL AS is_labelled",
        "probability",
        f"{_IS_HIGH_RISK} AS high_risk",
    )
    return output.publish("risk_scores", scores_df)


def train_from_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a feature table from raw admissions, train a logistic regression on the 30-day label, and score."""
    output = output_folder(spark, output_dir, "models")
    admissions_df = DataFolder(spark, data_dir)["raw_admissions"].select(
        "row_id",
        "patient_id",
        "admission_date",
        "discharge_date",
        "age",
        "billing_amount",
        *ADMISSION_CATEGORICAL_FEATURES,
    )
    cleaned_df = clean_admissions(admissions_df).rows.dropna(
        subset=["patient_id", "admission_date"]
    )
    output.write_snapshot(FEATURE_TABLE, with_model_features(cleaned_df))

    experiment = Experiment.set_up(
        output[FEATURE_TABLE],
        "readmitted_30_days",
        ADMISSION_NUMERIC_FEATURES,
        ADMISSION_CATEGORICAL_FEATURES,
    )
    model = RiskModel.fit(CLASSIFIERS["logistic_regression"], experiment.training)
    save_model(output, "logistic_regression", model)
    scored_df = model.scorer.score(experiment.rows)
    return scored_df.selectExpr(
        "row_id",
        "readmitted_30_days",
        "split",
        "probability",
        f"{_IS_HIGH_RISK} AS prediction",
    )


def compare_stay_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every stay with three 30-day readmission models and flag the best model on the test split."""
    stays_df = views.stay_summary(DataFolder(spark, data_dir))
    label_col = "is_30day_readmission"
    comparison = compare_models(
        stays_df, label_col, output_folder(spark, output_dir, "models")
    )
    return score_with_models(
        comparison.models, comparison.experiment.rows, "stay_id", label_col, "split"
    ).selectExpr(
        *("stay_id", "model", label_col, "split", "probability"),
        f"int({_IS_HIGH_RISK}) AS prediction",
        f"model = '{comparison.best}' AS is_best",
    )


def predict_return_at_discharge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: date = date(2024, 1, 1),
) -> DataFrame:
    """Predict each discharge's 30-day readmission probability, training on discharges before ``first_test_day``."""
    return predict_readmissions(
        DataFolder(spark, data_dir),
        output_folder(spark, output_dir, "models"),
        first_test_day,
    )


def analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the analysis job on stored stays, reporting rates, three risk models and patient segments in long format."""
    return run_analysis(
        spark, data_dir, output_folder(spark, output_dir, "analysis").path
    )
