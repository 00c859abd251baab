"""Discharge risk model: predict the probability of 30-day readmission from features available at discharge.

Evaluation uses a temporal split to mirror production use: all test discharges come after the training discharges.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.jobs.evaluation import evaluate_scores
from staylens.ml.split import N_FOLDS
from staylens.ml.training import task_count
from staylens.operators.episodes import (
    STAY_ORDER,
    TIMELINE_COLUMNS,
    WINDOW_DAYS,
    prior_history,
    returned_in_window,
)
from staylens.operators.ordered import OrderedGroups, top_rows
from staylens.operators.views import Tables
from staylens.runtime import run_in_parallel, create_local_df, materialize
from staylens.sources.folder import DataFolder, new_run_timestamp

# Diagnosis codes and medication names are hashed into this many buckets, so their cardinality can be unbounded.
NUM_HASH_FEATURES = 2**16
TOP_FEATURE_COUNT = 20
# Candidate L2 penalties, relative to the log loss summed over all rows.
PENALTIES = (3.0, 30.0, 300.0)
_COUNT_FEATURES = (
    *("length_of_stay", "medication_count"),
    *("earlier_stays", "stays_last_year", "bed_days_last_year", "known_conditions"),
)
# Log-transform counts so the placeholder patient's extreme values do not dominate the fit.
_NUMERIC_FEATURE_EXPRS = {
    "age": "(age - 60) / 20",
    **{name: f"ln(1 + greatest({name}, 0))" for name in _COUNT_FEATURES},
}


def build_discharge_features(tables: Tables, first_test_day: date) -> DataFrame:
    """Return one row per discharge of a known patient, with its ``split``, ``returned`` label and features.

    A discharge is in the 'recent' split, with a null label, if its 30-day window extends past the latest admission in
    the data.
    """
    stays_df = tables["hospital_stays"].select(*TIMELINE_COLUMNS)
    last_admission_day = (
        stays_df.agg(F.max(F.unix_date("admission_date"))).first()[0] or 0
    )
    timeline = OrderedGroups.of(stays_df, ["patient_id"], STAY_ORDER).with_next(
        next_admission_date="admission_date"
    )
    discharges_df = timeline.join(
        tables["patients"].select("patient_id", "age")
    ).rows.dropna(subset="discharge_date")

    diagnoses_df = tables["diagnoses"].selectExpr(
        "stay_id", "concat('icd_code_', icd_code) AS term", "0 AS orders"
    )
    medications_df = tables["medications"].selectExpr(
        "stay_id", "concat('medication_', lower(medication_name))", "1"
    )
    grouped_by_stay = diagnoses_df.union(medications_df).groupBy("stay_id")
    terms_df = grouped_by_stay.agg(
        F.collect_set("term").alias("terms"), F.sum("orders").alias("medication_count")
    )
    history_df = prior_history(stays_df, tables["comorbidities"]).drop(
        "patient_id", "admission_date"
    )
    is_recent = F.unix_date("discharge_date") + WINDOW_DAYS > last_admission_day
    readmitted = returned_in_window(
        F.datediff("next_admission_date", "discharge_date")
    ).cast("int")
    derived_cols = {
        "split": F.when(is_recent, "recent")
        .when(F.col("discharge_date") < first_test_day, "train")
        .otherwise("test"),
        "returned": F.when(~is_recent, readmitted),
        "length_of_stay": F.datediff("discharge_date", "admission_date"),
        "medication_count": F.coalesce("medication_count", F.lit(0)),
        "terms": F.coalesce("terms", F.array()),
    }
    features_df = (
        discharges_df.join(history_df, "stay_id")
        .join(terms_df, "stay_id", "left")
        .withColumns(derived_cols)
    )
    return features_df.select(
        "stay_id", "patient_id", "split", "returned", *_NUMERIC_FEATURE_EXPRS, "terms"
    )


@dataclass(frozen=True)
class DischargeModel:
    """An MLlib logistic regression pipeline over the output of :func:`build_discharge_features`."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "DischargeModel":
        """Tune the L2 penalty by log loss on a 20% validation split, then refit on the full training set."""
        scaled_sql = ", ".join(
            f"{expr} AS scaled_{name}" for name, expr in _NUMERIC_FEATURE_EXPRS.items()
        )
        feature_stages = [
            SQLTransformer(statement=f"SELECT *, {scaled_sql} FROM __THIS__"),
            HashingTF(
                inputCol="terms",
                outputCol="hashed",
                numFeatures=NUM_HASH_FEATURES,
                binary=True,
            ),
            VectorAssembler(
                inputCols=[
                    "hashed",
                    *(f"scaled_{name}" for name in _NUMERIC_FEATURE_EXPRS),
                ],
                outputCol="features",
            ),
        ]
        spark = train_df.sparkSession
        row_count = train_df.count()
        features_df = PipelineModel(feature_stages).transform(
            train_df.repartition(task_count(spark, row_count), "stay_id")
        )
        features_df = features_df.withMetadata(
            "features",
            {"ml_attr": {"num_attrs": NUM_HASH_FEATURES + len(_NUMERIC_FEATURE_EXPRS)}},
        )
        fold_expr = f"pmod(xxhash64(stay_id), {N_FOLDS}) AS fold"
        features_df = materialize(
            features_df.selectExpr("features", "returned AS label", fold_expr)
        )

        def fit_classifier(penalty: float, df: DataFrame) -> LogisticRegressionModel:
            return LogisticRegression(
                regParam=penalty / row_count, standardization=False, tol=1e-5
            ).fit(df)

        def compute_validation_loss(penalty: float) -> float:
            scored_df = fit_classifier(
                penalty, features_df.filter("fold > 0")
            ).transform(features_df.filter("fold = 0"))
            return (
                scored_df.agg(
                    -F.sum(F.log(vector_to_array(F.col("probability"))[F.col("label")]))
                ).first()[0]
                or 0.0
            )

        best_penalty = PENALTIES[-1]
        if features_df.filter("fold > 0").select("label").distinct().count() == 2:
            _, best_penalty = min(
                zip(
                    run_in_parallel(
                        spark,
                        [
                            partial(compute_validation_loss, penalty)
                            for penalty in PENALTIES
                        ],
                    ),
                    PENALTIES,
                )
            )
        return cls(
            PipelineModel([*feature_stages, fit_classifier(best_penalty, features_df)])
        )

    def score(self, discharges_df: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the predicted readmission probability."""
        probability = vector_to_array(F.col("probability"))[1].alias("probability")
        return self.pipeline.transform(discharges_df).select(
            *discharges_df.columns, probability
        )

    def top_features(self, train_df: DataFrame) -> DataFrame:
        """Return the numeric features and training terms with the largest absolute coefficients.

        Each hashed term's coefficient is recovered by scoring that term in isolation.
        """
        spark = train_df.sparkSession
        model = self.pipeline.stages[-1]
        weights = model.coefficients.toArray()
        terms_df = train_df.selectExpr("explode(terms) AS feature_name").distinct()
        baseline_exprs = ["60 AS age", *(f"0 AS {name}" for name in _COUNT_FEATURES)]
        single_term_df = terms_df.selectExpr(
            "*", "array(feature_name) AS terms", *baseline_exprs
        )
        term_weight = vector_to_array(F.col("rawPrediction"))[1] - model.intercept
        numeric_weights_df = create_local_df(
            spark,
            zip(_NUMERIC_FEATURE_EXPRS, weights[NUM_HASH_FEATURES:].tolist()),
            "feature_name string, weight double",
        )
        weights_df = numeric_weights_df.union(
            self.pipeline.transform(single_term_df).select("feature_name", term_weight)
        )
        return top_rows(
            weights_df, TOP_FEATURE_COUNT, F.abs("weight").desc(), "feature_name"
        )


def predict_readmissions(
    tables: Tables, output: DataFolder, first_test_day: date
) -> DataFrame:
    """Train on discharges before ``first_test_day`` and score all discharges.

    The model, scores, test metrics, ROC curve and top features are written to ``output``. If the training set does not
    contain both classes, only the scores are written, with null probabilities.
    """
    discharges_df = materialize(build_discharge_features(tables, first_test_day))
    train_df = discharges_df.filter("split = 'train'")
    columns = ["stay_id", "patient_id", "split", "returned"]
    if train_df.select("returned").distinct().count() < 2:
        return output.publish(
            "discharge_scores",
            discharges_df.selectExpr(*columns, "double(NULL) AS probability"),
        )
    model = DischargeModel.fit(train_df)
    scores_df = output.publish(
        "discharge_scores", model.score(discharges_df).select(*columns, "probability")
    )
    test_scores = {
        "discharge": scores_df.filter("split = 'test'").selectExpr(
            "returned AS label", "probability AS score"
        )
    }
    run_in_parallel(
        output.spark,
        [
            lambda: model.pipeline.save(
                output.child("models", "discharge", new_run_timestamp())
            ),
            lambda: output.write_report(
                "model_metrics", evaluate_scores(test_scores, output)
            ),
            lambda: output.write_snapshot(
                "feature_rankings", model.top_features(train_df)
            ),
        ],
    )
    return scores_df
