"""Tests for the train/test split and feature preprocessing."""

import numpy as np
import pandas as pd
import pytest

from staylens.ml.preparation import Preparation, select_features
from staylens.ml.split import assign_splits
from staylens.ml.training import Experiment, with_label
from staylens.plans import risk_models, stays
from staylens.runtime import create_local_df
from tests.support import override_hot_key_threshold, collect_sorted_tuples


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_split_is_stratified_with_balanced_folds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    split_pdf = risk_models.stratified_split(spark, data_dir).toPandas()
    visits_pdf = pd.read_parquet(f"{data_dir}/raw_readmissions.parquet")
    assert sorted(split_pdf.row_id) == sorted(
        visits_pdf.row_id[visits_pdf.readmitted.isin([0, 1])]
    )
    assert ((split_pdf.split == "test") == split_pdf.fold.isna()).all()
    for _, class_pdf in split_pdf.groupby("readmitted"):
        assert abs((class_pdf.split == "test").sum() - 0.2 * len(class_pdf)) < 1
        fold_sizes = class_pdf.fold.value_counts()
        assert (
            sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(5000).selectExpr("id", "int(id % 3 = 0) AS label")
    assignments = collect_sorted_tuples(assign_splits(df, "id", "label"))
    with override_hot_key_threshold(spark, 100):
        assert (
            collect_sorted_tuples(
                assign_splits(
                    df.orderBy("id", ascending=False).repartition(7), "id", "label"
                )
            )
            == assignments
        )
    assert (
        collect_sorted_tuples(assign_splits(df, "id", "label", seed=7)) != assignments
    )
    is_test = np.array([row[2] == "test" for row in assignments])
    assert abs(np.corrcoef(is_test, np.arange(5000))[0, 1]) < 0.05
    assert abs(np.corrcoef(is_test[1:], is_test[:-1])[0, 1]) < 0.05


def test_merged_rows_for_same_admission_share_a_fold(spark):
    merged_df = spark.range(330).selectExpr(
        "if(id < 300, id DIV 3, NULL) AS row_id",
        "id AS row_id_readmission",
        "id < 60 AS returned",
        "id AS age",
    )
    experiment = Experiment.set_up(merged_df, "returned", ["age"], [])
    split_pdf = experiment.rows.toPandas()
    assert experiment.rows_without_admission == 30
    assert (split_pdf.groupby("row_id").fold.nunique(dropna=False) == 1).all()
    assert split_pdf.split.value_counts().to_dict() == {"train": 240, "test": 60}


def test_feature_matrix_matches_pandas_preprocessing_fitted_on_training_rows(
    spark, awkward_dir, tmp_path
):
    matrix_pdf = risk_models.model_feature_matrix(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    visits_pdf = pd.read_parquet(f"{awkward_dir}/raw_readmissions.parquet").set_index(
        "row_id"
    )
    split = matrix_pdf.groupby("row_id").split.first()
    features_pdf = visits_pdf.loc[split.index].drop(
        columns=["patient_id", "screening_risk", "readmitted"]
    )

    expected = {}
    for name, values in features_pdf.dropna(axis="columns", how="all").items():
        train_values = values[split == "train"]
        if values.dtype == object:
            imputed = values.fillna(train_values.mode().min())
            expected |= {
                (row_id, f"{name}_{value}"): 1.0
                for row_id, value in imputed.items()
                if value in set(train_values)
            }
        else:
            imputed = values.fillna(train_values.median())
            scaled = (imputed - imputed[train_values.index].mean()) / (
                imputed[train_values.index].std(ddof=0) or 1
            )
            expected |= {(row_id, name): value for row_id, value in scaled.items()}
    assert matrix_pdf.set_index(
        ["row_id", "feature_name"]
    ).feature_value.to_dict() == pytest.approx(expected)
    (preparation_path,) = tmp_path.glob("preparation/*")
    assert set(
        Preparation.load(spark, str(preparation_path))
        .feature_names()
        .toPandas()
        .feature_name
    ) == set(matrix_pdf.feature_name)


def test_unseen_category_sets_no_indicator_regardless_of_cardinality(spark):
    schema = "short string, long string"
    preparation = Preparation.fit(
        create_local_df(spark, [("x", value) for value in "abbc"], schema),
        [],
        ["short", "long"],
    )
    prepared_df = preparation.apply(
        create_local_df(spark, [("new", None), (None, "new")], schema)
    )
    assert collect_sorted_tuples(prepared_df, "codes") == [([0, 3],), ([1, 1],)]
    assert collect_sorted_tuples(
        preparation.list_features(prepared_df), "feature_name"
    ) == [("long_b",), ("short_x",)]


def test_feature_selection_excludes_columns_that_leak_the_label(spark, small_dir):
    assert select_features(
        stays.stay_summary_view(spark, small_dir), "is_30day_readmission"
    ) == (
        [
            "age",
            "length_of_stay",
            "comorbidity_count",
            "medication_count",
            "procedure_count",
        ],
        [
            "gender",
            "race",
            "socioeconomic_status",
            "insurance_type",
            "primary_diagnosis",
        ],
    )


def test_with_label_parses_string_outcomes(spark):
    outcomes_df = create_local_df(
        spark, [("yes",), ("No",), ("1",), ("pending",)], "readmitted string"
    )
    assert dict(collect_sorted_tuples(with_label(outcomes_df, "readmitted"))) == {
        "yes": 1,
        "No": 0,
        "1": 1,
        "pending": None,
    }
