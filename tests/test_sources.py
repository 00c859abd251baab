import logging
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.jobs.extract import run_extract
from staylens.jobs.migrate import run_migration
from staylens.runtime import create_local_df
from staylens.sources import files
from staylens.sources.folder import DataFolder, get_latest_delivery
from staylens.sources.formats import CSV_MULTILINE_CONF_KEY, read_files
from staylens.sources.schemas import INT, PATIENTS, STORED_TABLES, STRING, build_schema
from staylens.sources.versioned import merge_schemas
from tests.support import (
    assert_same_table,
    setting,
    make_table_df,
    collect_sorted_tuples,
    write_table,
)

# Synthetic strings that exercise CSV parsing edge cases.
EDGE_CASE_STRINGS_FOR_ESCAPING = [
    None,
    "",
    " ",
    '"',
    '""',
    '"a',
    'a"',
    "a,b",
    "\\",
    '\\"',
    "a\\",
    "\n",
    "\r",
    "\r\n",
    "a\n",
    "#x",
]
EDGE_CASE_STRINGS_FOR_ESCAPING += [
    "\0",
    "\ufeff",
    " a ",
    "\ta\t",
    "007",
    "null",
    "NaN",
    "\\N",
    "😀",
    '",\n"',
]


def round_trip_table(spark, data_dir, table_name, rows, file_format):
    data_folder = DataFolder(spark, data_dir)
    original_df = make_table_df(spark, table_name, rows)
    data_folder.write_snapshot(table_name, original_df, file_format)
    return data_folder[table_name].toArrow(), original_df.toArrow()


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_snapshot_round_trip_preserves_edge_case_values(spark, tmp_path, file_format):
    amounts = [float("nan"), float("inf"), float("-inf"), 0.1 + 0.2, 1e-300, None]
    rows = [
        {
            "row_id": row_id,
            "source_file": text,
            "patient_name": text,
            "received_at": datetime(2024, 3, 10, 2, 30, 0, 123_456),
            "billing_amount": amounts[row_id % len(amounts)],
        }
        for row_id, text in enumerate(EDGE_CASE_STRINGS_FOR_ESCAPING)
    ]
    assert_same_table(
        *round_trip_table(spark, tmp_path, "raw_admissions", rows, file_format)
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(st.none() | st.text('",\\\r\n a#é'), min_size=60, max_size=60))
def test_csv_round_trip_preserves_arbitrary_strings_in_any_column(
    spark, tmp_path_factory, texts
):
    rows = [
        {"drug_id": f"{first}{i}", "drug_name": middle, "information": last}
        for i, (first, middle, last) in enumerate(zip(texts, texts[1:], texts[2:]))
    ]
    assert_same_table(
        *round_trip_table(
            spark, tmp_path_factory.mktemp("csv"), "drug_performance", rows, "csv"
        )
    )


def test_extract_normalizes_headers_and_assigns_row_ids(spark, tmp_path):
    (tmp_path / "raw_admissions.csv").write_text(
        "Age,Date of Admission,Bed No\r\n70,2024-01-05,007\r\n,pending,\r\n"
    )
    run_extract(spark, str(tmp_path), str(tmp_path / "raw"))
    raw_df = DataFolder(spark, tmp_path / "raw")["raw_admissions"]
    assert raw_df.dtypes == [
        ("row_id", "bigint"),
        ("age", "int"),
        ("admission_date", "string"),
        ("bed_no", "string"),
    ]
    assert collect_sorted_tuples(raw_df) == [
        (0, 70, "2024-01-05", "007"),
        (1, None, "pending", None),
    ]


def test_extract_preserves_raw_value_on_type_mismatch(spark, tmp_path):
    (tmp_path / "raw_readmissions.csv").write_text(
        "row_id,age,diag_1\n1,[70-80),heart\n"
    )
    profile_df = run_extract(spark, str(tmp_path), str(tmp_path / "raw"))
    assert collect_sorted_tuples(profile_df, "column_name", "filled_count") == [
        ("age", 0),
        ("diag_1", 1),
        ("row_id", 1),
    ]
    (part_file,) = tmp_path.glob("raw/raw_readmissions/*/part-*.csv")
    assert "[70-80)" in part_file.read_text()


def test_extract_fails_without_any_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_extract(spark, str(tmp_path), str(tmp_path / "raw"))


def test_reads_latest_complete_snapshot(spark, tmp_path):
    data_folder = DataFolder(spark, tmp_path)
    for row_id in (1, 2):
        data_folder.write_snapshot(
            "raw_readmissions",
            make_table_df(spark, "raw_readmissions", [{"row_id": row_id}]),
        )
    incomplete_path = (
        tmp_path
        / "raw_readmissions"
        / "99991231_235959_999999.parquet"
        / "part-0.parquet"
    )
    write_table(incomplete_path, "raw_readmissions", [{"row_id": 3}])
    assert collect_sorted_tuples(data_folder["raw_readmissions"], "row_id") == [(2,)]


def test_reads_latest_file_matching_naming_convention(spark, tmp_path):
    names = [
        "20240101_000000.csv",
        "20240201_000000.csv",
        "20240301_0000.csv",
        "20240401_000000.csv.tmp",
        "latest.csv",
    ]
    for row_id, name in enumerate(names):
        (tmp_path / f"raw_readmissions_{name}").write_text(f"row_id\n{row_id}\n")
    data_folder = DataFolder(spark, tmp_path)
    assert collect_sorted_tuples(data_folder["raw_readmissions"]) == [(1,)]
    assert "patients" not in data_folder


def test_latest_delivery_warns_and_returns_no_rows_without_valid_file_name(
    spark, caplog
):
    raw_df = make_table_df(
        spark,
        "raw_admissions",
        [{"row_id": 1, "source_file": "Admissions_20240101_000000.csv"}],
    )
    with caplog.at_level(logging.WARNING):
        assert get_latest_delivery(raw_df, "admissions").isEmpty()
    assert "properly named" in caplog.text


def test_reports_are_never_overwritten(spark, tmp_path):
    data_folder = DataFolder(spark, tmp_path)
    paths = [
        data_folder.write_report("load", {"number": number}) for number in range(2)
    ]
    assert data_folder.newest_report("load") == paths[1]
    assert files.read_json(spark, paths[0])["number"] == 0
    with pytest.raises(FileExistsError):
        files.write_json(spark, paths[0], {})


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = DataFolder(spark, tmp_path).table("numbers")
    table.replace(spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]


def test_current_returns_latest_version_after_each_commit(spark, tmp_path):
    table = DataFolder(spark, tmp_path).table("numbers")
    for version in range(20):
        table.commit(build_schema(a=INT), [], {"written": version})
        assert (table.current().number, table.current().note) == (
            version,
            {"written": version},
        )


def test_non_multiline_csv_is_splittable_and_extract_preserves_row_order(
    spark, tmp_path
):
    path = tmp_path / "raw_readmissions.csv"
    path.write_text("age\n" + "".join(f"{age}\n" for age in range(3000)))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4000"), setting(
        spark, CSV_MULTILINE_CONF_KEY, "false"
    ):
        assert [
            read_files(spark, str(path), line_breaks=multiline).rdd.getNumPartitions()
            for multiline in (True, False)
        ] == [1, 4]
        run_extract(spark, str(tmp_path), str(tmp_path / "raw"))
    raw_rows = collect_sorted_tuples(
        DataFolder(spark, tmp_path / "raw")["raw_readmissions"], "row_id", "age"
    )
    assert [age for _, age in raw_rows] == list(range(3000))


def test_migration_adds_columns_in_place_and_is_idempotent(spark, tmp_path):
    warehouse = DataFolder(spark, tmp_path)
    table = warehouse.table("patients")
    table.create_if_absent(PATIENTS.first_layout)
    table.append(
        make_table_df(
            spark,
            "patients",
            [{"patient_id": "early", "blood_type": "lost", "race": "kept"}],
        )
    )
    original_folders = table.current().folders

    run_migration(spark, warehouse.path)
    migrated_version = table.current()
    run_migration(spark, warehouse.path)
    assert table.current() == migrated_version
    assert (migrated_version.schema, migrated_version.folders) == (
        PATIENTS.schema,
        original_folders,
    )
    assert all(
        warehouse[name].columns == spec.schema.names
        for name, spec in STORED_TABLES.items()
    )

    table.append(
        make_table_df(spark, "patients", [{"patient_id": "late", "blood_type": "A"}])
    )
    assert collect_sorted_tuples(table.read(), "patient_id", "blood_type", "race") == [
        ("early", None, "kept"),
        ("late", "A", None),
    ]


def test_merge_schemas_keeps_extra_columns_and_rejects_type_changes():
    assert merge_schemas(
        build_schema(a=INT, own=INT, c=INT), build_schema(a=INT, b=INT, c=INT)
    ).names == ["a", "b", "own", "c"]
    with pytest.raises(ValueError, match="type of a"):
        merge_schemas(build_schema(a=INT), build_schema(a=STRING))


@pytest.mark.parametrize("stored_as", ["parquet", "csv", "table"])
def test_create_table_seeds_from_source_without_modifying_it(
    spark, tmp_path, stored_as
):
    source = DataFolder(spark, tmp_path / "existing")
    warehouse = DataFolder(spark, tmp_path / "warehouse")
    seed_df = make_table_df(spark, "patients", [{"patient_id": "old"}])
    if stored_as == "table":
        source.table("patients").replace(seed_df)
    else:
        source.write_snapshot("patients", seed_df, stored_as)
    warehouse.create_table(PATIENTS, source).append(
        create_local_df(spark, [("new",)], "patient_id string")
    )
    assert collect_sorted_tuples(warehouse["patients"], "patient_id") == [
        ("new",),
        ("old",),
    ]
    assert collect_sorted_tuples(source["patients"], "patient_id") == [("old",)]
