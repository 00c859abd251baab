"""Load job: upsert admissions rows into patients, stays and diagnoses, and quarantine the rows that fail validation."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, StructField, StructType

from staylens.functions.columns import MissingColumnsError, require_columns
from staylens.functions.parsing import strict_timestamp
from staylens.jobs.migrate import run_migration
from staylens.jobs.table_load import (
    LoadCounts,
    commit_load,
    rejected_source_counts,
    report_loads,
)
from staylens.operators.episodes import link_stays
from staylens.operators.upsert import (
    latest_per_key,
    merge,
    validate_constraints,
    unused_key_series,
    with_surrogate_key,
)
from staylens.runtime import materialize
from staylens.sources.folder import DataFolder, utc_now
from staylens.sources.schemas import (
    DATE,
    DIAGNOSES,
    BOOLEAN,
    HOSPITAL_STAYS,
    INT,
    PATIENTS,
    STRING,
    TIMESTAMP_NTZ,
    TableSpec,
    build_schema,
)

LOAD_ORDER = (PATIENTS, HOSPITAL_STAYS, DIAGNOSES)
GENERATED_KEYS = ("stay_id", "diagnosis_id")
_KEY_REPORT = "generated_keys"

# Columns derived during cleaning. They are added to the stays schema the first time a source includes them.
DERIVED_COLUMNS = build_schema(
    length_of_stay=INT,
    is_readmission=BOOLEAN,
    previous_stay_id=STRING,
    days_since_last_discharge=INT,
)
# Non-key admissions columns loaded into each table, followed by the source-to-target column renames.
LOADED_COLUMNS = {
    "patients": (
        *("age", "gender", "race", "marital_status", "preferred_language"),
        *("socioeconomic_status", "insurance", "zipcode"),
    ),
    "hospital_stays": (
        *("patient_id", "admission_date", "discharge_date"),
        *("admission_type", "discharge_disposition", "admission_source"),
    ),
    "diagnoses": (
        "stay_id",
        "icd_code",
        "icd_version",
        "description",
        "diagnosis_type",
        "is_primary",
    ),
}
COLUMN_RENAMES = {"insurance": "insurance_type", "zipcode": "zip_code"}


class AdmissionsLoader:
    """Loads the latest snapshot of ``source_name`` into the warehouse.

    Missing target tables are created, and seeded from ``existing_dir`` if it is given.
    With ``relink``, each stay's previous stay and gap are recomputed from the full stored history. Otherwise the
    source values are stored as is, which is only correct if the source file contains the full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        processed_dir: str,
        warehouse_dir: str,
        source_name: str = "admissions",
        existing_dir: str | None = None,
        relink: bool = True,
    ):
        self.relink = relink
        self.warehouse = DataFolder(spark, warehouse_dir)
        for spec in LOAD_ORDER:
            self.warehouse.create_table(
                spec, DataFolder(spark, existing_dir or warehouse_dir)
            )
        processed = DataFolder(spark, processed_dir)
        self.lines = processed[source_name]
        self.source_path = processed.locate(source_name)
        if not set(GENERATED_KEYS) <= set(self.lines.columns):
            self.lines = add_missing_keys(self.lines, self._key_series())

    def upsert(self, spec: TableSpec, screened: DataFrame | None = None) -> DataFrame:
        """Atomically upsert into one table and return its rows with a ``load_action`` column.

        Unless validated rows are passed as ``screened``, the source is validated against the current warehouse.
        """
        table = self.warehouse.table(spec.name)
        if screened is None:
            screened = validate_rows(self.lines, spec, self.warehouse)
        updates_df = get_latest_valid_rows(screened, spec)
        loaded_at = utc_now()
        if self.relink and spec is HOSPITAL_STAYS:
            table.widen(StructType([*spec.schema, *DERIVED_COLUMNS]))
            merged_df = merge(
                table.read(),
                updates_df.drop(*DERIVED_COLUMNS.names),
                spec.key,
                loaded_at,
            )
            merged_df = _recompute_links(merged_df, loaded_at)
        else:
            derived_fields = [
                field for field in DERIVED_COLUMNS if field.name in updates_df.columns
            ]
            table.widen(StructType([*spec.schema, *derived_fields]))
            merged_df = merge(table.read(), updates_df, spec.key, loaded_at)
        rejected_df = rejected_lines(screened, spec)
        return commit_load(
            self.warehouse,
            spec.name,
            merged_df,
            rejected_df,
            self.lines.count,
            self.source_path,
        )[0]

    def finished(self, spec: TableSpec) -> LoadCounts | None:
        """Return the load counts if the table's latest commit loaded this source, otherwise None."""
        metadata = self.warehouse.table(spec.name).current().note
        return (
            LoadCounts(**metadata["counts"])
            if "counts" in metadata and metadata["source"] == self.source_path
            else None
        )

    def load(self, spec: TableSpec) -> LoadCounts:
        """Load one table and return the counts. The table is unchanged if the source is missing required columns."""
        try:
            self.upsert(spec)
        except MissingColumnsError as error:
            return rejected_source_counts(self.warehouse, spec.name, self.lines, error)
        return self.finished(spec)

    def run(self) -> DataFrame:
        """Load all three tables, parent tables first, then write the load report and return the counts."""
        return report_loads(
            self.warehouse, self.source_path, [self.load(spec) for spec in LOAD_ORDER]
        )

    def _key_series(self) -> int:
        """Return the source's surrogate key series, persisted so resumed or repeated loads generate the same keys."""
        last_report = self.warehouse.read_report(_KEY_REPORT)
        if last_report and last_report["source"] == self.source_path:
            return last_report["series"]
        series = next_key_series(self.warehouse)
        self.warehouse.write_report(
            _KEY_REPORT, {"source": self.source_path, "series": series}
        )
        return series


def run_load(spark: SparkSession, processed_dir: str, warehouse_dir: str) -> DataFrame:
    """Create any missing tables, load the latest cleaned admissions into the warehouse, and return the counts."""
    run_migration(spark, warehouse_dir)
    return AdmissionsLoader(spark, processed_dir, warehouse_dir).run()


def _recompute_links(merged_df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Recompute links for all merged stays, so a late-arriving stay also updates the existing stay that follows it."""
    derived = F.struct(*DERIVED_COLUMNS.names)
    linked_df = link_stays(materialize(merged_df.withColumn("_before", derived)))
    now = F.lit(loaded_at.isoformat()).cast(TIMESTAMP_NTZ)
    updated_at = F.when(
        derived.eqNullSafe(F.col("_before")), F.col("updated_at")
    ).otherwise(now)
    return linked_df.withColumn("updated_at", updated_at).select(*merged_df.columns)


def add_missing_keys(df: DataFrame, series: int) -> DataFrame:
    """Generate ``stay_id`` and ``diagnosis_id`` if the columns are missing, and default ``is_primary`` to false."""
    for key in GENERATED_KEYS:
        if key not in df.columns:
            df = with_surrogate_key(df, key, series)
    return (
        df if "is_primary" in df.columns else df.withColumn("is_primary", F.lit(False))
    )


def next_key_series(tables: Mapping[str, DataFrame]) -> int:
    """Return a surrogate key series that does not collide with any existing stay or diagnosis key."""
    diagnosis_keys_df = tables["diagnoses"].select(F.explode(F.array(*GENERATED_KEYS)))
    return unused_key_series(
        tables["hospital_stays"].select("stay_id").union(diagnosis_keys_df)
    )


def validate_rows(
    df: DataFrame, spec: TableSpec, parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Map rows to the target schema and validate them, adding the source row as ``line`` and a rejection ``reason``."""
    require_columns(df, ["row_id", *spec.required], "the admissions source")
    if spec is DIAGNOSES and "is_primary" not in df.columns:
        df = df.withColumn("is_primary", F.lit(False))
    source_columns = [
        spec.key,
        *LOADED_COLUMNS[spec.name],
        *(DERIVED_COLUMNS.names if spec is HOSPITAL_STAYS else ()),
    ]
    target_schema = StructType([*spec.schema, *DERIVED_COLUMNS])
    cast_columns = [
        _cast_to_target(
            field.name,
            field.dataType,
            target_schema[COLUMN_RENAMES.get(field.name, field.name)],
        )
        for field in df.schema
        if field.name in source_columns
    ]
    return validate_constraints(
        df.select("row_id", F.struct("*").alias("line"), *cast_columns),
        spec,
        parent_tables,
    )


def _cast_to_target(
    name: str, source_type: DataType, target_field: StructField
) -> Column:
    value = F.col(name)
    if target_field.dataType == DATE and source_type == STRING:
        value = strict_timestamp(value)
    elif target_field.dataType == INT and isinstance(source_type, FractionalType):
        value = F.round(value)
    elif target_field.dataType == BOOLEAN:
        value = F.coalesce(value, F.lit(False))
    return value.try_cast(target_field.dataType).alias(target_field.name)


def rejected_lines(screened: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rejected rows with their source values, target table name and rejection reason."""
    return screened.dropna(subset="reason").selectExpr(
        "line.*", f"'{spec.name}' AS table_name", "reason"
    )


def get_latest_valid_rows(screened: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the target columns of the latest valid row for each key."""
    valid_df = screened.filter("reason IS NULL").drop("line", "reason")
    return latest_per_key(valid_df, [spec.key], ["row_id"]).drop("row_id")


def dry_run_validation(
    df: DataFrame, tables: Mapping[str, DataFrame], up_to: TableSpec = DIAGNOSES
) -> list[DataFrame]:
    """Validate the rows for each table in load order, as if the preceding tables had already been loaded."""
    results, parent_keys = [], {}
    for spec in LOAD_ORDER[: LOAD_ORDER.index(up_to) + 1]:
        results.append(validate_rows(df, spec, parent_keys))
        valid_df = results[-1].filter("reason IS NULL")
        parent_keys[spec.name] = (
            tables[spec.name]
            .select(spec.key)
            .union(valid_df.select(spec.key))
            .distinct()
        )
    return results
