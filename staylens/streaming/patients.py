"""Upserts into the patients table as admissions files arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from staylens.jobs.load import LOADED_COLUMNS, COLUMN_RENAMES, validate_rows
from staylens.sources.folder import DataFolder, utc_now
from staylens.sources.schemas import (
    LONG,
    PATIENTS,
    RAW_ADMISSIONS,
    TIMESTAMP_NTZ,
    build_schema,
)
from staylens.streaming.batch_table import BatchTable
from staylens.streaming.feed import StreamJob

TRACKED_PATIENTS = replace(
    PATIENTS,
    schema=StructType(
        [*PATIENTS.schema, *build_schema(last_row_id=LONG, accepted_rows=LONG)]
    ),
)
_LATEST_RECORD_COLUMNS = [
    *(COLUMN_RENAMES.get(name, name) for name in LOADED_COLUMNS["patients"]),
    "last_row_id",
]


def _merge_patient_records(rows: DataFrame) -> DataFrame:
    """Merge the records into one row per patient.

    The merge is associative and commutative. Any streamed record takes precedence over a row from the seed table.
    """
    latest_record = F.max_by(
        F.struct(*_LATEST_RECORD_COLUMNS, "updated_at"), F.struct("last_row_id")
    )
    preserved_cols = [
        F.max(name).alias(name)
        for name in ("patient_name", "blood_type")
        if name in rows.columns
    ]
    return (
        rows.groupBy("patient_id")
        .agg(
            latest_record.alias("latest"),
            F.expr("min(created_at) AS created_at"),
            F.expr("coalesce(sum(accepted_rows), 0) AS accepted_rows"),
            *preserved_cols,
        )
        .select("*", "latest.*")
    )


class PatientUpserts(StreamJob):
    """Upserts each patient from the valid row with the highest ``row_id``, regardless of arrival order.

    The table is seeded with the patients in ``existing_dir``, if given.
    """

    source = RAW_ADMISSIONS

    def __init__(
        self, spark: SparkSession, state_dir: str, existing_dir: str | None = None
    ):
        super().__init__(spark, state_dir)
        seed_folder = DataFolder(spark, existing_dir) if existing_dir else None
        self.patients = BatchTable(
            self.state, TRACKED_PATIENTS, _merge_patient_records, seed_folder
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        now = F.lit(utc_now().isoformat()).cast(TIMESTAMP_NTZ)
        valid_df = (
            validate_rows(batch_df, PATIENTS, {})
            .filter("reason IS NULL")
            .withColumnRenamed("row_id", "last_row_id")
        )
        updates_df = valid_df.withColumns(
            {"accepted_rows": F.lit(1), "created_at": now, "updated_at": now}
        )
        self.patients.add(batch_id, _merge_patient_records(updates_df))

    def result(self) -> DataFrame:
        return self.patients.read()

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)
