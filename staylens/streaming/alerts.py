"""Raises 30-day readmission alerts and corrects them for late-arriving stays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staylens.operators.episodes import (
    STAY_ORDER,
    TIMELINE_COLUMNS,
    relink,
    returned_in_window,
    select_affected_stays,
)
from staylens.operators.upsert import latest_per_key
from staylens.runtime import materialize
from staylens.sources.schemas import (
    DATE,
    HOSPITAL_STAYS,
    INT,
    LONG,
    STRING,
    TableSpec,
    build_schema,
)
from staylens.streaming.batch_table import BatchTable
from staylens.streaming.feed import StreamJob

_ALERT_COLUMNS = {
    "stay_id": STRING,
    "patient_id": STRING,
    "admission_date": DATE,
    "previous_stay_id": STRING,
    "gap_days": INT,
}
ALERTS = TableSpec(
    "alerts", build_schema(**_ALERT_COLUMNS, event=STRING, batch_id=LONG)
)
STAY_LINKS = TableSpec(
    "stay_links", build_schema(**_ALERT_COLUMNS, discharge_date=DATE, batch_id=LONG)
)
STAY_PLACES = TableSpec(
    "stay_places",
    build_schema(stay_id=STRING, patient_id=STRING, admission_date=DATE, batch_id=LONG),
)


def _get_latest_per_stay(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["stay_id"], ["batch_id"])


class ReadmissionAlerts(StreamJob):
    """Relinks the tail of each affected patient's timeline per batch and records the changes. Late stays are never dropped.

    Stays are stored in a table because per-patient streaming state could not split the skewed placeholder patient.
    The ``event`` column of the alerts table is 'raised', 'corrected' or 'withdrawn'. Resending a stay,
    as happens on discharge, updates its discharge date. Its patient and admission date keep their first reported values.

    Batches look up earlier stays by both patient and stay ID, so ``links`` is sorted by patient and ``places`` by stay ID.
    """

    source = HOSPITAL_STAYS

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.alerts = BatchTable(self.state, ALERTS, _get_latest_per_stay)
        self.links = BatchTable(
            self.state, STAY_LINKS, _get_latest_per_stay, sorted_by="patient_id"
        )
        self.places = BatchTable(self.state, STAY_PLACES, _get_latest_per_stay)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Links are committed last, so a replayed batch is either a no-op or sees the state it originally started from.
        if self.links.has(batch_id):
            return
        # The places table is derived from the links, so backfill it if the state folder does not have it yet.
        if not self.places.has(batch_id - 1):
            self.places.add(batch_id - 1, self.links.read())
        incoming_df = self._as_first_reported(batch_df)
        affected_df = self.links.current(
            select_affected_stays(
                self.links.changes_near(incoming_df),
                incoming_df,
                [*STAY_ORDER, "batch_id"],
            )
        )
        changes_df = materialize(
            relink(materialize(affected_df), incoming_df).withColumn(
                "batch_id", F.lit(batch_id)
            )
        )

        is_readmission, was_readmission = (
            returned_in_window(F.col(gap_col))
            for gap_col in ("gap_days", "old_gap_days")
        )
        event = (
            F.when(is_readmission & was_readmission, "corrected")
            .when(is_readmission, "raised")
            .when(was_readmission, "withdrawn")
        )
        self.alerts.add(
            batch_id, changes_df.withColumn("event", event).dropna(subset="event")
        )
        self.places.add(batch_id, changes_df.filter("is_new"))
        self.links.add(batch_id, changes_df)

    def result(self) -> DataFrame:
        """Return the active alerts."""
        return self.alerts.read().filter("event <> 'withdrawn'").select(*_ALERT_COLUMNS)

    def _as_first_reported(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch by stay, keeping any previously stored patient and admission date.

        All versions of a stay then share a timeline position, so timeline tails can be selected before merging versions.
        """
        latest_df = latest_per_key(
            batch_df.select(*TIMELINE_COLUMNS, "updated_at"),
            ["stay_id"],
            ["updated_at"],
        )
        stored_df = self.places.look_up(batch_df)
        joined_df = latest_df.join(
            stored_df.select("stay_id", F.struct("*").alias("stored")),
            "stay_id",
            "left",
        )
        position_cols = [
            F.coalesce(f"stored.{name}", name).alias(name)
            for name in ("patient_id", "admission_date")
        ]
        return materialize(
            joined_df.select("stay_id", *position_cols, "discharge_date")
        )

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select(
            *TIMELINE_COLUMNS, "updated_at"
        ).writeStream.foreachBatch(self.apply)
