"""Counts daily admissions from incoming files, deduplicated by stay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staylens.functions.parsing import strict_timestamp
from staylens.operators.upsert import latest_per_key
from staylens.runtime import materialize
from staylens.sources.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    RAW_ADMISSIONS,
    STRING,
    TableSpec,
    build_schema,
)
from staylens.streaming.batch_table import BatchTable
from staylens.streaming.feed import StreamJob

_GROUP_COLUMNS = {"admission_day": DATE, "admission_type": STRING}
DAILY_COUNTS = TableSpec(
    "daily_admissions", build_schema(**_GROUP_COLUMNS, stays=LONG, late_stays=LONG)
)
FIRST_REPORTS = TableSpec(
    "first_reports",
    build_schema(stay_id=STRING, row_id=LONG, **_GROUP_COLUMNS, is_late=BOOLEAN),
)


def _get_first_report_per_stay(reports: DataFrame) -> DataFrame:
    return latest_per_key(reports, ["stay_id"], [F.bitwise_not("row_id")])


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP_COLUMNS).agg(
        F.expr("sum(stays) AS stays"), F.expr("sum(late_stays) AS late_stays")
    )


class DailyAdmissions(StreamJob):
    """Counts each stay once using its first report, the valid row with the lowest ``row_id``.

    First reports can arrive months late, so no watermark is used. A report is flagged as late if it was received more than
    ``late_after_days`` after the admission.
    """

    source = RAW_ADMISSIONS

    def __init__(self, spark: SparkSession, state_dir: str, late_after_days: int = 60):
        super().__init__(spark, state_dir)
        self.late_after_days = late_after_days
        self.counts = BatchTable(self.state, DAILY_COUNTS, _sum_counts)
        self.first_reports = BatchTable(
            self.state, FIRST_REPORTS, _get_first_report_per_stay
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Reports are committed last, so a replayed batch is either a no-op or sees the state it originally started from.
        if self.first_reports.has(batch_id):
            return
        admission_day = strict_timestamp("admission_date").cast("date")
        is_late = (
            F.datediff(F.col("received_at").cast("date"), admission_day)
            > self.late_after_days
        )
        reports = batch_df.withColumns(
            {"admission_day": admission_day, "is_late": is_late}
        ).select(*FIRST_REPORTS.schema.names)
        incoming_df = _get_first_report_per_stay(
            reports.dropna(subset=["stay_id", "admission_day"])
        )

        stored_df = self.first_reports.look_up(batch_df)
        joined_df = incoming_df.join(
            stored_df.select("stay_id", F.struct("*").alias("counted")),
            "stay_id",
            "left",
        )
        first_reports_df = materialize(
            joined_df.filter("counted IS NULL OR row_id < counted.row_id")
        )

        retractions_df = first_reports_df.dropna(subset="counted").selectExpr(
            "counted.*", "-1 AS stays"
        )
        deltas_df = (
            first_reports_df.drop("counted")
            .selectExpr("*", "1 AS stays")
            .unionByName(retractions_df)
        )
        self.counts.add(
            batch_id,
            _sum_counts(
                deltas_df.selectExpr("*", "if(is_late, stays, 0) AS late_stays")
            ),
        )
        self.first_reports.add(batch_id, first_reports_df)

    def result(self) -> DataFrame:
        return self.counts.read().filter("stays > 0")

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        projected_df = stream_df.select(
            "row_id", "received_at", "stay_id", "admission_date", "admission_type"
        )
        return projected_df.writeStream.foreachBatch(self.apply)
