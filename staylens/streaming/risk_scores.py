"""Scores visits for readmission risk as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staylens.ml.metrics import THRESHOLD
from staylens.ml.models import RiskModel
from staylens.sources.schemas import (
    DOUBLE,
    BOOLEAN,
    LONG,
    RAW_READMISSIONS,
    STRING,
    build_schema,
)
from staylens.streaming.feed import StreamJob

SCORES_SCHEMA = build_schema(
    row_id=LONG, patient_id=STRING, probability=DOUBLE, high_risk=BOOLEAN
)


class RiskScores(StreamJob):
    """Appends each visit's score from a saved model. The query is stateless, and the file sink writes each batch exactly once."""

    source = RAW_READMISSIONS

    def __init__(self, spark: SparkSession, state_dir: str, model_path: str):
        super().__init__(spark, state_dir)
        self.model = RiskModel.load(spark, model_path)
        self.scores_path = self.state.child("risk_scores.parquet")

    def result(self) -> DataFrame:
        return self.spark.read.schema(SCORES_SCHEMA).parquet(self.scores_path)

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        scored_df = self.model.score(stream_df).withColumn(
            "high_risk", F.col("probability") > THRESHOLD
        )
        return (
            scored_df.select(*SCORES_SCHEMA.names)
            .writeStream.format("parquet")
            .option("path", self.scores_path)
        )
