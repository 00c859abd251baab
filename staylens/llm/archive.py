"""A content-addressed store for WARC records."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.warc import payload_digest
from staylens.runtime import create_local_df, releasing_shuffles
from staylens.sources import files

_SCHEMAS = {
    "heads": "head binary, digest string",
    "payloads": "digest string, payload binary",
}
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 9}


class Archive:
    """Stores WARC records in two Parquet tables: ``payloads`` holds payloads deduplicated across crawls by SHA-256,
    and ``heads`` holds each record's exact header bytes and payload digest.

    Null or empty payloads are not stored and are read back as empty. Rows with a null ``head`` are dropped, duplicate
    records are kept, and other columns are ignored. A new archive is empty. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, records_df: DataFrame) -> None:
        """Store (``head``, ``payload``) records. Digests are computed from the bytes, never taken from the header."""
        records_df = records_df.filter("head IS NOT NULL")
        digest = F.when(F.length("payload") > 0, payload_digest())
        self.add_parts(records_df.select("head", digest.alias("digest")), records_df)

    def add_parts(self, heads_df: DataFrame, payloads_df: DataFrame) -> None:
        """Store (``head``, ``digest``) rows and the payloads they reference.

        Payloads are written first so that an interrupted job leaves no header pointing to a missing payload.
        """
        hashed_df = payloads_df.filter(F.length("payload") > 0).select(
            payload_digest().alias("digest"), "payload"
        )
        new_df = hashed_df.dropDuplicates(["digest"]).join(
            self.table("payloads").select("digest"), "digest", "left_anti"
        )
        with releasing_shuffles(self.spark):
            for name, df in (
                ("payloads", new_df),
                ("heads", heads_df.select("head", "digest")),
            ):
                df.write.options(**_COMPRESSION).parquet(
                    posixpath.join(self.path, name), mode="append"
                )

    def records(self) -> DataFrame:
        """Reconstruct all records as (``head``, ``payload``). A missing or corrupt payload raises an error.

        Each payload is verified once, before the join. Adaptive query execution handles skew from common payloads.
        """
        digest_error = F.raise_error(
            F.format_string("payload %s does not match its digest", "digest")
        )
        missing_error = F.raise_error(
            F.format_string("payload %s is not in the archive", "digest")
        )
        verified_payload = F.when(
            payload_digest() == F.col("digest"), F.col("payload")
        ).otherwise(digest_error)
        heads_df = self.table("heads")
        payloads_df = self.table("payloads").withColumn("payload", verified_payload)
        joined_df = heads_df.filter("digest IS NOT NULL").join(
            payloads_df, "digest", "left"
        )
        no_payload_df = heads_df.filter("digest IS NULL").select("head", F.lit(b""))
        return joined_df.select(
            "head", F.coalesce("payload", missing_error).alias("payload")
        ).union(no_payload_df)

    def table(self, name: str) -> DataFrame:
        """Read the ``heads`` or ``payloads`` table, or return an empty DataFrame if it does not exist yet."""
        path = posixpath.join(self.path, name)
        if not files.exists(self.spark, path):
            return create_local_df(self.spark, [], _SCHEMAS[name])
        return self.spark.read.schema(_SCHEMAS[name]).parquet(path)
