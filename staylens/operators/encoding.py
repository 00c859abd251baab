"""Categorical encoding: label encoding for low-cardinality columns, one-hot encoding for high-cardinality ones."""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.ordered import OrderedGroups
from staylens.operators.skew import BYTES_PER_ENTRY, lookup_join
from staylens.operators.statistics import Profile, count_values
from staylens.runtime import run_in_parallel, materialize
from staylens.sources import files
from staylens.sources.formats import write_files

# Text columns with fewer distinct values than this are label-encoded; those with more are one-hot encoded.
CATEGORY_LIMIT = 10
# Personal identifiers are imputed like other text columns but are not treated as categorical.
NEVER_ENCODED_COLUMNS = ("patient_name",)
_CODE_SCHEMA = "column_name string, value string, code int"


@dataclass(frozen=True)
class Encoder:
    """Imputation values, scaling parameters and category codes, fitted once and applied unchanged to new data.

    ``codes`` maps each fitted value to its zero-based index in the column's sorted values. It is a DataFrame rather
    than an in-memory lookup because the cardinality of columns such as hospital or postal code grows with the data.
    """

    profile: Profile
    codes: DataFrame
    code_bytes: Mapping[str, int]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str]
    ) -> "Encoder":
        """Fit on ``df``, computing both modes and codes from a single scan of the text columns."""
        counts_df = materialize(count_values(df, text_cols))
        is_encodable = F.col("value").isNotNull() & ~F.col("column_name").isin(
            *NEVER_ENCODED_COLUMNS
        )
        values_df = counts_df.filter(is_encodable).select("column_name", "value")
        sizes_df = values_df.groupBy("column_name").agg(
            F.sum(F.octet_length("value") + BYTES_PER_ENTRY)
        )

        def assign_codes() -> DataFrame:
            ranked_df = (
                OrderedGroups.of(values_df, ["column_name"], ["value"])
                .with_row_number("position")
                .rows
            )
            return materialize(
                ranked_df.selectExpr(
                    "column_name", "value", "int(position - 1) AS code"
                )
            )

        profile, codes_df, code_bytes = run_in_parallel(
            df.sparkSession,
            [
                lambda: Profile.fit(df, numeric_cols, text_cols, counts_df),
                assign_codes,
                sizes_df.collect,
            ],
        )
        return cls(profile, codes_df, dict(code_bytes))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        metadata = files.read_json(spark, posixpath.join(path, "encoder.json"))
        codes_df = spark.read.schema(_CODE_SCHEMA).parquet(
            posixpath.join(path, "codes.parquet")
        )
        return cls(
            Profile.from_dict(metadata["profile"]), codes_df, metadata["code_bytes"]
        )

    def save(self, path: str) -> None:
        """Save the encoder to a new directory."""
        write_files(self.codes, posixpath.join(path, "codes.parquet"))
        metadata = {"profile": self.profile.as_dict(), "code_bytes": self.code_bytes}
        files.write_json(
            self.codes.sparkSession, posixpath.join(path, "encoder.json"), metadata
        )

    @property
    def narrow_columns(self) -> list[str]:
        return [
            name
            for name, stats in self.profile.texts.items()
            if stats.distinct < CATEGORY_LIMIT
        ]

    @property
    def wide_columns(self) -> list[str]:
        stats = self.profile.texts
        return [
            name
            for name in stats
            if stats[name].distinct > CATEGORY_LIMIT
            and name not in NEVER_ENCODED_COLUMNS
        ]

    def with_codes(
        self,
        df: DataFrame,
        columns: Sequence[str],
        id_col: str,
        suffix: str = "_encoded",
    ) -> DataFrame:
        """Add each column's label code as ``<column><suffix>``. Values not seen during fitting map to null."""
        output_cols = [*df.columns, *(f"{name}{suffix}" for name in columns)]
        for name in columns:
            lookup_df = self.codes.filter(F.col("column_name") == name)
            lookup_df = lookup_df.selectExpr(
                f"value AS `{name}`", f"code AS `{name}{suffix}`"
            )
            df = lookup_join(
                df, lookup_df, [name], id_col, "left", self.code_bytes.get(name, 0)
            )
        return df.select(*output_cols)

    def with_indicators(
        self, df: DataFrame, columns: Sequence[str], id_col: str
    ) -> DataFrame:
        """Add ``<column>_indicator``, a sparse one-hot encoding that stores the index of the active indicator.

        Each column's smallest value is dropped as the reference category and maps to null.
        """
        encoded_df = self.with_codes(df, columns, id_col, "_indicator")
        indicator_cols = encoded_df.columns[len(df.columns) :]
        return encoded_df.withColumns(
            {name: F.nullif(name, F.lit(0)) - 1 for name in indicator_cols}
        )

    def list_indicators(
        self, df: DataFrame, columns: Sequence[str], id_col: str
    ) -> DataFrame:
        """Return the one-hot encoding in long format: one row per active indicator, with its index and name."""
        stack_args = (
            ", ".join(f"'{name}', `{name}`" for name in columns) or "'', string(NULL)"
        )
        stacked_df = df.selectExpr(
            id_col, f"stack({len(columns) or 1}, {stack_args}) AS (column_name, value)"
        )
        indicators_df = self.codes.filter(
            F.col("column_name").isin(list(columns)) & (F.col("code") > 0)
        )
        size_bytes = sum(self.code_bytes[name] for name in columns)
        return lookup_join(
            stacked_df,
            indicators_df,
            ["column_name", "value"],
            id_col,
            "inner",
            size_bytes,
        ).selectExpr(
            id_col,
            "column_name",
            "code - 1 AS feature_index",
            "concat(column_name, '_', value) AS feature_name",
        )
