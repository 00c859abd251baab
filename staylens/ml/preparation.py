"""Feature preprocessing: imputation, standardization and one-hot encoding."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from staylens.functions.columns import (
    READMISSION_FLAGS,
    columns_of_type,
    is_id_or_date,
    numeric_columns,
)
from staylens.operators.encoding import Encoder
from staylens.operators.skew import lookup_join
from staylens.operators.statistics import Profile
from staylens.runtime import create_local_df, store_columns
from staylens.sources.formats import write_files

# Columns that leak the target or are existing estimates of it, and columns that only identify a person or a file.
LEAKAGE_COLUMNS = (
    *READMISSION_FLAGS,
    "readmitted",
    "days_since_last_discharge",
    "screening_risk",
)
IDENTIFIER_COLUMNS = ("patient_name", "source_file")
# Columns with these suffixes duplicate another column in a different representation.
REDUNDANT_SUFFIXES = ("_encoded", "_indicator", "description")
# Use dense vectors up to this size. They are faster to build and avoid a sparse index lookup at every tree node.
MAX_DENSE_FEATURES = 256


def select_features(df: DataFrame, target_column: str) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical columns that may be used to predict ``target_column``."""
    excluded = {target_column, *LEAKAGE_COLUMNS, *IDENTIFIER_COLUMNS}

    def is_usable(name: str) -> bool:
        return not (
            name in excluded or is_id_or_date(name) or name.endswith(REDUNDANT_SUFFIXES)
        )

    categorical = columns_of_type(df, StringType, BooleanType)
    return list(filter(is_usable, numeric_columns(df))), list(
        filter(is_usable, categorical)
    )


def profile_numeric_columns(df: DataFrame, numeric: Sequence[str]) -> Profile:
    """Compute imputation and scaling statistics for the numeric columns, skipping columns with no values."""
    return _without_empty_columns(Profile.fit(df, numeric))


def with_scaled_numerics(df: DataFrame, profile: Profile) -> DataFrame:
    """Add ``numbers``, an array of the profiled numeric columns, median-imputed and standardized."""
    scaled = [
        f"(if(abs(double(`{name}`)) < double('inf'), `{name}`, {stats.median!r}D) - {stats.mean!r}D)"
        f" / {stats.deviation or 1.0!r}D"
        for name, stats in profile.numbers.items()
    ]
    return df.selectExpr(
        "*", f"CAST(array({', '.join(scaled)}) AS array<double>) AS numbers"
    )


def one_hot_index_by_category(
    numeric_count: int, category_sizes: Sequence[int]
) -> Column:
    """Return the one-hot feature index for each categorical column of a prepared row, or null for unseen values."""
    offsets = list(accumulate(category_sizes, initial=numeric_count))
    index_exprs = [
        f"{offsets[i]} + nullif(codes[{i}], {size})"
        for i, size in enumerate(category_sizes)
    ]
    return F.expr(f"CAST(array({', '.join(index_exprs)}) AS array<int>)")


def active_one_hot_indices(numeric_count: int, category_sizes: Sequence[int]) -> Column:
    """Return the indices of a prepared row's active one-hot features, in ascending order."""
    return F.array_compact(one_hot_index_by_category(numeric_count, category_sizes))


def feature_vector(
    numeric_count: int,
    one_hot_indices: Column,
    size: int,
    numbers: Column | str = "numbers",
) -> Column:
    """Build a prepared row's sparse ``features`` vector: its ``numbers``, and a 1 at each of ``one_hot_indices``."""
    return sparse_features(
        *_sparse_entries(numeric_count, one_hot_indices, numbers), size
    )


def materialize_feature_vectors(
    df: DataFrame,
    keep_columns: Sequence[str],
    numeric_count: int,
    category_sizes: Sequence[int],
) -> DataFrame:
    """Materialize ``keep_columns`` and the sparse ``features`` of prepared rows, without a JSON round trip."""
    entries = _sparse_entries(
        numeric_count, active_one_hot_indices(numeric_count, category_sizes), "numbers"
    )
    struct_df = df.select(
        *keep_columns, _vector_struct(*entries, numeric_count + sum(category_sizes))
    )
    return store_columns(
        struct_df,
        StructType([df.schema[name] for name in keep_columns]).add(
            "features", VectorUDT()
        ),
    )


def dense_features(numbers: Column | str, codes: Sequence[Sequence[int]]) -> Column:
    """Build a dense MLlib ``features`` vector: ``numbers``, then each categorical column one-hot over its ``codes``."""
    one_hot_arrays = []
    for i, column_codes in enumerate(codes):
        # Slice the one-hot array out of a zero-padded template containing a single 1.
        template = f"from_json('{[0] * (len(column_codes) - 1) + [1] + [0] * len(column_codes)}', 'array<double>')"
        position = f"int(array_position(from_json('{list(column_codes)}', 'array<int>'), codes[{i}]))"
        one_hot_arrays.append(
            F.expr(
                f"slice({template}, {len(column_codes) + 1} - {position}, {len(column_codes)})"
            )
        )
    return array_to_vector(F.concat(numbers, *one_hot_arrays)).alias("features")


def sparse_features(indices: Column, values: Column, size: int) -> Column:
    """Build a sparse MLlib ``features`` vector from ``values`` and ascending ``indices``.

    Parsing the vector's serialized form from JSON keeps this in the JVM. VectorAssembler would list every feature in
    the column metadata, which makes query planning take minutes with a few hundred thousand features.
    """
    schema = StructType().add("features", VectorUDT())
    return F.from_json(
        F.to_json(F.struct(_vector_struct(indices, values, size))), schema
    )["features"].alias("features")


def _sparse_entries(
    numeric_count: int, one_hot_indices: Column, numbers: Column | str
) -> tuple[Column, Column]:
    indices = F.concat(F.lit(list(range(numeric_count))), one_hot_indices)
    return indices, F.concat(
        numbers, F.array_repeat(F.lit(1.0), F.size(one_hot_indices))
    )


def _vector_struct(indices: Column, values: Column, size: int) -> Column:
    type_field = F.lit(0).cast("byte").alias("type")
    size_field = F.lit(max(size, 1)).alias("size")
    return F.struct(
        type_field, size_field, indices.alias("indices"), values.alias("values")
    ).alias("features")


def _without_empty_columns(profile: Profile) -> Profile:
    numeric_stats = {
        name: stats
        for name, stats in profile.numbers.items()
        if stats.median is not None
    }
    return Profile(
        profile.row_count,
        numeric_stats,
        {name: stats for name, stats in profile.texts.items() if stats.distinct},
    )


@dataclass(frozen=True)
class Preparation:
    """Preprocessing state, fitted before any model. Features with no values at fit time are dropped.

    Prepared rows have two array columns. ``numbers`` holds the standardized numeric features. ``codes`` is a compact
    one-hot encoding: for each categorical feature, the index of its value in the sorted vocabulary, or the vocabulary
    size for an unseen value, which sets no indicator. The vocabulary is stored as a table regardless of cardinality.

    Features are indexed from 0: numeric features first, then the one-hot indicators of each categorical feature.
    """

    encoder: Encoder

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = ()
    ) -> "Preparation":
        encoder = Encoder.fit(df, numeric, categorical)
        return cls(replace(encoder, profile=_without_empty_columns(encoder.profile)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preparation":
        return cls(Encoder.load(spark, folder))

    def save(self, folder: str) -> None:
        """Write the encoder and the feature name table to a new folder."""
        write_files(self.feature_names(), f"{folder}/feature_names.parquet")
        self.encoder.save(folder)

    @property
    def profile(self) -> Profile:
        return self.encoder.profile

    @property
    def number_count(self) -> int:
        return len(self.profile.numbers)

    @property
    def category_sizes(self) -> tuple[int, ...]:
        return tuple(stats.distinct for stats in self.profile.texts.values())

    @property
    def feature_count(self) -> int:
        return self.number_count + sum(self.category_sizes)

    def feature_names(self) -> DataFrame:
        """Return each ``feature`` index and its ``feature_name``. One-hot features are named ``<column>_<value>``."""
        codes = self.encoder.codes
        offsets = accumulate(self.category_sizes, initial=self.number_count)
        offsets_df = create_local_df(
            codes.sparkSession,
            zip(self.profile.texts, offsets),
            "column_name string, start long",
        )
        numeric_df = create_local_df(
            codes.sparkSession,
            enumerate(self.profile.numbers),
            "feature long, feature_name string",
        )
        one_hot_df = codes.join(F.broadcast(offsets_df), "column_name")
        return numeric_df.coalesce(1).union(
            one_hot_df.selectExpr("start + code", "concat(column_name, '_', value)")
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``numbers`` and ``codes``. Also supports streaming DataFrames."""
        encoded = with_scaled_numerics(df, self.profile).withColumn(
            "_salt", F.xxhash64(*_quoted(df.columns))
        )
        for i, name in enumerate(self.profile.texts):
            lookup = self.encoder.codes.filter(F.col("column_name") == name)
            lookup = lookup.selectExpr("value AS _value", f"code AS _code_{i}")
            imputed = self._filled(name)
            lookup_bytes = self.encoder.code_bytes.get(name, 0)
            encoded = lookup_join(
                encoded.withColumn("_value", imputed),
                lookup,
                ["_value"],
                "_salt",
                lookup_bytes=lookup_bytes,
            )
        codes = ", ".join(
            f"coalesce(_code_{i}, {size})" for i, size in enumerate(self.category_sizes)
        )
        return encoded.selectExpr(
            *_quoted(df.columns),
            "numbers",
            f"CAST(array({codes}) AS array<int>) AS codes",
        )

    def list_features(self, prepared: DataFrame) -> DataFrame:
        """Unpivot to one ``feature_name`` and ``feature_value`` row per numeric or active one-hot feature."""
        pairs = [
            (F.lit(name), F.col("numbers")[i])
            for i, name in enumerate(self.profile.numbers)
        ]
        pairs += [
            (
                F.concat(F.lit(f"{name}_"), self._filled(name)),
                F.when(F.col("codes")[i] < stats.distinct, 1.0),
            )
            for i, (name, stats) in enumerate(self.profile.texts.items())
        ]
        pairs = pairs or [(F.lit(""), F.lit(None).cast("double"))]
        stacked = F.stack(F.lit(len(pairs)), *(expr for pair in pairs for expr in pair))
        return prepared.select(
            "*", stacked.alias("feature_name", "feature_value")
        ).dropna(subset="feature_value")

    def _filled(self, name: str) -> Column:
        return F.coalesce(
            F.col(name).cast("string"), F.lit(self.profile.texts[name].mode)
        )


def _quoted(names: Iterable[str]) -> list[str]:
    return [f"`{name}`" for name in names]
