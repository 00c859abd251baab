"""Transform job: clean the raw sources, join them by patient, and write the feature table."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import require_columns
from staylens.jobs.extract import find_available_sources
from staylens.operators import cleaning
from staylens.operators.encoding import Encoder
from staylens.operators.features import join_by_patient, with_model_features
from staylens.runtime import run_in_parallel
from staylens.sources import files
from staylens.sources.folder import DataFolder, new_run_timestamp

log = logging.getLogger(__name__)

# Maps each raw source to the name of its cleaned snapshot in the processed folder.
CLEANED_TABLES = {
    "raw_admissions": "admissions",
    "raw_readmissions": "visits",
    "drug_performance": "drug_ratings",
}
MERGED_TABLE = "merged"
FEATURE_TABLE = "features"
METADATA_REPORT = "transform_metadata"


@dataclass(frozen=True)
class _Source:
    rows: DataFrame
    encoder: Encoder | None
    metadata: dict


def run_transform(spark: SparkSession, raw_dir: str, processed_dir: str) -> DataFrame:
    """Transform the latest snapshot of each raw source and return the feature table.

    Writes snapshots of the cleaned sources, the merged table and the feature table to ``processed_dir``, with fitted
    encodings and scaling parameters under ``fitted/``. The metadata report is written last and marks the run complete.
    """
    raw = DataFolder(spark, raw_dir)
    processed = DataFolder(spark, processed_dir)
    names = find_available_sources(raw, CLEANED_TABLES)
    fitted = DataFolder(spark, processed.child("fitted", new_run_timestamp()))
    sources = dict(
        zip(
            names,
            run_in_parallel(
                spark,
                [
                    partial(_clean_source, raw, processed, fitted, name)
                    for name in names
                ],
            ),
        )
    )

    merged_names = _select_mergeable_sources(sources)
    merged_df = sources[merged_names[0]].rows
    if len(merged_names) == 2:
        merged_df = join_by_patient(merged_df, sources[merged_names[1]].rows)
    merged_df = processed.publish(MERGED_TABLE, merged_df)

    encoders = filter(None, (sources[name].encoder for name in merged_names))
    features_df = processed.publish(
        FEATURE_TABLE, add_indicator_columns(with_model_features(merged_df), encoders)
    )

    metadata = {name: source.metadata for name, source in sources.items()}
    metadata[FEATURE_TABLE] = {
        "merged_sources": merged_names,
        "rows_after": features_df.count(),
        "steps": [
            f"added {name}"
            for name in features_df.columns
            if name not in merged_df.columns
        ],
    }
    processed.write_report(METADATA_REPORT, {"fitted": fitted.path, "tables": metadata})
    return features_df


def add_indicator_columns(
    merged_df: DataFrame, encoders: Iterable[Encoder]
) -> DataFrame:
    """Add indicators for high-cardinality columns. Skewed values are salted by both row ids, as either may be null."""
    id_columns = [name for name in merged_df.columns if name.startswith("row_id")]
    df = merged_df.withColumn("_salt", F.xxhash64(F.lit(0), *id_columns))
    for encoder in encoders:
        columns_to_encode = [
            name
            for name in encoder.wide_columns
            if f"{name}_indicator" not in df.columns
        ]
        df = encoder.with_indicators(df, columns_to_encode, "_salt")
    return df.drop("_salt")


def _clean_source(
    raw: DataFolder, processed: DataFolder, fitted: DataFolder, name: str
) -> _Source:
    raw_df, encoder = raw[name], None
    if name == "drug_performance":
        cleaned = cleaning.standardize_ratings(raw_df)
        files.write_json(
            raw.spark, fitted.child(name, "scales.json"), cleaned.profile.as_dict()
        )
    else:
        require_columns(raw_df, ["row_id"], name)
        encoder = Encoder.fit(raw_df, *cleaning.imputable_columns(raw_df))
        encoder.save(fitted.child(name))
        if name == "raw_admissions":
            cleaned = cleaning.clean_admissions(raw_df, encoder.profile)
        else:
            cleaned = cleaning.clean_visits(raw_df, encoder)
    written_df = processed.publish(CLEANED_TABLES[name], cleaned.rows)
    metadata = {
        "rows_before": cleaned.profile.row_count,
        "rows_after": written_df.count(),
        "steps": cleaned.steps,
    }
    return _Source(written_df, encoder, metadata)


def _select_mergeable_sources(sources: dict[str, _Source]) -> list[str]:
    """Return the admissions and visits source names if both have ``patient_id``, otherwise only the first source."""
    pair = ["raw_admissions", "raw_readmissions"]
    if all(
        name in sources and "patient_id" in sources[name].rows.columns for name in pair
    ):
        return pair
    first_source = next(iter(sources))
    log.warning(
        "admissions and visits cannot be paired by patient_id; keeping %s alone",
        first_source,
    )
    return [first_source]
