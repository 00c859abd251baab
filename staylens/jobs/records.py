"""Load job for sources other than admissions: clinical records, lab results, drug ratings and facilities."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.columns import MissingColumnsError, require_columns
from staylens.jobs.table_load import (
    LoadCounts,
    commit_load,
    rejected_source_counts,
    report_loads,
)
from staylens.operators import drugs, facilities
from staylens.operators.labs import flag_results
from staylens.operators.upsert import merge, validate_constraints, deduplicate_by_key
from staylens.runtime import run_in_parallel, materialize
from staylens.sources.folder import DataFolder, utc_now
from staylens.sources.schemas import (
    COMORBIDITIES,
    DRUG_RATINGS,
    FACILITIES,
    LAB_RESULTS,
    LAB_TEST_RESULTS,
    MEDICATION_SUBSTANCES,
    MEDICATIONS,
    STAY_PROCEDURES,
    STORED_TABLES,
    TableSpec,
)

CLINICAL_SOURCES = tuple(
    spec.name
    for spec in (STAY_PROCEDURES, MEDICATIONS, LAB_TEST_RESULTS, COMORBIDITIES)
)
RECORD_SOURCES = (*CLINICAL_SOURCES, "drug_performance", "facility_responses")


class RecordLoader:
    """Upserts source data into a warehouse using a single load timestamp. Reloading the same data is idempotent.

    Missing tables are created empty, except parent tables, which are seeded from ``parents_dir`` if it is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse_dir: str,
        loaded_at: datetime | None = None,
        parents_dir: str | None = None,
    ):
        self.warehouse = DataFolder(spark, warehouse_dir)
        self.loaded_at = loaded_at or utc_now()
        for parent in ("patients", "hospital_stays"):
            self.warehouse.create_table(
                STORED_TABLES[parent], DataFolder(spark, parents_dir or warehouse_dir)
            )

    def load(
        self, spec: TableSpec, df: DataFrame, order_by: Sequence[str] = ()
    ) -> LoadCounts:
        """Atomically upsert rows that satisfy the table's constraints, keeping the last row per key by ``order_by``.

        Source audit timestamps are not stored. The table is unchanged if the source is missing a required column.
        """
        table = self.warehouse.create_table(spec)
        try:
            require_columns(df, spec.required, f"the delivery for {spec.name}")
        except MissingColumnsError as error:
            return rejected_source_counts(self.warehouse, spec.name, df, error)
        table.widen(spec.schema)
        cols = [
            name
            for name in df.drop("created_at", "updated_at").columns
            if name in spec.schema.names
        ]
        checked_df = validate_constraints(df, spec, self.warehouse, row_id=spec.key)
        updates_df = deduplicate_by_key(
            checked_df.filter("reason IS NULL"), spec.key, [*order_by, *cols]
        ).select(*cols)
        merged_df = merge(table.read(), updates_df, spec.key, self.loaded_at)
        return commit_load(
            self.warehouse,
            spec.name,
            merged_df,
            checked_df.dropna(subset="reason"),
            df.count,
        )[1]

    def load_clinical(self, name: str, df: DataFrame) -> LoadCounts:
        """Load one of :data:`CLINICAL_SOURCES`, keeping the most recently updated row for each key."""
        return self.load(
            STORED_TABLES[name],
            df,
            [column for column in df.columns if column == "updated_at"],
        )

    def load_lab_results(self, lab_tests_df: DataFrame) -> LoadCounts:
        """Flag lab test results as low, normal or high and load them."""
        return self.load(LAB_RESULTS, flag_results(lab_tests_df), ["updated_at"])

    def load_drug_ratings(self, ratings_df: DataFrame) -> LoadCounts:
        """Score, cast and load raw drug ratings."""
        return self.load(DRUG_RATINGS, drugs.cast_ratings(ratings_df))

    def load_facilities(self, responses_df: DataFrame) -> LoadCounts:
        """Load the most recently fetched measures for each facility."""
        measures_df = materialize(
            facilities.parse_measures(facilities.parse_responses(responses_df))
        )
        return self.load(FACILITIES, measures_df, facilities.ARRIVAL_ORDER)

    def link_medications(self, medications_df: DataFrame) -> None:
        """Overwrite the table linking medications to ratings, which :func:`drugs.rating_links` reads as pairs."""
        self.warehouse.create_table(MEDICATION_SUBSTANCES).replace(
            drugs.medication_generic_names(medications_df)
        )

    def load_all(self, sources: dict[str, DataFrame]) -> list[LoadCounts]:
        """Load each of the :data:`RECORD_SOURCES` present in ``sources`` into all of its target tables."""
        steps = [(name, partial(self.load_clinical, name)) for name in CLINICAL_SOURCES]
        steps += [
            ("lab_test_results", self.load_lab_results),
            ("drug_performance", self.load_drug_ratings),
            ("facility_responses", self.load_facilities),
        ]
        tasks = [
            partial(load_fn, sources[name])
            for name, load_fn in steps
            if name in sources
        ]
        counts = run_in_parallel(self.warehouse.spark, tasks)
        if MEDICATIONS.name in sources:
            self.link_medications(self.warehouse[MEDICATIONS.name])
        return counts


def run_record_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    source_names: Iterable[str] = RECORD_SOURCES,
) -> DataFrame:
    """Load the latest snapshot of each source found in ``source_dir``, write the load report, and return the counts."""
    sources = DataFolder(spark, source_dir)
    loader = RecordLoader(spark, warehouse_dir)
    counts = loader.load_all(
        {name: sources[name] for name in source_names if name in sources}
    )
    return report_loads(loader.warehouse, source_dir, counts)
