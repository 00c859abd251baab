"""Patient stay timelines: previous stay, gap, readmission flags, readmission chains and prior history.

Stays are ordered by admission date, then stay id. A stay's gap is the number of days from the previous stay's
discharge to its own admission: negative if they overlap, null for a first stay or after a stay that is still open.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.parsing import strict_timestamp
from staylens.operators.ordered import OrderedGroups
from staylens.operators.skew import size_aware_lookup_join
from staylens.operators.upsert import latest_per_key
from staylens.runtime import materialize

WINDOW_DAYS = 30
HISTORY_DAYS = 365
STAY_ORDER = ("admission_date", "stay_id")
TIMELINE_COLUMNS = ("stay_id", "patient_id", "admission_date", "discharge_date")
LINK_COLUMNS = (*TIMELINE_COLUMNS, "previous_stay_id", "gap_days")


def returned_in_window(gap_days: Column) -> Column:
    """Return the strict 30-day readmission flag as a boolean: true for a gap of 0 to 30 days."""
    return F.coalesce(gap_days.between(0, WINDOW_DAYS), F.lit(False))


def returned_or_overlapped(gap_days: Column) -> Column:
    """Return the reporting 30-day readmission flag as 1 or 0. Overlapping stays (negative gaps) also count."""
    return F.when(gap_days <= WINDOW_DAYS, 1).otherwise(0)


def _linked_timeline(stays: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(stays, ["patient_id"], STAY_ORDER).with_previous(
        previous_stay_id="stay_id",
        previous_admission_date="admission_date",
        previous_discharge_date="discharge_date",
    )


def _gap_days() -> Column:
    return F.datediff("admission_date", "previous_discharge_date")


def link_stays(stays: DataFrame, patients: DataFrame | None = None) -> DataFrame:
    """Add each stay's length, previous stay, gap and the three readmission flags.

    If ``patients`` is given, it is inner-joined to the stays, reusing the same shuffle.
    """
    timeline = _linked_timeline(stays)
    if patients is not None:
        timeline = timeline.join(patients.drop("created_at", "updated_at"))
    gap_days = _gap_days()
    return timeline.rows.withColumns(
        {
            "length_of_stay": F.datediff("discharge_date", "admission_date"),
            "is_readmission": F.isnotnull("previous_admission_date"),
            "days_since_last_discharge": gap_days,
            "readmitted_30_days": returned_in_window(gap_days),
            "is_30day_readmission": returned_or_overlapped(gap_days),
        }
    )


def link_reported_stays(admissions: DataFrame, *extra_columns: str) -> DataFrame:
    """Link stays from raw admissions, using the latest valid record per stay and retaining ``extra_columns``."""
    dates = [
        strict_timestamp(name).cast("date").alias(name)
        for name in ("admission_date", "discharge_date")
    ]
    parsed = admissions.select(
        "row_id", "stay_id", "patient_id", *dates, *extra_columns
    )
    valid = parsed.dropna(subset=["stay_id", "patient_id", "admission_date"])
    return link_stays(materialize(latest_per_key(valid, ["stay_id"], ["row_id"])))


def stay_links(stays: DataFrame) -> DataFrame:
    """Build the narrow link table: each stay's dates, previous stay and ``gap_days``."""
    return (
        _linked_timeline(stays.select(*TIMELINE_COLUMNS))
        .rows.withColumn("gap_days", _gap_days())
        .select(*LINK_COLUMNS)
    )


def select_affected_stays(
    stays: DataFrame, changes: DataFrame, order_by: Sequence[str] = STAY_ORDER
) -> DataFrame:
    """Select the stays needed to recompute timelines for the patients and admission dates in ``changes``.

    Returns each affected patient's stays on or after the earliest changed date, plus the last stay before it, which is
    flagged ``is_anchor``. The rest of a long history is scanned but never shuffled.
    """
    earliest_changes = changes.groupBy("patient_id").agg(
        F.min("admission_date").alias("_since")
    )
    patient_stays = size_aware_lookup_join(
        stays, earliest_changes, ["patient_id"], "stay_id", "inner"
    )
    flagged = patient_stays.selectExpr(
        *stays.columns, "admission_date < _since AS is_anchor"
    )
    return flagged.filter("NOT is_anchor").union(
        latest_per_key(flagged.filter("is_anchor"), ["patient_id"], order_by)
    )


def relink(links: DataFrame, incoming_stays: DataFrame) -> DataFrame:
    """Return the link table rows that are inserted or changed by upserting ``incoming_stays``.

    Only affected timelines are relinked, starting from their earliest change. In addition to the new values, each row
    has ``is_new``, ``old_previous_stay_id`` and ``old_gap_days``.
    """
    old_columns = [f"{name} AS old_{name}" for name in LINK_COLUMNS[1:]]
    stay_unchanged = " AND ".join(
        f"{name} <=> old_{name}" for name in TIMELINE_COLUMNS[1:]
    )
    link_unchanged = " AND ".join(f"{name} <=> old_{name}" for name in LINK_COLUMNS[1:])

    joined = incoming_stays.select(*TIMELINE_COLUMNS).join(
        links.selectExpr("stay_id", *old_columns), "stay_id", "left"
    )
    changed = materialize(
        joined.filter(f"NOT ({stay_unchanged})").withColumn("is_anchor", F.lit(False))
    )
    change_points = changed.selectExpr(
        "stack(2, patient_id, admission_date, old_patient_id, old_admission_date) AS (patient_id, admission_date)"
    )
    unchanged = select_affected_stays(links, change_points).join(
        changed, "stay_id", "left_anti"
    )
    affected = materialize(
        changed.unionByName(
            unchanged.selectExpr(*TIMELINE_COLUMNS, *old_columns, "is_anchor")
        )
    )
    return (
        _linked_timeline(affected)
        .rows.withColumn("gap_days", _gap_days())
        .filter(f"NOT is_anchor AND NOT ({link_unchanged})")
        .selectExpr(
            *LINK_COLUMNS,
            "old_patient_id IS NULL AS is_new",
            "old_previous_stay_id",
            "old_gap_days",
        )
    )


def readmission_chains(stays: DataFrame) -> DataFrame:
    """Aggregate each index stay (one that is not a 30-day readmission) and its consecutive readmissions into one row.

    A stay belongs to the latest chain start at or before it, so a running maximum handles chains of any length.
    """
    sort_key = F.struct(*STAY_ORDER)
    chain_start = F.when(returned_or_overlapped(_gap_days()) == 0, sort_key)
    chained = _linked_timeline(stays).with_running_max(chain=chain_start).rows
    return (
        chained.groupBy("patient_id", "chain")
        .agg(
            F.max(sort_key)["stay_id"].alias("last_stay_id"),
            F.max("discharge_date").alias("last_discharge_date"),
            F.count("*").alias("stays"),
            F.sum(F.datediff("discharge_date", "admission_date")).alias("bed_days"),
            F.sum("billing_amount").alias("billing_total"),
        )
        .selectExpr(
            "chain.stay_id AS index_stay_id",
            "patient_id",
            "last_stay_id",
            "chain.admission_date AS first_admission_date",
            "last_discharge_date",
            "stays",
            "bed_days",
            "billing_total",
        )
    )


def prior_history(stays: DataFrame, comorbidities: DataFrame) -> DataFrame:
    """Compute the patient's prior hospital utilization and known conditions as of each stay's admission date.

    To avoid a self-join with all earlier stays, each fact becomes a delta event on the day it takes effect, reversed
    on the day it expires. Each stay then takes the running totals on its admission date.
    """
    metric_columns = (
        "earlier_stays",
        "stays_last_year",
        "bed_days_last_year",
        "known_conditions",
    )

    def build_event(
        day: Column, is_admission: bool = False, **deltas: Column | int
    ) -> Column:
        delta_columns = (
            F.lit(deltas.get(name, 0)).alias(name) for name in metric_columns
        )
        return F.struct(
            day.alias("day"), F.lit(is_admission).alias("is_admission"), *delta_columns
        )

    admission_day = F.unix_date("admission_date")
    discharge_day = F.unix_date("discharge_date")
    length_of_stay = discharge_day - admission_day
    bed_days = F.when(length_of_stay <= HISTORY_DAYS, length_of_stay).otherwise(0)
    stay_events = F.array(
        build_event(admission_day, is_admission=True),
        build_event(admission_day + 1, earlier_stays=1, stays_last_year=1),
        build_event(
            F.greatest(admission_day + 1, discharge_day), bed_days_last_year=bed_days
        ),
        build_event(
            admission_day + (HISTORY_DAYS + 1),
            stays_last_year=-1,
            bed_days_last_year=-bed_days,
        ),
    )
    first_diagnoses = (
        comorbidities.dropna(subset="diagnosed_date")
        .groupBy("patient_id", "condition_name")
        .agg(F.min("diagnosed_date").alias("diagnosed_date"))
    )
    condition_events = F.array(
        build_event(F.unix_date("diagnosed_date") + 1, known_conditions=1)
    )
    events = stays.select(
        "patient_id", F.col("stay_id").alias("origin"), F.inline(stay_events)
    ).union(
        materialize(first_diagnoses).select(
            "patient_id", "condition_name", F.inline(condition_events)
        )
    )
    timeline = OrderedGroups.of(
        events, ["patient_id"], ["day", "is_admission", "origin"]
    )
    return (
        timeline.with_running_sum(**{name: F.col(name) for name in metric_columns})
        .rows.filter("is_admission")
        .selectExpr(
            "origin AS stay_id",
            "patient_id",
            "date_from_unix_date(day) AS admission_date",
            *metric_columns,
        )
    )
