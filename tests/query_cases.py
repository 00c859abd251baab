"""Mapping from each query that can be expressed in plain SQL to its reference SQL."""

from staylens.plans import (
    drug_ratings,
    drug_ratings_sql,
    follow_up,
    follow_up_sql,
    ingestion,
    ingestion_sql,
    loading,
    loading_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    readmissions,
    readmissions_sql,
    screening,
    screening_sql,
    stays,
    stays_sql,
)

SQL_BY_QUERY = {
    ingestion.extract_raw_sources: ingestion_sql.LANDED_COLUMNS,
    ingestion.newest_raw_delivery: ingestion_sql.LATEST_DELIVERY,
    ingestion.parse_facility_measures: ingestion_sql.FACILITY_MEASURES,
    ingestion.current_facility_measures: ingestion_sql.CURRENT_MEASURES,
    ingestion.hospital_benchmark: ingestion_sql.OBSERVED_AND_EXPECTED_RATES,
    preparation.transform_to_features: preparation_sql.MERGED_FEATURES,
    preparation.clean_admissions: preparation_sql.CLEANED_ADMISSIONS,
    preparation.clean_readmissions: preparation_sql.CLEANED_VISITS,
    preparation.standardize_drug_scores: preparation_sql.STANDARDIZED_RATINGS,
    preparation.one_hot_wide_categories: preparation_sql.HIGH_CARDINALITY_ONE_HOT,
    preparation.encode_with_saved_codes: preparation_sql.LATER_ROWS_ENCODED,
    preparation.transform_lineage: preparation_sql.IMPUTATION_SUMMARY,
    loading.load_warehouse: loading_sql.LOAD_COUNTS,
    loading.upsert_patients: loading_sql.PATIENTS_AFTER_LOAD,
    loading.upsert_stays: loading_sql.STAYS_AFTER_LOAD,
    loading.upsert_diagnoses: loading_sql.DIAGNOSES_AFTER_LOAD,
    loading.load_rejects: loading_sql.REJECTED_ROWS,
    loading.relink_after_load: loading_sql.CHANGED_LINKS,
    loading.load_lab_results: loading_sql.FLAGGED_LAB_RESULTS,
    loading.load_drug_ratings: loading_sql.LINKED_RATINGS,
    loading.etl_with_restart: loading_sql.STAYS_LOADED_FROM_SCRATCH,
    quality.check_duplicate_keys: quality_sql.DUPLICATE_KEYS,
    quality.check_orphan_rows: quality_sql.ORPHAN_ROWS,
    quality.check_required_values: quality_sql.REQUIRED_VALUES,
    quality.text_parse_audit: quality_sql.PARSE_AUDIT,
    stays.stay_summary_view: stays_sql.STAY_SUMMARY,
    stays.stay_detail_view: stays_sql.STAY_DETAIL,
    stays.cohort_drill_down: stays_sql.ELDERLY_COHORT,
    stays.link_patient_stays: stays_sql.LINKED_STAYS,
    stays.readmission_chains: stays_sql.READMISSION_CHAINS,
    stays.prior_stay_history: stays_sql.PRIOR_HISTORY,
    drug_ratings.score_drug_performance: drug_ratings_sql.SCORED_RATINGS,
    drug_ratings.top_drug_effectiveness: drug_ratings_sql.MOST_RATED_DRUGS,
    drug_ratings.top_condition_categories: drug_ratings_sql.TOP_CATEGORIES,
    readmissions.readmission_overview: readmissions_sql.OVERVIEW,
    readmissions.rate_by_age_group: readmissions_sql.RATE_BY_AGE_GROUP,
    readmissions.rate_by_stay_length: readmissions_sql.RATE_BY_STAY_LENGTH,
    readmissions.rate_by_demographics: readmissions_sql.RATE_BY_DEMOGRAPHICS,
    readmissions.rate_by_top_diagnoses: readmissions_sql.RATE_BY_TOP_DIAGNOSES,
    readmissions.rate_by_lab_result: readmissions_sql.RATE_BY_LAB_RESULT,
    readmissions.rate_by_drug_effectiveness: readmissions_sql.RATE_BY_DRUG_EFFECTIVENESS,
    readmissions.rate_by_comorbidity: readmissions_sql.RATE_BY_COMORBIDITY,
    readmissions.rate_by_medication: readmissions_sql.RATE_BY_MEDICATION,
    readmissions.stay_correlations: readmissions_sql.STAY_CORRELATIONS,
    readmissions.days_to_readmission: readmissions_sql.GAP_DISTRIBUTION,
    readmissions.monthly_readmission_trend: readmissions_sql.MONTHLY_TREND,
    readmissions.seasonal_readmission_rates: readmissions_sql.SEASONAL_RATES,
    readmissions.frequent_readmitters: readmissions_sql.FREQUENT_READMITTERS,
    readmissions.dashboard_rate_cube: readmissions_sql.RATE_CUBE,
    follow_up.return_rate_by_disposition: follow_up_sql.RETURNS_BY_DISPOSITION,
    follow_up.time_to_return_curve: follow_up_sql.RETURN_CURVE,
    follow_up.return_diagnoses: follow_up_sql.RETURN_DIAGNOSES,
    follow_up.case_mix_adjusted_hospitals: follow_up_sql.ADJUSTED_HOSPITALS,
    profiling.explore_admissions: profiling_sql.ADMISSION_COLUMNS,
    profiling.stay_length_histogram: profiling_sql.STAY_LENGTHS,
    profiling.top_medical_conditions: profiling_sql.TOP_CONDITIONS,
    profiling.hospital_mean_stay: profiling_sql.HOSPITAL_RANKING,
    profiling.diabetes_report: profiling_sql.RATES_BY_TEST_RESULT,
    profiling.medication_change_crosstab: profiling_sql.MEDICATION_BY_CHANGE,
    screening.confusion_metrics: screening_sql.CONFUSION_MATRIX,
    screening.per_class_report: screening_sql.CLASSIFICATION_REPORT,
    screening.risk_calibration: screening_sql.CALIBRATION,
    screening.roc_curve_points: screening_sql.ROC_CURVE,
    screening.roc_auc_by_specialty: screening_sql.AUC_BY_SPECIALTY,
}
