"""Schemas and constraints for the raw sources and stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(10, 2)
RATE = DecimalType(5, 4)
SCORE = DecimalType(5, 2)
_AUDIT_COLUMNS = {"created_at": TIMESTAMP_NTZ, "updated_at": TIMESTAMP_NTZ}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns. Files enforce no constraints, so :class:`TableSpec` declares them for jobs."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. The first column is the table's key.

    ``required`` columns must not be null, ``parents`` maps each foreign key to the table it references, and
    ``later_columns`` were added after the table's initial schema. ``header_aliases`` maps alternative source
    headers, in snake case, to the declared column names.
    """

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    later_columns: tuple[str, ...] = ()
    header_aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def first_layout(self) -> StructType:
        return StructType(
            [column for column in self.schema if column.name not in self.later_columns]
        )


RAW_ADMISSIONS = TableSpec(
    "raw_admissions",
    build_schema(
        row_id=LONG,
        source_file=STRING,
        received_at=TIMESTAMP_NTZ,
        stay_id=STRING,
        patient_id=STRING,
        patient_name=STRING,
        age=INT,
        gender=STRING,
        race=STRING,
        marital_status=STRING,
        preferred_language=STRING,
        socioeconomic_status=STRING,
        insurance=STRING,
        zipcode=STRING,
        hospital=STRING,
        medical_condition=STRING,
        admission_date=STRING,
        discharge_date=STRING,
        admission_type=STRING,
        admission_source=STRING,
        discharge_disposition=STRING,
        billing_amount=DOUBLE,
        diagnosis_id=STRING,
        icd_code=STRING,
        icd_version=INT,
        description=STRING,
        diagnosis_type=STRING,
        is_primary=BOOLEAN,
    ),
    required=(
        "patient_id",
        "stay_id",
        "diagnosis_id",
        "icd_code",
        "gender",
        "age",
        "admission_date",
    ),
    max_lengths={
        "patient_id": 20,
        "stay_id": 20,
        "diagnosis_id": 20,
        "icd_code": 20,
        "gender": 10,
    },
    header_aliases={
        "date_of_admission": "admission_date",
        "language": "preferred_language",
        "name": "patient_name",
    },
)

RAW_READMISSIONS = TableSpec(
    "raw_readmissions",
    build_schema(
        row_id=LONG,
        patient_id=STRING,
        age=INT,
        time_in_hospital=INT,
        n_lab_procedures=INT,
        n_procedures=INT,
        n_medications=INT,
        n_outpatient=INT,
        n_inpatient=INT,
        n_emergency=INT,
        medical_specialty=STRING,
        diag_1=STRING,
        diag_2=STRING,
        glucose_test=STRING,
        a1c_test=STRING,
        diabetes_med=STRING,
        med_change=STRING,
        screening_risk=DOUBLE,
        readmitted=INT,
    ),
)

DRUG_PERFORMANCE = TableSpec(
    "drug_performance",
    build_schema(
        drug_id=STRING,
        drug_name=STRING,
        condition_name=STRING,
        indication=STRING,
        drug_type=STRING,
        reviews=STRING,
        effective=STRING,
        ease_of_use=STRING,
        satisfaction=STRING,
        information=STRING,
    ),
    required=("drug_id", "drug_name"),
    max_lengths={"drug_id": 20, "drug_name": 100},
    header_aliases={
        "drug": "drug_name",
        "condition": "condition_name",
        "type": "drug_type",
    },
)
# Drug rating columns that store numeric values as strings.
DRUG_NUMBERS = ("reviews", "effective", "ease_of_use", "satisfaction")

FACILITY_RESPONSES = TableSpec(
    "facility_responses",
    build_schema(
        response_id=LONG, fetched_at=TIMESTAMP_NTZ, status_code=INT, payload=STRING
    ),
)

PATIENTS = TableSpec(
    "patients",
    build_schema(
        patient_id=STRING,
        patient_name=STRING,
        age=INT,
        gender=STRING,
        blood_type=STRING,
        race=STRING,
        marital_status=STRING,
        preferred_language=STRING,
        socioeconomic_status=STRING,
        insurance_type=STRING,
        zip_code=STRING,
        **_AUDIT_COLUMNS,
    ),
    required=("patient_id", "age", "gender"),
    later_columns=("patient_name", "blood_type"),
)

HOSPITAL_STAYS = TableSpec(
    "hospital_stays",
    build_schema(
        stay_id=STRING,
        patient_id=STRING,
        admission_date=DATE,
        discharge_date=DATE,
        n_outpatient=INT,
        n_inpatient=INT,
        n_emergency=INT,
        admission_type=STRING,
        discharge_disposition=STRING,
        admission_source=STRING,
        room_number=STRING,
        billing_amount=MONEY,
        **_AUDIT_COLUMNS,
    ),
    required=("stay_id", "patient_id", "admission_date"),
    parents={"patient_id": "patients"},
    later_columns=(
        "n_outpatient",
        "n_inpatient",
        "n_emergency",
        "room_number",
        "billing_amount",
    ),
)

DIAGNOSES = TableSpec(
    "diagnoses",
    build_schema(
        diagnosis_id=STRING,
        stay_id=STRING,
        icd_code=STRING,
        icd_version=INT,
        description=STRING,
        diagnosis_type=STRING,
        is_primary=BOOLEAN,
        **_AUDIT_COLUMNS,
    ),
    required=("diagnosis_id", "stay_id", "icd_code"),
    parents={"stay_id": "hospital_stays"},
)

STAY_PROCEDURES = TableSpec(
    "stay_procedures",
    build_schema(
        procedure_id=STRING,
        stay_id=STRING,
        procedure_code=STRING,
        procedure_date=DATE,
        description=STRING,
        **_AUDIT_COLUMNS,
    ),
    required=("procedure_id", "stay_id", "procedure_code"),
    parents={"stay_id": "hospital_stays"},
)

MEDICATIONS = TableSpec(
    "medications",
    build_schema(
        medication_id=STRING,
        stay_id=STRING,
        medication_name=STRING,
        ndc_code=STRING,
        dosage=STRING,
        frequency=STRING,
        start_date=DATE,
        end_date=DATE,
        **_AUDIT_COLUMNS,
    ),
    required=("medication_id", "stay_id", "medication_name"),
    parents={"stay_id": "hospital_stays"},
)

LAB_RESULTS = TableSpec(
    "lab_results",
    build_schema(
        result_id=STRING,
        stay_id=STRING,
        test_name=STRING,
        test_date=TIMESTAMP_NTZ,
        result_value=STRING,
        unit=STRING,
        reference_range=STRING,
        abnormal_flag=STRING,
        **_AUDIT_COLUMNS,
    ),
    required=("result_id", "stay_id", "test_name"),
    parents={"stay_id": "hospital_stays"},
)

COMORBIDITIES = TableSpec(
    "comorbidities",
    build_schema(
        comorbidity_id=STRING,
        patient_id=STRING,
        condition_name=STRING,
        icd_code=STRING,
        diagnosed_date=DATE,
        **_AUDIT_COLUMNS,
    ),
    required=("comorbidity_id", "patient_id", "condition_name"),
    parents={"patient_id": "patients"},
)

LAB_TEST_RESULTS = TableSpec(
    "lab_test_results",
    build_schema(
        test_id=STRING,
        patient_id=STRING,
        stay_id=STRING,
        test_name=STRING,
        test_result=STRING,
        test_date=DATE,
        normal_range=STRING,
        **_AUDIT_COLUMNS,
    ),
    required=("test_id", "patient_id", "stay_id", "test_name", "test_result"),
    parents={"patient_id": "patients", "stay_id": "hospital_stays"},
)

MEDICATION_DRUG_PERFORMANCE = TableSpec(
    "medication_drug_performance",
    build_schema(
        link_id=STRING, medication_id=STRING, drug_id=STRING, created_at=TIMESTAMP_NTZ
    ),
    required=("link_id", "medication_id", "drug_id"),
    parents={"medication_id": "medications", "drug_id": "drug_performance"},
)

# Published hospital measures, with one row per facility and measure.
FACILITY_MEASURES = TableSpec(
    "facility_measures",
    build_schema(
        facility_id=STRING,
        facility_name=STRING,
        state=STRING,
        measure_name=STRING,
        excess_readmission_ratio=RATE,
        predicted_readmission_rate=RATE,
        expected_readmission_rate=RATE,
        number_of_readmissions=INT,
        start_date=DATE,
        end_date=DATE,
    ),
    required=("facility_id", "facility_name", "state", "measure_name"),
)

# The most recently fetched measure for each facility.
FACILITIES = TableSpec(
    "facilities",
    StructType([*FACILITY_MEASURES.schema, *build_schema(**_AUDIT_COLUMNS)]),
    required=("facility_id", "facility_name", "state"),
)

DRUG_RATINGS = TableSpec(
    "scored_drug_ratings",
    build_schema(
        drug_id=STRING,
        drug_name=STRING,
        condition_name=STRING,
        indication=STRING,
        drug_type=STRING,
        reviews_count=INT,
        effectiveness_score=SCORE,
        ease_of_use_score=SCORE,
        satisfaction_score=SCORE,
        additional_info=STRING,
        generic_name=STRING,
        **_AUDIT_COLUMNS,
    ),
    required=("drug_id", "drug_name"),
)

# Links medications to ratings by generic name. Storing every medication-rating pair would take far more rows than both tables.
MEDICATION_SUBSTANCES = TableSpec(
    "medication_substances",
    build_schema(medication_id=STRING, stay_id=STRING, generic_name=STRING),
    required=("medication_id",),
)

RAW_SOURCES = {
    spec.name: spec
    for spec in (RAW_ADMISSIONS, RAW_READMISSIONS, DRUG_PERFORMANCE, FACILITY_RESPONSES)
}
STORED_TABLES = {
    spec.name: spec
    for spec in (
        PATIENTS,
        HOSPITAL_STAYS,
        DIAGNOSES,
        STAY_PROCEDURES,
        MEDICATIONS,
        LAB_RESULTS,
        COMORBIDITIES,
        LAB_TEST_RESULTS,
        FACILITY_MEASURES,
        DRUG_PERFORMANCE,
        MEDICATION_DRUG_PERFORMANCE,
        FACILITIES,
        DRUG_RATINGS,
        MEDICATION_SUBSTANCES,
    )
}
