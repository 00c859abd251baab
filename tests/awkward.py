"""Small tables of edge-case values. All names, IDs and malformed strings are synthetic test data.

Foreign keys are skewed: one patient has a third of the stays and raw records, one stay a third of the child rows,
and one drug a third of the links.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "\uffee",
    "😀",
    'say "x", twice',
    "back\\slash",
    "two\r\nlines",
]
INVALID_DATES = [
    "",
    "pending",
    "2023-02-30",
    "2023-1-5",
    " 2023-01-05",
    "2023-01-05\n",
    "٢٠٢٣-01-05",
]
INVALID_DATES += ["2023-01-05 24:00:00"]
INVALID_NUMBERS = [
    "",
    "NaN",
    "1e3",
    "3,5",
    ".5",
    "5.",
    "12 opinions",
    "\t4",
    "4\n",
    "Infinity",
]
NON_FINITE_VALUES = [float("nan"), float("inf"), float("-inf")]
SOURCE_FILES = [
    "admissions_20230101_000000.csv",
    "admissions_20249999_999999.csv",
    "admissions_20250101_000000.csv\n",
    "x",
]
START_DATE = date(2022, 11, 1)


class _RandomValueGenerator(random.Random):
    def maybe(self, values, null_share=0.1):
        return None if self.random() < null_share else self.choice(values)

    def key(self, prefix: str, parent_count: int) -> str:
        """Return a skewed foreign key: 0 a third of the time, and occasionally an orphan beyond ``parent_count``."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(parent_count + 3)}"

    def day(self) -> date:
        return START_DATE + timedelta(
            self.choice([0, 0, 1, 30, 31, 365, 366, 700, self.randrange(400)])
        )

    def date_text(self) -> str | None:
        if self.random() < 0.15:
            return self.maybe(INVALID_DATES)
        return f"{self.day()}{self.choice(['', '', ' 23:00:00', ' 01:00:00'])}"

    def number_text(self, upper_bound: int) -> str | None:
        if self.random() < 0.2:
            return self.maybe(INVALID_NUMBERS)
        return self.choice(["{}", " {} ", "+{}", "0{}.25"]).format(
            self.randrange(upper_bound)
        )


def _generate_admission(rng: _RandomValueGenerator, index: int) -> dict:
    low_cardinality_columns = (
        "gender",
        "race",
        "marital_status",
        "socioeconomic_status",
        "insurance",
        "admission_type",
        "diagnosis_type",
    )
    return {
        "row_id": index * 7 - 50,
        "source_file": rng.choice(SOURCE_FILES),
        "received_at": datetime(2023, 12, 31, 23, 59, 59, 999_999)
        + timedelta(microseconds=rng.randrange(-1, 2)),
        "stay_id": rng.maybe([rng.key("S", 220)]),
        "patient_id": rng.maybe([rng.key("P", 50), ""] + [rng.key("P", 50)] * 8),
        "age": rng.maybe([-1, 0, 18, 19, 47, 48, 120, 124]),
        **{name: rng.maybe(EDGE_CASE_STRINGS[:4]) for name in low_cardinality_columns},
        **{
            name: rng.maybe(EDGE_CASE_STRINGS)
            for name in ("patient_name", "hospital", "medical_condition", "description")
        },
        "admission_source": rng.maybe(EDGE_CASE_STRINGS[:10]),
        "discharge_disposition": rng.maybe(EDGE_CASE_STRINGS[:11]),
        "zipcode": rng.maybe(["00501", "#1", "null", "\\N"]),
        "admission_date": rng.date_text(),
        "discharge_date": rng.date_text(),
        "billing_amount": rng.maybe(
            [*NON_FINITE_VALUES, -0.0, 0.0, *[rng.uniform(-100, 9000)] * 9]
        ),
        "diagnosis_id": rng.maybe([rng.key("D", 300)]),
        "icd_code": rng.maybe(["A1", "a1", "B2", "X" * 21]),
        "icd_version": rng.maybe([9, 10]),
        "is_primary": rng.maybe([True, False]),
    }


def _generate_visit(rng: _RandomValueGenerator, index: int) -> dict:
    integer_columns = (
        "age",
        "time_in_hospital",
        "n_lab_procedures",
        "n_medications",
        "n_inpatient",
        "n_emergency",
    )
    return {
        "row_id": index,
        "patient_id": rng.maybe([rng.key("P", 70)]),
        **{name: rng.maybe(range(6)) for name in integer_columns},
        "n_procedures": 3,
        "medical_specialty": rng.maybe(EDGE_CASE_STRINGS[:9]),
        "diag_1": rng.maybe(EDGE_CASE_STRINGS[:10]),
        **{
            name: rng.maybe(EDGE_CASE_STRINGS[:3])
            for name in ("glucose_test", "a1c_test", "diabetes_med")
        },
        "med_change": "rare" if index == 5 else rng.maybe(["yes", "no"]),
        "screening_risk": rng.maybe(
            [*NON_FINITE_VALUES, 0.0, 0.5, 0.5, 1.0, *[rng.random()] * 9]
        ),
        "readmitted": rng.maybe([0, 0, 0, 1, 1, 2]),
    }


def _generate_rating(rng: _RandomValueGenerator, index: int) -> dict:
    conditions = [
        "Heart PAIN",
        "Type 2, lung",
        ", odd",
        " Rash , itch",
        "cardiac blood sugar",
        "Type 1",
        "",
    ]
    return {
        "drug_id": f"R{index}",
        "drug_name": rng.maybe(
            [
                "Abc XR",
                "abc",
                "Abc Cream",
                "Abc e xrr",
                "Def HCT ER",
                "N" * 101,
                *EDGE_CASE_STRINGS[:7],
            ]
        ),
        "condition_name": rng.maybe(conditions),
        "drug_type": rng.maybe(["Generic", "generic ", "Brand"]),
        "reviews": rng.maybe(INVALID_NUMBERS),
        "effective": rng.number_text(5),
        "ease_of_use": rng.maybe(["10", "10.0", "n/a"]),
        "satisfaction": rng.number_text(100),
        "information": rng.maybe([*EDGE_CASE_STRINGS, "long " * 8000]),
    }


def _generate_response(rng: _RandomValueGenerator, index: int) -> dict:
    def generate_result() -> dict:
        fields = {
            "facility_id": rng.maybe([rng.key("F", 8)]),
            "facility_name": rng.maybe(EDGE_CASE_STRINGS),
            "state": rng.maybe(["QA"]),
            "measure_name": rng.maybe(["heart", "lung"]),
            "excess_readmission_ratio": rng.maybe(
                ["9.99994", "9.99995", "-0.00005", " 1.5 ", *INVALID_NUMBERS[:4]]
            ),
            "expected_readmission_rate": rng.maybe(["0", "0.12345", "0.2", "withheld"]),
            "number_of_readmissions": rng.maybe(
                ["007", "-1", " 1", "2147483648", "12"]
            ),
            "start_date": rng.date_text(),
            "footnote": {"nested": [1]},
        }
        return {
            name: value
            for name, value in fields.items()
            if value is not None or rng.random() < 0.5
        }

    valid_json = json.dumps(
        {"count": 0, "results": [generate_result() for _ in range(rng.randrange(5))]}
    )
    malformed_payloads = [
        valid_json[:-1],
        valid_json + "x",
        valid_json + valid_json,
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        "",
        "null",
        "<html>",
    ]
    malformed_payloads += [
        '{"results": 3}',
        '{"results": [3, {"state": "QA"}]}',
        '{"results": [null, {}]}',
        '{"count": 0}',
    ]
    return {
        "response_id": index,
        "fetched_at": datetime(2024, 1, rng.randrange(1, 4)),
        "status_code": (
            200 if index < len(malformed_payloads) else rng.choice([200, 200, 200, 500])
        ),
        "payload": (
            malformed_payloads[index]
            if index < len(malformed_payloads)
            else rng.maybe([valid_json, f" {valid_json}\n"])
        ),
    }


def _generate_stay(rng: _RandomValueGenerator, index: int) -> dict:
    admission_date = rng.day()
    stay_lengths = (-1, 0, 1, 3, 30, 31, 100, 101, 365, 366)
    return {
        "stay_id": f"S{index}",
        "patient_id": rng.key("P", 40),
        "admission_date": admission_date,
        "discharge_date": rng.maybe(
            [admission_date + timedelta(days) for days in stay_lengths]
        ),
        "n_inpatient": rng.maybe(range(3)),
        "admission_type": rng.maybe(EDGE_CASE_STRINGS[:3]),
        "billing_amount": rng.maybe(
            [Decimal("-5.25"), Decimal("99999999.99")], null_share=0.4
        ),
        "created_at": rng.maybe(
            [datetime(2022, 12, 31), datetime(2023, 1, 1), datetime(2024, 1, 1)]
        ),
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = _RandomValueGenerator(seed)
    responses = [_generate_response(rng, index) for index in range(70)]
    return {
        "raw_admissions": [_generate_admission(rng, index) for index in range(240)],
        "raw_readmissions": [_generate_visit(rng, index) for index in range(200)],
        "drug_performance": [_generate_rating(rng, index) for index in range(90)],
        "facility_responses": responses + responses[::5],
        "hospital_stays": [_generate_stay(rng, index) for index in range(180)],
        "patients": [
            {
                "patient_id": f"P{index}",
                "patient_name": rng.maybe(EDGE_CASE_STRINGS),
                "age": rng.choice([0, 1, 18, 19, 66, 80, 81, 120, 121]),
                "gender": rng.choice(EDGE_CASE_STRINGS[:5]),
                "race": rng.maybe(EDGE_CASE_STRINGS),
                "insurance_type": rng.maybe(["Public Elder Plan", "other"]),
            }
            for index in range(40)
        ],
        "diagnoses": [
            {
                "diagnosis_id": f"D{index}",
                "stay_id": rng.key("S", 180),
                "icd_code": rng.choice(EDGE_CASE_STRINGS),
                "description": rng.maybe(["one", "two"], null_share=0.4),
                "is_primary": rng.maybe([True, True, False]),
            }
            for index in range(250)
        ],
        "stay_procedures": [
            {
                "procedure_id": f"O{index}",
                "stay_id": rng.key("S", 180),
                "procedure_code": "c",
            }
            for index in range(90)
        ],
        "medications": [
            {
                "medication_id": f"M{index}",
                "stay_id": rng.key("S", 180),
                "medication_name": rng.choice(
                    ["ABC", "abc", "Def", "Unknown", "É", "none"]
                ),
            }
            for index in range(250)
        ],
        "medication_drug_performance": [
            {
                "link_id": f"L{index}",
                "medication_id": rng.key("M", 250),
                "drug_id": rng.key("R", 90),
            }
            for index in range(300)
        ],
        "comorbidities": [
            {
                "comorbidity_id": f"C{index}",
                "patient_id": rng.key("P", 40),
                "condition_name": rng.choice(EDGE_CASE_STRINGS[:6]),
                "diagnosed_date": rng.maybe([rng.day()]),
            }
            for index in range(100)
        ],
        "lab_test_results": [
            {
                "test_id": f"T{index}",
                "patient_id": rng.key("P", 40),
                "stay_id": rng.key("S", 180),
                "test_name": rng.choice(["Glucose", "A1C", "glucose", "A1C "]),
                "test_result": rng.choice(["98", "143", *EDGE_CASE_STRINGS]),
            }
            for index in range(250)
        ],
    }
