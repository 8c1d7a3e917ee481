"""Declared schemas of the seven course tables.

Sources are always read by column name and cast to these types, so files may
carry extra columns or a different column order.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "courses": _schema(
        ("code_module", _S), ("code_presentation", _S),
        ("module_presentation_length", _I), ("start_date", T.DateType())),
    "vle": _schema(
        ("id_site", _L), ("code_module", _S), ("code_presentation", _S),
        ("activity_type", _S), ("week_from", _I), ("week_to", _I)),
    "assessments": _schema(
        ("code_module", _S), ("code_presentation", _S), ("id_assessment", _L),
        ("assessment_type", _S), ("date", _I), ("weight", _D)),
    "student_info": _schema(
        ("code_module", _S), ("code_presentation", _S), ("id_student", _L),
        ("gender", _S), ("region", _S), ("highest_education", _S), ("imd_band", _S),
        ("age_band", _S), ("num_of_prev_attempts", _I), ("studied_credits", _I),
        ("disability", _S), ("final_result", _S)),
    "student_registration": _schema(
        ("code_module", _S), ("code_presentation", _S), ("id_student", _L),
        ("date_registration", _I), ("date_unregistration", _I)),
    "student_vle": _schema(
        ("code_module", _S), ("code_presentation", _S), ("id_student", _L),
        ("id_site", _L), ("date", _I), ("sum_click", _I), ("logged_at", T.TimestampType())),
    "student_assessment": _schema(
        ("id_assessment", _L), ("id_student", _L), ("date_submitted", _I),
        ("is_banked", _I), ("score", _D)),
}

TABLE_NAMES = list(SCHEMAS)

# Columns that identify a row; a row with any of them NULL is unusable.
KEY_COLUMNS: dict[str, list[str]] = {
    "courses": ["code_module", "code_presentation"],
    "vle": ["id_site"],
    "assessments": ["id_assessment"],
    "student_info": ["code_module", "code_presentation", "id_student"],
    "student_registration": ["code_module", "code_presentation", "id_student"],
    "student_vle": ["code_module", "code_presentation", "id_student", "id_site"],
    "student_assessment": ["id_assessment", "id_student"],
}

# Tables whose key must be unique; a repeated key fails a load.
UNIQUE_KEYS: dict[str, list[str]] = {
    "courses": ["code_module", "code_presentation"],
    "vle": ["id_site"],
    "assessments": ["id_assessment"],
    "student_info": ["code_module", "code_presentation", "id_student"],
    "student_registration": ["code_module", "code_presentation", "id_student"],
}

# File names used by the original CSV export of the same tables.
CSV_FILE_NAMES: dict[str, str] = {
    "courses": "courses.csv",
    "vle": "vle.csv",
    "assessments": "assessments.csv",
    "student_info": "studentInfo.csv",
    "student_registration": "studentRegistration.csv",
    "student_vle": "studentVle.csv",
    "student_assessment": "studentAssessment.csv",
}
