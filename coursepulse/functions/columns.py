"""Column expressions used across jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and needs no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A course presentation and an enrolment (a student on a course presentation).
COURSE = ["code_module", "code_presentation"]
ENROLMENT = ["code_module", "code_presentation", "id_student"]

# Final outcomes and the numeric label each one trains as.
LABEL_CODES = {"Pass": 0.0, "Withdrawn": 1.0, "Distinction": 2.0}
CLASSES = [0, 1, 2]
WITHDRAWN = 1

# Scores below this mark are failed submissions.
PASS_MARK = 40.0


def safe_divide(numerator, denominator) -> Column:
    """numerator / denominator as a double; NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def encode_label(outcome="final_result") -> Column:
    """Outcome text to label: exactly 'Pass' 0, 'Withdrawn' 1, 'Distinction' 2, anything else NULL."""
    c = _col(outcome)
    expr = None
    for text, code in LABEL_CODES.items():
        expr = (F.when(c == text, F.lit(code)) if expr is None
                else expr.when(c == text, F.lit(code)))
    return expr.otherwise(F.lit(None).cast("double"))


def failed_flag(score="score", pass_mark: float = PASS_MARK) -> Column:
    """True for a score below the pass mark; a NULL score is not a failure."""
    return F.coalesce(_col(score) < F.lit(pass_mark), F.lit(False))


def effective_deadline(date="date", assessment_type="assessment_type",
                       course_length="module_presentation_length") -> Column:
    """The stored deadline, or the course length for an exam that has none."""
    return F.when(_col(date).isNotNull(), _col(date)).when(
        _col(assessment_type) == "Exam", _col(course_length)
    ).cast("int")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
