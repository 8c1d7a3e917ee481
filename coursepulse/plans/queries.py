"""Ready-to-run jobs over a folder of course tables.

Each function takes a SparkSession and the folder that holds the seven tables
as Parquet (`<name>.parquet`) and returns a lazy DataFrame. Parameters default
to the standard setting: cutoff day 15, pass mark 40, seed 42.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.columns import ENROLMENT
from coursepulse.operators import clicks as ck
from coursepulse.operators import cohort as co
from coursepulse.operators import metrics
from coursepulse.operators import preprocess as pp
from coursepulse.operators import splits
from coursepulse.operators import submissions as sb
from coursepulse.operators import weekly
from coursepulse.operators.models import MODEL_NAMES
from coursepulse.plans import alarms
from coursepulse.plans import training as tr
from coursepulse.plans.features import feature_columns
from coursepulse.plans.features import feature_dataset as build_features
from coursepulse.session import table_path
from coursepulse.sources import loading, quality
from coursepulse.sources.tables import CourseTables
from coursepulse.streaming import merge

CUTOFF = 15


def _tables(spark: SparkSession, path: str) -> CourseTables:
    return CourseTables.read(spark, path)


def _folder_key(path: str) -> str:
    """Keeps what is stored for one input folder apart from the others."""
    return hashlib.sha256(path.encode()).hexdigest()[:16]


# Click features -------------------------------------------------------------

def unique_sites(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    tb = _tables(spark, path)
    return ck.unique_sites(tb.student_info, tb.student_vle, t)


def total_clicks(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    tb = _tables(spark, path)
    return ck.total_clicks(tb.student_info, tb.student_vle, t)


def avg_daily_clicks(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    tb = _tables(spark, path)
    return ck.avg_daily_clicks(tb.student_info, tb.student_vle, tb.dimension("courses"), t)


def typed_clicks(spark: SparkSession, path: str) -> DataFrame:
    tb = _tables(spark, path)
    return ck.typed_clicks(tb.student_vle, tb.dimension("vle"))


def activity_types_seen(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    tb = _tables(spark, path)
    return ck.activity_types_seen(tb.student_vle, tb.dimension("vle"), t)


def _activity(fn, spark, path, t):
    tb = _tables(spark, path)
    vle = tb.dimension("vle")
    types = ck.activity_type_list(tb.student_vle, vle, t)
    return fn(tb.student_info, tb.student_vle, vle, t, types)


def activity_counts(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return _activity(ck.activity_counts, spark, path, t)


def activity_clicks(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return _activity(ck.activity_clicks, spark, path, t)


def activity_click_share(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return _activity(ck.activity_click_share, spark, path, t)


def consistent_cutoff_click_features(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    tb = _tables(spark, path)
    return ck.consistent_cutoff_click_features(tb.student_info, tb.student_vle, tb.dimension("vle"), t)


# Submission features --------------------------------------------------------

def assessment_deadlines(spark: SparkSession, path: str) -> DataFrame:
    tb = _tables(spark, path)
    return sb.assessment_deadlines(tb.assessments, tb.dimension("courses"))


def course_submissions(spark: SparkSession, path: str) -> DataFrame:
    tb = _tables(spark, path)
    deadlines = sb.assessment_deadlines(tb.dimension("assessments"), tb.dimension("courses"))
    return sb.course_submissions(tb.student_assessment, deadlines)


def _submission(fn, spark, path, t):
    tb = _tables(spark, path)
    return fn(tb.student_info, tb.student_assessment, tb.dimension("assessments"),
              tb.dimension("courses"), t)


def submission_lead_days(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return _submission(sb.submission_lead_days, spark, path, t)


def submission_count(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return _submission(sb.submission_count, spark, path, t)


def pass_fail_counts(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return _submission(sb.pass_fail_counts, spark, path, t)


def score_and_transfers_by_enrolment(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return _submission(sb.score_and_transfers_by_enrolment, spark, path, t)


def score_and_transfers(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    tb = _tables(spark, path)
    return sb.score_and_transfers(tb.student_info, tb.student_assessment, t)


# Cohort and labels ----------------------------------------------------------

def _cohort(tb: CourseTables, t: int) -> DataFrame:
    return co.cohort(tb.student_info, tb.student_registration, tb.dimension("courses"), t)


def cohort(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return _cohort(_tables(spark, path), t).select(*ENROLMENT, "final_result", "date_registration")


def early_leavers(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return co.early_leavers(_cohort(_tables(spark, path), t), t)


def encoded_labels(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return co.encoded_labels(_cohort(_tables(spark, path), t))


def label_distribution(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return co.label_distribution(co.encoded_labels(_cohort(_tables(spark, path), t)))


# The dataset ----------------------------------------------------------------

def feature_dataset(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return build_features(_tables(spark, path), t)


# Model inputs ---------------------------------------------------------------

FIT_EXCLUDED_PRESENTATION = "2021B"


def model_columns(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    tb = _tables(spark, path)
    types = ck.activity_type_list(tb.student_vle, tb.dimension("vle"), t)
    rows = pp.model_columns(feature_columns(types))
    return spark.createDataFrame(rows, "column_name string, kind string, position int")


def _preprocessing(spark, path, t, stage):
    """Fit preprocessing on rows of every presentation but one, and apply it to all rows."""
    data = tr.materialise(build_features(_tables(spark, path), t))
    fit_rows = data.where(~F.col("code_presentation").eqNullSafe(FIT_EXCLUDED_PRESENTATION))
    return pp.DesignMatrix().fit(fit_rows).long(data, stage)


def impute_zero(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return _preprocessing(spark, path, t, "impute_zero")


def standardize(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return _preprocessing(spark, path, t, "standardize")


def impute_mode(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return _preprocessing(spark, path, t, "impute_mode")


def one_hot(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return _preprocessing(spark, path, t, "one_hot")


def scale_one_hot(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return _preprocessing(spark, path, t, "scale_one_hot")


def design_matrix(spark: SparkSession, path: str, t: int = CUTOFF) -> DataFrame:
    return _preprocessing(spark, path, t, "design_matrix")


# Models and evaluation ------------------------------------------------------


def cross_validation(spark: SparkSession, path: str, model: str = "logistic_regression") -> DataFrame:
    return tr.cross_validation(_tables(spark, path), CUTOFF, [model]).drop("model")


# Reports on the classifiers --------------------------------------------------


# Weekly alarms ----------------------------------------------------------------

def weekly_risk_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Activity of each enrolment before every course week, and whether it leaves within seven days."""
    tb = _tables(spark, path)
    courses = tb.dimension("courses")
    return weekly.weekly_risk_dataset(tb.student_info, tb.student_registration, courses, tb.student_vle, tb.student_assessment,
                                      sb.assessment_deadlines(tb.dimension("assessments"), courses))


def next_week_leavers(spark: SparkSession, path: str, presentation: str = FIT_EXCLUDED_PRESENTATION) -> DataFrame:
    """Weekly alarm list of a presentation: how likely each learner still registered is to leave within seven days."""
    return alarms.next_week_leavers(weekly_risk_dataset(spark, path), _tables(spark, path).student_info, presentation)


# Splits ---------------------------------------------------------------------

def _labelled_cohort(spark, path, t=CUTOFF) -> DataFrame:
    return co.encoded_labels(_cohort(_tables(spark, path), t)).where(F.col("label").isNotNull())


def stratified_split(spark: SparkSession, path: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    return splits.stratified_split(_labelled_cohort(spark, path), test_share, seed).select(
        *ENROLMENT, "label", "is_test")


def stratified_folds(spark: SparkSession, path: str, k: int = 4) -> DataFrame:
    return splits.stratified_folds(_labelled_cohort(spark, path), k).select(
        *ENROLMENT, "label", "fold")


# Stored summaries -----------------------------------------------------------

def click_totals_merge(spark: SparkSession, path: str) -> DataFrame:
    """Per-enrolment click summary stored for this input folder, merged day by day of arrival."""
    root = table_path(spark, "click_days", _folder_key(path))
    return merge.merge_arrival_days(spark, _tables(spark, path).student_vle, root)


# Loading and input checks ---------------------------------------------------

def load_course_tables(spark: SparkSession, path: str, fmt: str = "parquet", output: str | None = None) -> DataFrame:
    """Validated typed copies of the tables in `path`, written to `output` or under the shared work folder."""
    output = output or table_path(spark, "typed_tables", _folder_key(path))
    return loading.load_course_tables(spark, path, output, fmt)


def files_to_features(spark: SparkSession, source: str, output: str, t: int = CUTOFF) -> DataFrame:
    """Load the CSV files in `source` into typed tables in `output`, and store and return their feature dataset there."""
    loading.load_course_tables(spark, source, output, "csv")
    stored = f"{output}/feature_dataset.parquet"
    build_features(_tables(spark, output), t).write.mode("overwrite").parquet(stored)
    return spark.read.parquet(stored)


def input_quality_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.input_quality_report(_tables(spark, path))
