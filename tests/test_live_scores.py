"""Scores kept current from two streams equal those of the stored model on the whole tables."""

from pyspark.sql import functions as F

from coursepulse.plans import training as tr
from coursepulse.sources.tables import CourseTables
from coursepulse.streaming.live_scores import live_withdrawal_scores, store_withdrawal_model


def test_live_scores_follow_arrivals_and_restarts(spark, data_dir, tmp_path):
    tables = CourseTables.read(spark, str(data_dir / "sf0.001"))
    store_withdrawal_model(spark, tables, str(tmp_path / "model"))
    model = tr.WithdrawalModel.load(spark, str(tmp_path / "model"))

    def scores(clicks, submissions):
        now = CourseTables(**{**vars(tables), "student_vle": clicks, "student_assessment": submissions, "_small": {}})
        data = tr.feature_dataset(now, 15, model.types).where("code_presentation = '2021B'")
        return {tuple(r)[:3]: tuple(r)[3:] for r in model.score(data).collect()}

    def live():
        found = live_withdrawal_scores(spark, str(tmp_path / "clicks"), str(tmp_path / "submissions"), tables, str(tmp_path / "model"),
                                       str(tmp_path / "state"), max_files_per_trigger=2, buckets=4)
        return {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}

    def same(got, want):
        return got.keys() == want.keys() and all(abs(got[k][0] - want[k][0]) < 1e-9 and got[k][1] == want[k][1] for k in want)

    clicks, submissions = tables.student_vle, tables.student_assessment
    late = F.pmod(F.xxhash64("id_student", "date"), F.lit(2)) == 0
    late_work = F.pmod(F.xxhash64("id_student", "id_assessment"), F.lit(2)) == 0
    clicks.limit(0).write.parquet(str(tmp_path / "clicks"))
    submissions.limit(0).write.parquet(str(tmp_path / "submissions"))
    nothing = live()
    assert len(nothing) > 5 and same(nothing, scores(clicks.limit(0), submissions.limit(0)))
    clicks.where(~late).repartition(3).write.mode("append").parquet(str(tmp_path / "clicks"))
    submissions.where(~late_work).write.mode("append").parquet(str(tmp_path / "submissions"))
    assert same(live(), scores(clicks.where(~late), submissions.where(~late_work)))
    clicks.where(late).write.mode("append").parquet(str(tmp_path / "clicks"))
    submissions.where(late_work).write.mode("append").parquet(str(tmp_path / "submissions"))
    whole = live()
    assert same(whole, scores(clicks, submissions)) and whole != nothing
    assert live() == whole
