-- Passed and failed submissions by day 15 per enrolment; NULL scores pass.
WITH deadlines AS (
  SELECT a.id_assessment, a.code_module, a.code_presentation,
         CASE WHEN a.date IS NOT NULL THEN a.date
              WHEN a.assessment_type = 'Exam' THEN c.module_presentation_length END AS deadline
  FROM assessments a
  JOIN courses c ON a.code_module = c.code_module AND a.code_presentation = c.code_presentation),
counted AS (
  SELECT d.code_module, d.code_presentation, s.id_student, s.date_submitted, s.is_banked, s.score,
         d.deadline
  FROM student_assessment s JOIN deadlines d ON s.id_assessment = d.id_assessment
  WHERE s.date_submitted <= 15),
per AS (
  SELECT code_module, code_presentation, id_student,
         COUNT(*) AS n,
         AVG(deadline - date_submitted) AS days_until_submission,
         SUM(CASE WHEN score < 40 THEN 0 ELSE 1 END) AS n_passed,
         SUM(CASE WHEN score < 40 THEN 1 ELSE 0 END) AS n_failed,
         AVG(score) AS mean_score,
         SUM(CASE WHEN is_banked = 1 THEN 1 ELSE 0 END) AS banked
  FROM counted GROUP BY code_module, code_presentation, id_student)
SELECT i.code_module, i.code_presentation, i.id_student,
       CAST(p.n_passed AS BIGINT) AS sum_passed_assessments,
       CAST(p.n_failed AS BIGINT) AS sum_failed_assessments,
       CAST(CASE WHEN p.n IS NULL THEN 1 ELSE 0 END AS INTEGER) AS nan_assessments_indicator
FROM student_info i
LEFT JOIN per p ON i.code_module = p.code_module AND i.code_presentation = p.code_presentation
               AND i.id_student = p.id_student
