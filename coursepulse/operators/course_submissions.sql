-- Submissions of known assessments with their course, type and effective deadline.
WITH deadlines AS (
  SELECT a.id_assessment, a.code_module, a.code_presentation, a.assessment_type,
         CAST(CASE WHEN a.date IS NOT NULL THEN a.date
                   WHEN a.assessment_type = 'Exam' THEN c.module_presentation_length END AS INTEGER) AS deadline
  FROM assessments a
  JOIN courses c ON a.code_module = c.code_module AND a.code_presentation = c.code_presentation)
SELECT s.id_assessment, s.id_student, s.date_submitted, s.is_banked, s.score,
       d.code_module, d.code_presentation, d.assessment_type, d.deadline
FROM student_assessment s JOIN deadlines d ON s.id_assessment = d.id_assessment
