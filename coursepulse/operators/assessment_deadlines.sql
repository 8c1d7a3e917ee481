-- Assessments of known courses with their effective deadline.
SELECT a.id_assessment, a.code_module, a.code_presentation, a.assessment_type,
       CAST(CASE WHEN a.date IS NOT NULL THEN a.date
                 WHEN a.assessment_type = 'Exam' THEN c.module_presentation_length END AS INTEGER) AS deadline
FROM assessments a
JOIN courses c ON a.code_module = c.code_module AND a.code_presentation = c.code_presentation
