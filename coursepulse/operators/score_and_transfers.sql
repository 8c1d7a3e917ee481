-- The student's mean score and transfer-flag count by day 15 across all courses.
SELECT i.code_module, i.code_presentation, i.id_student, s.current_mean_score,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS transferred_assessments_count
FROM student_info i
LEFT JOIN (SELECT id_student, AVG(score) AS current_mean_score, COUNT(is_banked) AS n
           FROM student_assessment WHERE date_submitted <= 15 GROUP BY id_student) s
  ON i.id_student = s.id_student
