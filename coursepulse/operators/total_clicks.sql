-- Clicks before day 15 per enrolment.
SELECT i.code_module, i.code_presentation, i.id_student, s.sum_click
FROM student_info i
LEFT JOIN (SELECT code_module, code_presentation, id_student, CAST(SUM(sum_click) AS BIGINT) AS sum_click
           FROM student_vle WHERE date < 15 GROUP BY code_module, code_presentation, id_student) s
  ON i.code_module = s.code_module AND i.code_presentation = s.code_presentation
 AND i.id_student = s.id_student
