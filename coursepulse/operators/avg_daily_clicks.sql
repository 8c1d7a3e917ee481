-- Clicks before day 15 over elapsed days, capped at the course length.
SELECT i.code_module, i.code_presentation, i.id_student,
       CAST(s.sum_click AS DOUBLE)
         / NULLIF(CASE WHEN 15 < c.module_presentation_length THEN 15
                       ELSE c.module_presentation_length END, 0) AS avg_clicks
FROM student_info i
JOIN courses c ON i.code_module = c.code_module AND i.code_presentation = c.code_presentation
LEFT JOIN (SELECT code_module, code_presentation, id_student, SUM(sum_click) AS sum_click
           FROM student_vle WHERE date < 15 GROUP BY code_module, code_presentation, id_student) s
  ON i.code_module = s.code_module AND i.code_presentation = s.code_presentation
 AND i.id_student = s.id_student
