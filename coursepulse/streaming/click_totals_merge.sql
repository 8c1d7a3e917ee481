-- Per-enrolment click summary over the whole click log, as after merging every arrival day once.
SELECT code_module, code_presentation, id_student, CAST(COUNT(*) AS BIGINT) AS n_records,
       CAST(SUM(sum_click) AS BIGINT) AS total_clicks, MIN(date) AS first_day, MAX(date) AS last_day,
       timezone('UTC', MAX(logged_at)) AS last_logged_at
FROM student_vle
GROUP BY code_module, code_presentation, id_student
