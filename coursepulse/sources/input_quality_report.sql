-- Counts of known data defects in the course tables.
SELECT 'student_vle' AS table_name, 'repeated_row' AS check_name,
       CAST(COALESCE((SELECT SUM(c - 1) FROM (SELECT COUNT(*) AS c FROM student_vle
                                             GROUP BY code_module, code_presentation, id_student, id_site, date, sum_click, logged_at) x), 0) AS BIGINT) AS n_rows
UNION ALL
SELECT 'student_vle', 'unknown_site', CAST(COUNT(*) AS BIGINT) FROM student_vle v
WHERE NOT EXISTS (SELECT 1 FROM vle l WHERE l.code_module = v.code_module
                  AND l.code_presentation = v.code_presentation AND l.id_site = v.id_site)
UNION ALL
SELECT 'student_vle', 'unknown_enrolment', CAST(COUNT(*) AS BIGINT) FROM student_vle v
WHERE NOT EXISTS (SELECT 1 FROM student_info i WHERE i.code_module = v.code_module
                  AND i.code_presentation = v.code_presentation AND i.id_student = v.id_student)
UNION ALL
SELECT 'student_vle', 'late_arrival', CAST(COUNT(*) AS BIGINT) FROM student_vle v
JOIN courses c ON c.code_module = v.code_module AND c.code_presentation = v.code_presentation
WHERE epoch_us(v.logged_at) >= (CAST(c.start_date - DATE '1970-01-01' AS BIGINT) + v.date + 1) * 86400000000
UNION ALL
SELECT 'student_assessment', 'repeated_row',
       CAST(COALESCE((SELECT SUM(c - 1) FROM (SELECT COUNT(*) AS c FROM student_assessment
                                 GROUP BY id_assessment, id_student, date_submitted, is_banked, score) x), 0) AS BIGINT)
UNION ALL
SELECT 'student_assessment', 'unknown_assessment', CAST(COUNT(*) AS BIGINT) FROM student_assessment s
WHERE NOT EXISTS (SELECT 1 FROM assessments a WHERE a.id_assessment = s.id_assessment)
UNION ALL
SELECT 'student_assessment', 'null_score', CAST(COUNT(*) AS BIGINT) FROM student_assessment WHERE score IS NULL
UNION ALL
SELECT 'student_assessment', 'score_out_of_range', CAST(COUNT(*) AS BIGINT) FROM student_assessment
WHERE score < 0 OR score > 100
UNION ALL
SELECT 'student_info', 'unknown_course', CAST(COUNT(*) AS BIGINT) FROM student_info i
WHERE NOT EXISTS (SELECT 1 FROM courses c WHERE c.code_module = i.code_module
                  AND c.code_presentation = i.code_presentation)
UNION ALL
SELECT 'student_info', 'null_final_result', CAST(COUNT(*) AS BIGINT) FROM student_info WHERE final_result IS NULL
UNION ALL
SELECT 'student_info', 'no_registration', CAST(COUNT(*) AS BIGINT) FROM student_info i
WHERE NOT EXISTS (SELECT 1 FROM student_registration r WHERE r.code_module = i.code_module
                  AND r.code_presentation = i.code_presentation AND r.id_student = i.id_student)
UNION ALL
SELECT 'student_registration', 'unknown_enrolment', CAST(COUNT(*) AS BIGINT) FROM student_registration r
WHERE NOT EXISTS (SELECT 1 FROM student_info i WHERE r.code_module = i.code_module
                  AND r.code_presentation = i.code_presentation AND r.id_student = i.id_student)
UNION ALL
SELECT 'student_registration', 'null_registration_day', CAST(COUNT(*) AS BIGINT) FROM student_registration
WHERE date_registration IS NULL
UNION ALL
SELECT 'student_registration', 'leave_before_registration', CAST(COUNT(*) AS BIGINT) FROM student_registration
WHERE date_unregistration < date_registration
UNION ALL
SELECT 'vle', 'null_activity_type', CAST(COUNT(*) AS BIGINT) FROM vle WHERE activity_type IS NULL
UNION ALL
SELECT 'assessments', 'null_deadline', CAST(COUNT(*) AS BIGINT) FROM assessments WHERE date IS NULL
