-- Enrolments not failed, in a known course, registered before day 15.
WITH cohort AS (
  SELECT i.code_module, i.code_presentation, i.id_student, i.final_result,
         r.date_registration, r.date_unregistration
  FROM student_info i
  JOIN student_registration r ON i.code_module = r.code_module
   AND i.code_presentation = r.code_presentation AND i.id_student = r.id_student
  WHERE i.final_result IS DISTINCT FROM 'Fail'
    AND r.date_registration < 15
    AND EXISTS (SELECT 1 FROM courses c WHERE c.code_module = i.code_module
                                          AND c.code_presentation = i.code_presentation))
SELECT code_module, code_presentation, id_student, final_result, date_registration FROM cohort
