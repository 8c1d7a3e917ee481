WITH weeks AS (
    SELECT i.code_module, i.code_presentation, i.id_student, i.final_result, r.date_unregistration,
           CAST(w.week AS INTEGER) AS week, CAST(7 * w.week AS INTEGER) AS d
    FROM student_info i
    JOIN courses c USING (code_module, code_presentation)
    JOIN student_registration r USING (code_module, code_presentation, id_student)
    CROSS JOIN range(0, 60) w(week)
    WHERE 7 * w.week < c.module_presentation_length AND r.date_registration < 7 * w.week
      AND (r.date_unregistration IS NULL OR r.date_unregistration >= 7 * w.week)
), clicks AS (
    SELECT w.code_module, w.code_presentation, w.id_student, w.week, sum(v.sum_click) AS total,
           sum(v.sum_click) FILTER (WHERE v.date >= w.d - 7) AS recent, max(v.date) AS last
    FROM weeks w JOIN student_vle v USING (code_module, code_presentation, id_student)
    WHERE v.date < w.d
    GROUP BY ALL
), deadlines AS (
    SELECT a.code_module, a.code_presentation, a.id_assessment,
           CASE WHEN a.date IS NOT NULL THEN a.date WHEN a.assessment_type = 'Exam' THEN c.module_presentation_length END AS deadline
    FROM assessments a JOIN courses c USING (code_module, code_presentation)
), missed AS (
    SELECT w.code_module, w.code_presentation, w.id_student, w.week, count(*) AS n
    FROM weeks w JOIN deadlines x USING (code_module, code_presentation)
    WHERE x.deadline < w.d AND NOT EXISTS (
        SELECT 1 FROM student_assessment s
        WHERE s.id_assessment = x.id_assessment AND s.id_student = w.id_student AND s.date_submitted < w.d)
    GROUP BY ALL
)
SELECT w.code_module, w.code_presentation, w.id_student, w.week, CAST(coalesce(c.total, 0) AS BIGINT) AS clicks_total,
       CAST(coalesce(c.recent, 0) AS BIGINT) AS clicks_week, w.d - c.last AS days_since_click,
       CAST(c.last IS NULL AS INTEGER) AS nan_vle_activity_indicator, coalesce(m.n, 0) AS missed_deadlines,
       CASE WHEN w.final_result = 'Withdrawn' AND w.date_unregistration IS NULL THEN NULL
            WHEN w.date_unregistration < w.d + 7 THEN 1 ELSE 0 END AS leaves
FROM weeks w
LEFT JOIN clicks c USING (code_module, code_presentation, id_student, week)
LEFT JOIN missed m USING (code_module, code_presentation, id_student, week)
