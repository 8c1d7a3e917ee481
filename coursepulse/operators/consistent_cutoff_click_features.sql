-- Click features with one cutoff (days before 15) over typed clicks only.
WITH counted AS (
  SELECT v.code_module, v.code_presentation, v.id_student, v.id_site, l.activity_type, v.sum_click
  FROM student_vle v
  JOIN vle l ON v.code_module = l.code_module AND v.code_presentation = l.code_presentation
            AND v.id_site = l.id_site
  WHERE v.date < 15 AND l.activity_type IS NOT NULL),
types AS (SELECT DISTINCT activity_type FROM counted),
per AS (SELECT code_module, code_presentation, id_student, activity_type, SUM(sum_click) AS c
        FROM counted GROUP BY code_module, code_presentation, id_student, activity_type),
tot AS (SELECT code_module, code_presentation, id_student, COUNT(DISTINCT id_site) AS unique_sites,
               CAST(SUM(sum_click) AS BIGINT) AS sum_click
        FROM counted GROUP BY code_module, code_presentation, id_student)
SELECT i.code_module, i.code_presentation, i.id_student, t.activity_type, o.unique_sites, o.sum_click,
       CAST(CASE WHEN o.id_student IS NULL THEN NULL ELSE COALESCE(p.c, 0) END AS BIGINT) AS type_sum_clicks,
       CAST(CASE WHEN o.id_student IS NULL THEN NULL ELSE COALESCE(p.c, 0) END AS DOUBLE)
         / NULLIF(o.sum_click, 0) AS type_perc_clicks
FROM student_info i
CROSS JOIN types t
LEFT JOIN tot o ON i.code_module = o.code_module AND i.code_presentation = o.code_presentation
               AND i.id_student = o.id_student
LEFT JOIN per p ON i.code_module = p.code_module AND i.code_presentation = p.code_presentation
               AND i.id_student = p.id_student AND t.activity_type = p.activity_type
