-- Activity types among typed clicks up to day 15, numbered in code-point order.
SELECT activity_type, CAST(ROW_NUMBER() OVER (ORDER BY activity_type) AS INTEGER) AS position,
       n_records
FROM (SELECT l.activity_type, COUNT(*) AS n_records
      FROM student_vle v
      JOIN vle l ON v.code_module = l.code_module AND v.code_presentation = l.code_presentation
                AND v.id_site = l.id_site
      WHERE v.date <= 15 AND l.activity_type IS NOT NULL
      GROUP BY l.activity_type) t
