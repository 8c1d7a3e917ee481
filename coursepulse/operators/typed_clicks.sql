-- Click records matched to a catalogue material, with its activity type.
SELECT v.code_module, v.code_presentation, v.id_student, v.id_site, v.date, v.sum_click,
       timezone('UTC', v.logged_at) AS logged_at, l.activity_type
FROM student_vle v
JOIN vle l ON v.code_module = l.code_module AND v.code_presentation = l.code_presentation
          AND v.id_site = l.id_site
