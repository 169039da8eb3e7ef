-- Students holding two or more valid rows.
SELECT student_id, count(*) AS valid_rows FROM subject_allotments WHERE is_valid GROUP BY student_id HAVING count(*) >= 2
