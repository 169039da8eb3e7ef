-- Per student: blank, unknown, repeated and ignored choices.
WITH e AS (
  SELECT s.student_id, u.x, u.i FROM students s,
  LATERAL (SELECT unnest(s.choices[1:5]) AS x, generate_subscripts(s.choices[1:5], 1) AS i) u
), c AS (
  SELECT student_id,
         CAST(count(*) FILTER (WHERE x IS NULL) AS INTEGER) AS blank_ranks,
         CAST(count(*) FILTER (WHERE x IS NOT NULL AND x NOT IN (SELECT subject_id FROM subjects)) AS INTEGER) AS unknown_subjects,
         CAST(count(x) - count(DISTINCT x) AS INTEGER) AS repeated_subjects
  FROM e GROUP BY student_id
)
SELECT s.student_id, coalesce(c.blank_ranks, 0) AS blank_ranks, coalesce(c.unknown_subjects, 0) AS unknown_subjects,
       coalesce(c.repeated_subjects, 0) AS repeated_subjects,
       CAST(greatest(len(s.choices) - 5, 0) AS INTEGER) AS ignored_choices
FROM students s LEFT JOIN c ON c.student_id = s.student_id
WHERE len(s.choices) > 0
  AND coalesce(c.blank_ranks, 0) + coalesce(c.unknown_subjects, 0) + coalesce(c.repeated_subjects, 0) + greatest(len(s.choices) - 5, 0) > 0
