-- Seats against first-choice and any-rank demand per subject.
WITH e AS (
  SELECT DISTINCT s.student_id, u.x FROM students s, LATERAL (SELECT unnest(s.choices[1:5]) AS x) u WHERE u.x IS NOT NULL
), anyr AS (SELECT x AS subject_id, count(*) AS n FROM e GROUP BY x),
firstc AS (SELECT choices[1] AS subject_id, count(*) AS n FROM students WHERE choices[1] IS NOT NULL GROUP BY 1)
SELECT s.subject_id, s.remaining_seats, CAST(coalesce(f.n, 0) AS BIGINT) AS first_choice, CAST(coalesce(a.n, 0) AS BIGINT) AS any_rank
FROM subjects s LEFT JOIN firstc f ON f.subject_id = s.subject_id LEFT JOIN anyr a ON a.subject_id = s.subject_id
