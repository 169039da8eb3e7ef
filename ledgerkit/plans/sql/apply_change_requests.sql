-- Change requests applied per student in time order, ties by subject, keeping history.
WITH r AS (
  SELECT DISTINCT student_id, subject_id, requested_at FROM subject_requests WHERE subject_id IS NOT NULL
), l AS (
  SELECT *, lag(subject_id) OVER (PARTITION BY student_id ORDER BY requested_at, subject_id) AS prev,
         row_number() OVER (PARTITION BY student_id ORDER BY requested_at, subject_id) AS k
  FROM r
), a AS (
  SELECT student_id, count(*) AS n, count(*) FILTER (WHERE subject_id IS NULL) AS nn,
         min(subject_id) AS mn, max(subject_id) AS mx
  FROM subject_allotments WHERE is_valid GROUP BY student_id
), eff AS (
  SELECT l.student_id, l.subject_id, l.requested_at FROM l LEFT JOIN a ON a.student_id = l.student_id
  WHERE CASE WHEN l.k > 1 THEN l.subject_id <> l.prev
             ELSE NOT coalesce(a.n > 0 AND a.nn = 0 AND a.mn = l.subject_id AND a.mx = l.subject_id, false) END
), last AS (
  SELECT student_id, max((requested_at, subject_id)) AS m FROM eff GROUP BY student_id
)
SELECT t.student_id, t.subject_id,
       CASE WHEN t.is_valid AND t.student_id IN (SELECT student_id FROM eff) THEN false ELSE t.is_valid END AS is_valid
FROM subject_allotments t
UNION ALL
SELECT e.student_id, e.subject_id, (e.requested_at, e.subject_id) = last.m AS is_valid
FROM eff e JOIN last ON last.student_id = e.student_id
