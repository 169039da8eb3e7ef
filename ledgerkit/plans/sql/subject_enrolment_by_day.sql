-- Who holds each subject before and after every day of requests, compared as sets.
WITH r AS (
  SELECT DISTINCT student_id, subject_id, requested_at FROM subject_requests WHERE subject_id IS NOT NULL
), held AS (
  SELECT DISTINCT student_id, subject_id FROM subject_allotments WHERE is_valid AND subject_id IS NOT NULL
), ends AS (
  SELECT student_id, CAST(requested_at AS DATE) AS day, max((requested_at, subject_id))[2] AS subject_id
  FROM r GROUP BY ALL
), spans AS (
  SELECT *, lag(subject_id) OVER (PARTITION BY student_id ORDER BY day) AS prev FROM ends
), before AS (
  SELECT student_id, day, prev AS subject_id FROM spans WHERE prev IS NOT NULL
  UNION ALL
  SELECT s.student_id, s.day, h.subject_id FROM spans s JOIN held h ON h.student_id = s.student_id WHERE s.prev IS NULL
), after AS (
  SELECT student_id, day, subject_id FROM spans
), moves AS (
  SELECT *, 1 AS came, 0 AS went FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
  UNION ALL
  SELECT *, 0, 1 FROM (SELECT * FROM before EXCEPT SELECT * FROM after)
), days AS (
  SELECT subject_id, day, sum(came) AS joined, sum(went) AS departed FROM moves GROUP BY ALL
)
SELECT d.subject_id, d.day AS enrolment_day, CAST(d.joined AS BIGINT) AS joined, CAST(d.departed AS BIGINT) AS departed,
       CAST((SELECT count(*) FROM held h WHERE h.subject_id = d.subject_id)
            + sum(d.joined - d.departed) OVER (PARTITION BY d.subject_id ORDER BY d.day) AS BIGINT) AS enrolled
FROM days d
