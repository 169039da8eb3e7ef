-- Students served one at a time by gpa (null last) then id, each taking the first ranked subject with a seat.
WITH RECURSIVE st AS (
  SELECT student_id, choices[1:5] AS ch,
         row_number() OVER (ORDER BY gpa DESC NULLS LAST, student_id) AS pos
  FROM students
), sb AS (
  SELECT list(subject_id ORDER BY subject_id) AS sids,
         list(coalesce(remaining_seats, 0) ORDER BY subject_id) AS cnt
  FROM subjects
), walk(pos, cnt, student_id, got) AS (
  SELECT CAST(0 AS BIGINT), sb.cnt, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR) FROM sb
  UNION ALL
  SELECT st.pos,
         CASE WHEN g.got IS NULL THEN w.cnt
              ELSE list_transform(generate_series(1, len(w.cnt)),
                                  lambda i: CASE WHEN i = list_position(sb.sids, g.got) THEN w.cnt[i] - 1 ELSE w.cnt[i] END) END,
         st.student_id, g.got
  FROM walk w JOIN st ON st.pos = w.pos + 1 CROSS JOIN sb,
  LATERAL (SELECT list_filter(st.ch, lambda x: x IS NOT NULL AND list_position(sb.sids, x) IS NOT NULL
                                     AND w.cnt[list_position(sb.sids, x)] > 0)[1] AS got) g
), allotted AS (SELECT student_id, got AS subject_id FROM walk WHERE got IS NOT NULL)
SELECT student_id, subject_id FROM allotted
