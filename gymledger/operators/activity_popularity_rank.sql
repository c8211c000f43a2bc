-- Activities ranked by enrolled members (dense rank), with their share of all pairs.
WITH pairs AS (
  SELECT DISTINCT e.member_id, e.activity_id FROM enrollments e
  WHERE EXISTS (SELECT 1 FROM members m WHERE m.member_id = e.member_id)
    AND EXISTS (SELECT 1 FROM activities a WHERE a.activity_id = e.activity_id)),
counts AS (
  SELECT a.activity_id, count(p.member_id) AS enrolled
  FROM (SELECT DISTINCT activity_id FROM activities) a LEFT JOIN pairs p USING (activity_id)
  GROUP BY a.activity_id),
total AS (SELECT count(*) AS n FROM pairs)
SELECT activity_id, CAST(enrolled AS BIGINT) AS enrolled,
       CAST(dense_rank() OVER (ORDER BY enrolled DESC) AS INTEGER) AS rank,
       CAST(CASE WHEN total.n > 0 THEN enrolled / total.n ELSE 0 END AS DOUBLE) AS share
FROM counts, total
