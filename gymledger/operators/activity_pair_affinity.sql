-- Activity pairs shared by at least five members, with sizes and lift.
WITH pairs AS (
  SELECT DISTINCT e.member_id, e.activity_id FROM enrollments e
  WHERE EXISTS (SELECT 1 FROM members m WHERE m.member_id = e.member_id)
    AND EXISTS (SELECT 1 FROM activities a WHERE a.activity_id = e.activity_id)),
sizes AS (SELECT activity_id, count(*) AS n FROM pairs GROUP BY activity_id),
total AS (SELECT count(DISTINCT member_id) AS n FROM pairs),
both_ AS (
  SELECT a.activity_id AS activity_a, b.activity_id AS activity_b, count(*) AS "both"
  FROM pairs a JOIN pairs b ON a.member_id = b.member_id AND a.activity_id < b.activity_id
  GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT activity_a, activity_b, CAST(sa.n AS BIGINT) AS n_a, CAST(sb.n AS BIGINT) AS n_b,
       CAST("both" AS BIGINT) AS "both",
       CAST("both" AS DOUBLE) * CAST(total.n AS DOUBLE) / (CAST(sa.n AS DOUBLE) * CAST(sb.n AS DOUBLE))
         AS lift
FROM both_ JOIN sizes sa ON sa.activity_id = activity_a JOIN sizes sb ON sb.activity_id = activity_b,
     total
