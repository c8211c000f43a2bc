-- Members by gold status and number k of distinct existing activities held.
WITH m AS (SELECT DISTINCT m.member_id, t.is_gold FROM members m
           LEFT JOIN member_types t ON t.member_type = m.member_type),
k AS (SELECT e.member_id, count(DISTINCT e.activity_id) AS k FROM enrollments e
      JOIN activities a ON a.activity_id = e.activity_id GROUP BY e.member_id)
SELECT m.is_gold AS gold, coalesce(k.k, 0)::BIGINT AS k, count(*)::BIGINT AS members
FROM m LEFT JOIN k ON k.member_id = m.member_id GROUP BY 1, 2
