-- Activities with enrolled existing members and no valid slot.
WITH s AS {{valid_slots}},
e AS (SELECT p.activity_id, count(*) AS enrolled
      FROM (SELECT DISTINCT member_id, activity_id FROM enrollments) p
      WHERE p.member_id IN (SELECT member_id FROM members) GROUP BY p.activity_id)
SELECT a.activity_id, a.activity_name, e.enrolled::BIGINT AS enrolled,
       CAST(a.extra_fee * e.enrolled AS DECIMAL(18,2)) AS monthly_extras
FROM activities a JOIN e ON e.activity_id = a.activity_id
WHERE a.activity_id NOT IN (SELECT activity_id FROM s)
