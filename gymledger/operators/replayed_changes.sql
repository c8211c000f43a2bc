-- Distinct changes replayed per pair by (changed_at, change_id) onto the
-- snapshot pairs: the state before each change and whether it took effect.
WITH c AS (SELECT * FROM enrollment_changes
           QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1),
s AS (SELECT DISTINCT member_id, activity_id FROM enrollments),
r0 AS (SELECT c.*, s.member_id IS NOT NULL AS held_at_start,
              c.action = 'join' AS is_join, c.action = 'leave' AS is_leave
       FROM c LEFT JOIN s ON s.member_id = c.member_id AND s.activity_id = c.activity_id),
r1 AS (SELECT *, coalesce(last_value(CASE WHEN is_join OR is_leave THEN is_join END IGNORE NULLS)
                     OVER (PARTITION BY member_id, activity_id ORDER BY changed_at, change_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                     held_at_start) AS held_before
       FROM r0)
SELECT *, (is_join AND NOT held_before) OR (is_leave AND held_before) AS effective,
       CASE WHEN is_join THEN true WHEN is_leave THEN false ELSE held_before END AS held_after
FROM r1
