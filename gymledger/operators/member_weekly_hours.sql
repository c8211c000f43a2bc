-- Weekly minutes of all valid slots of each member's distinct existing activities.
WITH s AS {{valid_slots}},
act AS (SELECT activity_id, sum(end_minute - start_minute) AS minutes FROM s GROUP BY 1),
p AS (SELECT DISTINCT e.member_id, e.activity_id FROM enrollments e
      JOIN activities a ON a.activity_id = e.activity_id),
x AS (SELECT p.member_id, count(*) AS activities, coalesce(sum(act.minutes), 0) AS minutes
      FROM p LEFT JOIN act ON act.activity_id = p.activity_id GROUP BY p.member_id)
SELECT m.member_id, coalesce(x.activities, 0)::BIGINT AS activities,
       coalesce(x.minutes, 0)::BIGINT AS weekly_minutes
FROM (SELECT DISTINCT member_id FROM members) m LEFT JOIN x ON x.member_id = m.member_id
