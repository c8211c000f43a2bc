-- Running existing activities per weekday hour and the sum of their members.
WITH s AS {{valid_slots}},
run AS (SELECT DISTINCT s.day_of_week, hr.hour, s.activity_id
        FROM s JOIN activities a ON a.activity_id = s.activity_id, range(0, 24) hr(hour)
        WHERE s.start_minute < 60 * hr.hour + 60 AND s.end_minute > 60 * hr.hour),
e AS (SELECT p.activity_id, count(*) AS enrolled
      FROM (SELECT DISTINCT member_id, activity_id FROM enrollments) p
      WHERE p.member_id IN (SELECT member_id FROM members) GROUP BY p.activity_id)
SELECT run.day_of_week, CAST(run.hour AS INTEGER) AS hour, count(*)::BIGINT AS activities,
       coalesce(sum(e.enrolled), 0)::BIGINT AS expected
FROM run LEFT JOIN e ON e.activity_id = run.activity_id
GROUP BY run.day_of_week, run.hour
