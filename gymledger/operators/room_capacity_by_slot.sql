-- Valid slots of existing activities in known rooms, with capacity, enrolled and seats left.
WITH s AS {{valid_slots}},
e AS (SELECT p.activity_id, count(*) AS enrolled
      FROM (SELECT DISTINCT member_id, activity_id FROM enrollments) p
      WHERE p.member_id IN (SELECT member_id FROM members) GROUP BY p.activity_id)
SELECT s.slot_id, s.day_of_week,
       lpad(CAST(s.start_minute // 60 AS VARCHAR), 2, '0') || ':' ||
         lpad(CAST(s.start_minute % 60 AS VARCHAR), 2, '0') AS start_time,
       s.activity_id, a.activity_name, s.room_id, r.room_name,
       CAST(r.capacity AS INTEGER) AS capacity,
       CAST(coalesce(e.enrolled, 0) AS BIGINT) AS enrolled,
       CAST(r.capacity - coalesce(e.enrolled, 0) AS BIGINT) AS seats_left
FROM s JOIN activities a ON a.activity_id = s.activity_id
       JOIN rooms r ON r.room_id = s.room_id
       LEFT JOIN e ON e.activity_id = s.activity_id
