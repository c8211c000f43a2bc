-- Members with overlapping valid slots of two different activities they hold.
WITH s AS {{valid_slots}},
d AS (SELECT DISTINCT e.member_id, s.* FROM enrollments e
      JOIN members m ON m.member_id = e.member_id
      JOIN activities a ON a.activity_id = e.activity_id
      JOIN s ON s.activity_id = e.activity_id)
SELECT a.member_id, a.day_of_week, a.slot_id AS slot_a, b.slot_id AS slot_b,
       CAST(least(a.end_minute, b.end_minute) - greatest(a.start_minute, b.start_minute)
            AS INTEGER) AS overlap_minutes
FROM d a JOIN d b ON a.member_id = b.member_id AND a.day_of_week = b.day_of_week
 AND a.activity_id <> b.activity_id
 AND a.slot_id < b.slot_id AND a.start_minute < b.end_minute AND b.start_minute < a.end_minute
