-- Pairs of valid slots in the same room whose weekly times intersect.
WITH s AS {{valid_slots}}
SELECT a.room_id, a.day_of_week, a.slot_id AS slot_a, b.slot_id AS slot_b,
       a.activity_id AS activity_a, b.activity_id AS activity_b,
       CAST(least(a.end_minute, b.end_minute) - greatest(a.start_minute, b.start_minute)
            AS INTEGER) AS overlap_minutes
FROM s a JOIN s b ON a.room_id = b.room_id AND a.day_of_week = b.day_of_week
 AND a.slot_id < b.slot_id AND a.start_minute < b.end_minute AND b.start_minute < a.end_minute
