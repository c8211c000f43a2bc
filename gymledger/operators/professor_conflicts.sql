-- Professors due at two overlapping valid slots of activities they teach.
WITH s AS {{valid_slots}},
d AS (SELECT DISTINCT t.professor_id, s.* FROM teaching t
      JOIN professors p ON p.professor_id = t.professor_id
      JOIN activities a ON a.activity_id = t.activity_id
      JOIN s ON s.activity_id = t.activity_id)
SELECT a.professor_id, a.day_of_week, a.slot_id AS slot_a, b.slot_id AS slot_b,
       CAST(least(a.end_minute, b.end_minute) - greatest(a.start_minute, b.start_minute)
            AS INTEGER) AS overlap_minutes
FROM d a JOIN d b ON a.professor_id = b.professor_id AND a.day_of_week = b.day_of_week
 AND a.slot_id < b.slot_id AND a.start_minute < b.end_minute AND b.start_minute < a.end_minute
