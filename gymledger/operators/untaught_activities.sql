-- Scheduled activities that no existing professor teaches.
WITH s AS {{valid_slots}}
SELECT a.activity_id, a.activity_name, count(*)::BIGINT AS slots,
       sum(s.end_minute - s.start_minute)::BIGINT AS weekly_minutes
FROM activities a JOIN s ON s.activity_id = a.activity_id
WHERE a.activity_id NOT IN (SELECT t.activity_id FROM teaching t
                            JOIN professors p ON p.professor_id = t.professor_id)
GROUP BY a.activity_id, a.activity_name
