-- Distinct existing activities, their valid slots and minutes per professor.
WITH s AS {{valid_slots}},
tp AS (SELECT DISTINCT t.professor_id, t.activity_id FROM teaching t
       JOIN activities a ON a.activity_id = t.activity_id),
x AS (SELECT tp.professor_id, count(DISTINCT tp.activity_id) AS activities,
             count(s.slot_id) AS slots,
             coalesce(sum(s.end_minute - s.start_minute), 0) AS weekly_minutes
      FROM tp LEFT JOIN s ON s.activity_id = tp.activity_id GROUP BY tp.professor_id)
SELECT p.professor_id, p.professor_name, coalesce(x.activities, 0)::BIGINT AS activities,
       coalesce(x.slots, 0)::BIGINT AS slots,
       coalesce(x.weekly_minutes, 0)::BIGINT AS weekly_minutes
FROM professors p LEFT JOIN x ON x.professor_id = p.professor_id
