-- Valid slots of existing activities with clock times, room and professors.
WITH s AS {{valid_slots}},
n AS (SELECT t.activity_id, list_sort(list(DISTINCT p.professor_name)
                 FILTER (WHERE p.professor_name IS NOT NULL)) AS professors
      FROM (SELECT DISTINCT professor_id, activity_id FROM teaching) t
      JOIN professors p ON p.professor_id = t.professor_id GROUP BY t.activity_id)
SELECT s.slot_id, s.day_of_week,
       printf('%02d:%02d', s.start_minute // 60, s.start_minute % 60) AS start_time,
       printf('%02d:%02d', s.end_minute // 60, s.end_minute % 60) AS end_time,
       s.activity_id, a.activity_name, r.room_name,
       coalesce(n.professors, []::VARCHAR[]) AS professors
FROM s JOIN activities a ON a.activity_id = s.activity_id
LEFT JOIN rooms r ON r.room_id = s.room_id
LEFT JOIN n ON n.activity_id = s.activity_id
