-- Every activity with each distinct slot and its room; unscheduled ones once.
SELECT a.activity_id, a.activity_name, t.slot_id, t.day_of_week, t.start_minute,
       t.end_minute, t.room_id, r.room_name
FROM activities a
LEFT JOIN (SELECT DISTINCT * FROM timetable) t ON t.activity_id = a.activity_id
LEFT JOIN rooms r ON r.room_id = t.room_id
