-- Scheduled activities with no enrollment of an existing member.
WITH s AS {{valid_slots}}
SELECT a.activity_id, a.activity_name, count(*)::BIGINT AS slots,
       sum(s.end_minute - s.start_minute)::BIGINT AS weekly_minutes,
       count(DISTINCT s.room_id)::BIGINT AS rooms
FROM activities a JOIN s ON s.activity_id = a.activity_id
WHERE a.activity_id NOT IN (SELECT e.activity_id FROM enrollments e
                            JOIN members m ON m.member_id = e.member_id)
GROUP BY a.activity_id, a.activity_name
