-- Free minutes of each room and weekday within 06:00-23:00, as maximal runs.
WITH s AS {{valid_slots}},
minutes AS (SELECT r.room_id, d.day_of_week, m.minute
            FROM rooms r, range(1, 8) d(day_of_week), range(360, 1380) m(minute)),
busy AS (SELECT DISTINCT s.room_id, s.day_of_week, m.minute
         FROM s, range(360, 1380) m(minute)
         WHERE m.minute >= s.start_minute AND m.minute < s.end_minute),
free AS (SELECT * FROM minutes EXCEPT SELECT * FROM busy),
runs AS (SELECT room_id, day_of_week, minute,
                minute - row_number() OVER (PARTITION BY room_id, day_of_week
                                            ORDER BY minute) AS grp
         FROM free)
SELECT room_id, CAST(day_of_week AS INTEGER) AS day_of_week,
       CAST(min(minute) AS INTEGER) AS free_from, CAST(max(minute) + 1 AS INTEGER) AS free_to,
       CAST(max(minute) + 1 - min(minute) AS INTEGER) AS minutes
FROM runs GROUP BY room_id, day_of_week, grp
