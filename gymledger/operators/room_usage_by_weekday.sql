-- Booked minutes per room and weekday; overlapping slots count in full.
WITH s AS {{valid_slots}},
d AS (SELECT room_id,
             sum(end_minute - start_minute) FILTER (WHERE day_of_week = 1) AS mon,
             sum(end_minute - start_minute) FILTER (WHERE day_of_week = 2) AS tue,
             sum(end_minute - start_minute) FILTER (WHERE day_of_week = 3) AS wed,
             sum(end_minute - start_minute) FILTER (WHERE day_of_week = 4) AS thu,
             sum(end_minute - start_minute) FILTER (WHERE day_of_week = 5) AS fri,
             sum(end_minute - start_minute) FILTER (WHERE day_of_week = 6) AS sat,
             sum(end_minute - start_minute) FILTER (WHERE day_of_week = 7) AS sun
      FROM s GROUP BY room_id),
r AS (SELECT r.room_id, r.room_name, coalesce(mon, 0)::BIGINT AS mon,
             coalesce(tue, 0)::BIGINT AS tue, coalesce(wed, 0)::BIGINT AS wed,
             coalesce(thu, 0)::BIGINT AS thu, coalesce(fri, 0)::BIGINT AS fri,
             coalesce(sat, 0)::BIGINT AS sat, coalesce(sun, 0)::BIGINT AS sun
      FROM rooms r LEFT JOIN d ON d.room_id = r.room_id)
SELECT *, (mon + tue + wed + thu + fri + sat + sun)::BIGINT AS total,
       (mon + tue + wed + thu + fri + sat + sun) / 10080.0 AS week_share
FROM r
