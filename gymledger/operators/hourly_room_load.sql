-- Slots, rooms and activities in use per weekday hour.
WITH s AS {{valid_slots}},
h AS (SELECT s.*, hr.hour FROM s, range(0, 24) hr(hour)
      WHERE s.start_minute < 60 * hr.hour + 60 AND s.end_minute > 60 * hr.hour)
SELECT day_of_week, CAST(hour AS INTEGER) AS hour, count(DISTINCT slot_id)::BIGINT AS slots,
       count(DISTINCT room_id)::BIGINT AS rooms, count(DISTINCT activity_id)::BIGINT AS activities
FROM h GROUP BY day_of_week, hour
