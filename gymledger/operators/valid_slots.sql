-- Distinct timetable slots with a weekday 1-7 and 0 <= start < end <= 1440.
SELECT DISTINCT * FROM timetable
WHERE day_of_week BETWEEN 1 AND 7 AND start_minute >= 0 AND start_minute < end_minute
  AND end_minute <= 1440
