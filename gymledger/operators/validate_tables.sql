-- Audit findings: missing values, duplicate keys, orphan references, out of range.
WITH f AS (
  SELECT 'member_types' AS t, 'missing_value' AS r, c AS col, member_type AS k
  FROM member_types, (VALUES ('member_type'), ('base_fee'), ('is_gold')) v(c)
  WHERE (c = 'member_type' AND member_type IS NULL) OR (c = 'base_fee' AND base_fee IS NULL)
     OR (c = 'is_gold' AND is_gold IS NULL)
  UNION ALL SELECT 'member_types', 'out_of_range', 'base_fee', member_type FROM member_types
  WHERE base_fee < 0
  UNION ALL SELECT 'member_types', 'duplicate_key', 'member_type', member_type FROM member_types
  GROUP BY member_type HAVING count(*) > 1
  UNION ALL
  SELECT 'members', 'missing_value', c, coalesce(CAST(member_id AS VARCHAR), 'null')
  FROM members, (VALUES ('member_id'), ('member_name'), ('member_type')) v(c)
  WHERE (c = 'member_id' AND member_id IS NULL) OR (c = 'member_name' AND member_name IS NULL)
     OR (c = 'member_type' AND member_type IS NULL)
  UNION ALL SELECT 'members', 'duplicate_key', 'member_id',
         coalesce(CAST(member_id AS VARCHAR), 'null') FROM members
  GROUP BY member_id HAVING count(*) > 1
  UNION ALL SELECT 'members', 'orphan_reference', 'member_type',
         coalesce(CAST(member_id AS VARCHAR), 'null') FROM members m
  WHERE member_type IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM member_types t WHERE t.member_type = m.member_type)
  UNION ALL
  SELECT 'activities', 'missing_value', c, coalesce(CAST(activity_id AS VARCHAR), 'null')
  FROM activities, (VALUES ('activity_id'), ('activity_name'), ('extra_fee')) v(c)
  WHERE (c = 'activity_id' AND activity_id IS NULL)
     OR (c = 'activity_name' AND activity_name IS NULL) OR (c = 'extra_fee' AND extra_fee IS NULL)
  UNION ALL SELECT 'activities', 'out_of_range', 'extra_fee',
         coalesce(CAST(activity_id AS VARCHAR), 'null') FROM activities WHERE extra_fee < 0
  UNION ALL SELECT 'activities', 'out_of_range', 'gold_discount',
         coalesce(CAST(activity_id AS VARCHAR), 'null') FROM activities
  WHERE gold_discount < 0 OR gold_discount > 1
  UNION ALL SELECT 'activities', 'duplicate_key', 'activity_id',
         coalesce(CAST(activity_id AS VARCHAR), 'null') FROM activities
  GROUP BY activity_id HAVING count(*) > 1
  UNION ALL
  SELECT 'rooms', 'missing_value', c, coalesce(CAST(room_id AS VARCHAR), 'null')
  FROM rooms, (VALUES ('room_id'), ('room_name')) v(c)
  WHERE (c = 'room_id' AND room_id IS NULL) OR (c = 'room_name' AND room_name IS NULL)
  UNION ALL SELECT 'rooms', 'out_of_range', 'capacity',
         coalesce(CAST(room_id AS VARCHAR), 'null') FROM rooms WHERE capacity < 1
  UNION ALL SELECT 'rooms', 'duplicate_key', 'room_id', coalesce(CAST(room_id AS VARCHAR), 'null')
  FROM rooms GROUP BY room_id HAVING count(*) > 1
  UNION ALL
  SELECT 'timetable', 'missing_value', c, coalesce(CAST(slot_id AS VARCHAR), 'null')
  FROM timetable, (VALUES ('slot_id'), ('activity_id'), ('room_id'), ('day_of_week'),
                          ('start_minute'), ('end_minute')) v(c)
  WHERE (c = 'slot_id' AND slot_id IS NULL) OR (c = 'activity_id' AND activity_id IS NULL)
     OR (c = 'room_id' AND room_id IS NULL) OR (c = 'day_of_week' AND day_of_week IS NULL)
     OR (c = 'start_minute' AND start_minute IS NULL) OR (c = 'end_minute' AND end_minute IS NULL)
  UNION ALL SELECT 'timetable', 'out_of_range', 'day_of_week',
         coalesce(CAST(slot_id AS VARCHAR), 'null') FROM timetable
  WHERE day_of_week NOT BETWEEN 1 AND 7
  UNION ALL SELECT 'timetable', 'out_of_range', 'start_minute',
         coalesce(CAST(slot_id AS VARCHAR), 'null') FROM timetable
  WHERE start_minute NOT BETWEEN 0 AND 1439
  UNION ALL SELECT 'timetable', 'out_of_range', 'end_minute',
         coalesce(CAST(slot_id AS VARCHAR), 'null') FROM timetable
  WHERE end_minute NOT BETWEEN start_minute + 1 AND 1440
  UNION ALL SELECT 'timetable', 'duplicate_key', 'slot_id',
         coalesce(CAST(slot_id AS VARCHAR), 'null') FROM timetable
  GROUP BY slot_id HAVING count(*) > 1
  UNION ALL SELECT 'timetable', 'orphan_reference', 'activity_id',
         coalesce(CAST(slot_id AS VARCHAR), 'null') FROM timetable t
  WHERE activity_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM activities a WHERE a.activity_id = t.activity_id)
  UNION ALL SELECT 'timetable', 'orphan_reference', 'room_id',
         coalesce(CAST(slot_id AS VARCHAR), 'null') FROM timetable t
  WHERE room_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rooms r WHERE r.room_id = t.room_id)
  UNION ALL
  SELECT 'professors', 'missing_value', c, coalesce(CAST(professor_id AS VARCHAR), 'null')
  FROM professors, (VALUES ('professor_id'), ('professor_name')) v(c)
  WHERE (c = 'professor_id' AND professor_id IS NULL)
     OR (c = 'professor_name' AND professor_name IS NULL)
  UNION ALL SELECT 'professors', 'duplicate_key', 'professor_id',
         coalesce(CAST(professor_id AS VARCHAR), 'null') FROM professors
  GROUP BY professor_id HAVING count(*) > 1
  UNION ALL
  SELECT 'teaching', 'missing_value', c, coalesce(CAST(professor_id AS VARCHAR), 'null') || ':'
         || coalesce(CAST(activity_id AS VARCHAR), 'null')
  FROM teaching, (VALUES ('professor_id'), ('activity_id')) v(c)
  WHERE (c = 'professor_id' AND professor_id IS NULL) OR (c = 'activity_id' AND activity_id IS NULL)
  UNION ALL SELECT 'teaching', 'duplicate_key', 'professor_id:activity_id',
         coalesce(CAST(professor_id AS VARCHAR), 'null') || ':'
         || coalesce(CAST(activity_id AS VARCHAR), 'null')
  FROM teaching GROUP BY professor_id, activity_id HAVING count(*) > 1
  UNION ALL SELECT 'teaching', 'orphan_reference', 'professor_id',
         coalesce(CAST(professor_id AS VARCHAR), 'null') || ':'
         || coalesce(CAST(activity_id AS VARCHAR), 'null') FROM teaching t
  WHERE professor_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM professors p WHERE p.professor_id = t.professor_id)
  UNION ALL SELECT 'teaching', 'orphan_reference', 'activity_id',
         coalesce(CAST(professor_id AS VARCHAR), 'null') || ':'
         || coalesce(CAST(activity_id AS VARCHAR), 'null') FROM teaching t
  WHERE activity_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM activities a WHERE a.activity_id = t.activity_id)
  UNION ALL
  SELECT 'enrollments', 'missing_value', c, coalesce(CAST(member_id AS VARCHAR), 'null') || ':'
         || coalesce(CAST(activity_id AS VARCHAR), 'null')
  FROM enrollments, (VALUES ('member_id'), ('activity_id')) v(c)
  WHERE (c = 'member_id' AND member_id IS NULL) OR (c = 'activity_id' AND activity_id IS NULL)
  UNION ALL SELECT 'enrollments', 'duplicate_key', 'member_id:activity_id',
         coalesce(CAST(member_id AS VARCHAR), 'null') || ':'
         || coalesce(CAST(activity_id AS VARCHAR), 'null')
  FROM enrollments GROUP BY member_id, activity_id HAVING count(*) > 1
  UNION ALL SELECT 'enrollments', 'orphan_reference', 'member_id',
         coalesce(CAST(member_id AS VARCHAR), 'null') || ':'
         || coalesce(CAST(activity_id AS VARCHAR), 'null') FROM enrollments e
  WHERE member_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = e.member_id)
  UNION ALL SELECT 'enrollments', 'orphan_reference', 'activity_id',
         coalesce(CAST(member_id AS VARCHAR), 'null') || ':'
         || coalesce(CAST(activity_id AS VARCHAR), 'null') FROM enrollments e
  WHERE activity_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM activities a WHERE a.activity_id = e.activity_id))
SELECT DISTINCT t AS table_name, r AS rule, col AS column_name, k AS row_key FROM f
