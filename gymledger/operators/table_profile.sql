-- Row, NULL and distinct-value counts of every column of the nine tables.
SELECT 'member_types' AS table_name, 'member_type' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(member_type) AS BIGINT) AS nulls,
       CAST(count(DISTINCT member_type) AS BIGINT) AS distinct_values FROM member_types
UNION ALL
SELECT 'member_types' AS table_name, 'base_fee' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(base_fee) AS BIGINT) AS nulls,
       CAST(count(DISTINCT base_fee) AS BIGINT) AS distinct_values FROM member_types
UNION ALL
SELECT 'member_types' AS table_name, 'is_gold' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(is_gold) AS BIGINT) AS nulls,
       CAST(count(DISTINCT is_gold) AS BIGINT) AS distinct_values FROM member_types
UNION ALL
SELECT 'members' AS table_name, 'member_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(member_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT member_id) AS BIGINT) AS distinct_values FROM members
UNION ALL
SELECT 'members' AS table_name, 'member_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(member_name) AS BIGINT) AS nulls,
       CAST(count(DISTINCT member_name) AS BIGINT) AS distinct_values FROM members
UNION ALL
SELECT 'members' AS table_name, 'member_type' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(member_type) AS BIGINT) AS nulls,
       CAST(count(DISTINCT member_type) AS BIGINT) AS distinct_values FROM members
UNION ALL
SELECT 'members' AS table_name, 'email' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(email) AS BIGINT) AS nulls,
       CAST(count(DISTINCT email) AS BIGINT) AS distinct_values FROM members
UNION ALL
SELECT 'members' AS table_name, 'joined_on' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(joined_on) AS BIGINT) AS nulls,
       CAST(count(DISTINCT joined_on) AS BIGINT) AS distinct_values FROM members
UNION ALL
SELECT 'activities' AS table_name, 'activity_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(activity_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT activity_id) AS BIGINT) AS distinct_values FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'activity_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(activity_name) AS BIGINT) AS nulls,
       CAST(count(DISTINCT activity_name) AS BIGINT) AS distinct_values FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'extra_fee' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(extra_fee) AS BIGINT) AS nulls,
       CAST(count(DISTINCT extra_fee) AS BIGINT) AS distinct_values FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'gold_discount' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(gold_discount) AS BIGINT) AS nulls,
       CAST(count(DISTINCT gold_discount) AS BIGINT) AS distinct_values FROM activities
UNION ALL
SELECT 'activities' AS table_name, 'description' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(description) AS BIGINT) AS nulls,
       CAST(count(DISTINCT description) AS BIGINT) AS distinct_values FROM activities
UNION ALL
SELECT 'rooms' AS table_name, 'room_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(room_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT room_id) AS BIGINT) AS distinct_values FROM rooms
UNION ALL
SELECT 'rooms' AS table_name, 'room_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(room_name) AS BIGINT) AS nulls,
       CAST(count(DISTINCT room_name) AS BIGINT) AS distinct_values FROM rooms
UNION ALL
SELECT 'rooms' AS table_name, 'capacity' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(capacity) AS BIGINT) AS nulls,
       CAST(count(DISTINCT capacity) AS BIGINT) AS distinct_values FROM rooms
UNION ALL
SELECT 'timetable' AS table_name, 'slot_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(slot_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT slot_id) AS BIGINT) AS distinct_values FROM timetable
UNION ALL
SELECT 'timetable' AS table_name, 'activity_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(activity_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT activity_id) AS BIGINT) AS distinct_values FROM timetable
UNION ALL
SELECT 'timetable' AS table_name, 'room_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(room_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT room_id) AS BIGINT) AS distinct_values FROM timetable
UNION ALL
SELECT 'timetable' AS table_name, 'day_of_week' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(day_of_week) AS BIGINT) AS nulls,
       CAST(count(DISTINCT day_of_week) AS BIGINT) AS distinct_values FROM timetable
UNION ALL
SELECT 'timetable' AS table_name, 'start_minute' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(start_minute) AS BIGINT) AS nulls,
       CAST(count(DISTINCT start_minute) AS BIGINT) AS distinct_values FROM timetable
UNION ALL
SELECT 'timetable' AS table_name, 'end_minute' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(end_minute) AS BIGINT) AS nulls,
       CAST(count(DISTINCT end_minute) AS BIGINT) AS distinct_values FROM timetable
UNION ALL
SELECT 'professors' AS table_name, 'professor_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(professor_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT professor_id) AS BIGINT) AS distinct_values FROM professors
UNION ALL
SELECT 'professors' AS table_name, 'professor_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(professor_name) AS BIGINT) AS nulls,
       CAST(count(DISTINCT professor_name) AS BIGINT) AS distinct_values FROM professors
UNION ALL
SELECT 'teaching' AS table_name, 'professor_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(professor_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT professor_id) AS BIGINT) AS distinct_values FROM teaching
UNION ALL
SELECT 'teaching' AS table_name, 'activity_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(activity_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT activity_id) AS BIGINT) AS distinct_values FROM teaching
UNION ALL
SELECT 'enrollments' AS table_name, 'member_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(member_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT member_id) AS BIGINT) AS distinct_values FROM enrollments
UNION ALL
SELECT 'enrollments' AS table_name, 'activity_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(activity_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT activity_id) AS BIGINT) AS distinct_values FROM enrollments
UNION ALL
SELECT 'enrollments' AS table_name, 'enrolled_at' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(enrolled_at) AS BIGINT) AS nulls,
       CAST(count(DISTINCT enrolled_at) AS BIGINT) AS distinct_values FROM enrollments
UNION ALL
SELECT 'enrollment_changes' AS table_name, 'change_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(change_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT change_id) AS BIGINT) AS distinct_values FROM enrollment_changes
UNION ALL
SELECT 'enrollment_changes' AS table_name, 'member_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(member_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT member_id) AS BIGINT) AS distinct_values FROM enrollment_changes
UNION ALL
SELECT 'enrollment_changes' AS table_name, 'activity_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(activity_id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT activity_id) AS BIGINT) AS distinct_values FROM enrollment_changes
UNION ALL
SELECT 'enrollment_changes' AS table_name, 'action' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(action) AS BIGINT) AS nulls,
       CAST(count(DISTINCT action) AS BIGINT) AS distinct_values FROM enrollment_changes
UNION ALL
SELECT 'enrollment_changes' AS table_name, 'changed_at' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(changed_at) AS BIGINT) AS nulls,
       CAST(count(DISTINCT changed_at) AS BIGINT) AS distinct_values FROM enrollment_changes
UNION ALL
SELECT 'enrollment_changes' AS table_name, 'received_at' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(received_at) AS BIGINT) AS nulls,
       CAST(count(DISTINCT received_at) AS BIGINT) AS distinct_values FROM enrollment_changes
UNION ALL
SELECT 'enrollment_changes' AS table_name, 'channel' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(channel) AS BIGINT) AS nulls,
       CAST(count(DISTINCT channel) AS BIGINT) AS distinct_values FROM enrollment_changes
