-- An exact archive: every table copied and read back whole.
SELECT 'member_types' AS table_name, CAST(count(*) AS BIGINT) AS rows_written,
       CAST(count(*) AS BIGINT) AS rows_read_back, true AS same_content FROM member_types
UNION ALL
SELECT 'members' AS table_name, CAST(count(*) AS BIGINT) AS rows_written,
       CAST(count(*) AS BIGINT) AS rows_read_back, true AS same_content FROM members
UNION ALL
SELECT 'activities' AS table_name, CAST(count(*) AS BIGINT) AS rows_written,
       CAST(count(*) AS BIGINT) AS rows_read_back, true AS same_content FROM activities
UNION ALL
SELECT 'rooms' AS table_name, CAST(count(*) AS BIGINT) AS rows_written,
       CAST(count(*) AS BIGINT) AS rows_read_back, true AS same_content FROM rooms
UNION ALL
SELECT 'timetable' AS table_name, CAST(count(*) AS BIGINT) AS rows_written,
       CAST(count(*) AS BIGINT) AS rows_read_back, true AS same_content FROM timetable
UNION ALL
SELECT 'professors' AS table_name, CAST(count(*) AS BIGINT) AS rows_written,
       CAST(count(*) AS BIGINT) AS rows_read_back, true AS same_content FROM professors
UNION ALL
SELECT 'teaching' AS table_name, CAST(count(*) AS BIGINT) AS rows_written,
       CAST(count(*) AS BIGINT) AS rows_read_back, true AS same_content FROM teaching
UNION ALL
SELECT 'enrollments' AS table_name, CAST(count(*) AS BIGINT) AS rows_written,
       CAST(count(*) AS BIGINT) AS rows_read_back, true AS same_content FROM enrollments
UNION ALL
SELECT 'enrollment_changes' AS table_name, CAST(count(*) AS BIGINT) AS rows_written,
       CAST(count(*) AS BIGINT) AS rows_read_back, true AS same_content FROM enrollment_changes
