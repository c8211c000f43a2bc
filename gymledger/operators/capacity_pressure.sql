-- Existing activities with a valid slot in a room of known capacity.
WITH s AS {{valid_slots}},
c AS (SELECT s.activity_id, min(r.capacity) AS min_capacity
      FROM s JOIN rooms r ON r.room_id = s.room_id AND r.capacity IS NOT NULL
      WHERE s.activity_id IN (SELECT activity_id FROM activities) GROUP BY s.activity_id),
e AS (SELECT p.activity_id, count(*) AS enrolled
      FROM (SELECT DISTINCT member_id, activity_id FROM enrollments) p
      WHERE p.member_id IN (SELECT member_id FROM members) GROUP BY p.activity_id)
SELECT c.activity_id, coalesce(e.enrolled, 0)::BIGINT AS enrolled,
       CAST(c.min_capacity AS INTEGER) AS min_capacity,
       coalesce(e.enrolled, 0) > c.min_capacity AS over,
       CASE WHEN c.min_capacity <> 0 THEN coalesce(e.enrolled, 0) / c.min_capacity END AS ratio
FROM c LEFT JOIN e ON e.activity_id = c.activity_id
