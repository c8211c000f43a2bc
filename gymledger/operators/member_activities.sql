-- Distinct enrollments of existing members in existing activities, with names.
SELECT p.member_id, m.member_name, p.activity_id, a.activity_name
FROM (SELECT DISTINCT member_id, activity_id FROM enrollments) p
JOIN (SELECT DISTINCT member_id, member_name FROM members) m ON m.member_id = p.member_id
JOIN activities a ON a.activity_id = p.activity_id
