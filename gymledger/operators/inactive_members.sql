-- Members with no enrollment in an existing activity.
SELECT m.member_id, m.member_name, m.member_type, m.joined_on, t.base_fee
FROM (SELECT DISTINCT member_id, member_name, member_type, joined_on FROM members) m
LEFT JOIN member_types t ON t.member_type = m.member_type
WHERE NOT EXISTS (SELECT 1 FROM enrollments e JOIN activities a ON a.activity_id = e.activity_id
                  WHERE e.member_id = m.member_id)
