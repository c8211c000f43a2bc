-- Every member with their type and gold status (NULL for unknown types).
SELECT m.member_id, m.member_name, m.member_type, t.is_gold
FROM (SELECT DISTINCT member_id, member_name, member_type FROM members) m
LEFT JOIN member_types t ON t.member_type = m.member_type
