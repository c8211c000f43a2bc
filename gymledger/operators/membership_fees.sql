-- Gym fee per member from the exactly matching membership type.
SELECT m.member_id, m.member_name, m.member_type, t.base_fee
FROM (SELECT DISTINCT member_id, member_name, member_type FROM members) m
LEFT JOIN member_types t ON t.member_type = m.member_type
