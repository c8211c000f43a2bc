-- Stored member_type values matching no type, with the type they likely mean.
WITH u AS (SELECT member_type, count(DISTINCT member_id) AS members FROM members m
           WHERE NOT EXISTS (SELECT 1 FROM member_types t WHERE t.member_type = m.member_type)
           GROUP BY member_type)
SELECT u.member_type, u.members::BIGINT AS members, t.member_type AS suggested
FROM u LEFT JOIN member_types t
  ON lower(t.member_type) = lower(regexp_replace(u.member_type, '^\s+|\s+$', '', 'g'))
