-- Cohorts by month joined and stored type, with those holding an enrollment.
WITH m AS (SELECT DISTINCT member_id, member_type, joined_on FROM members
           WHERE joined_on IS NOT NULL),
e AS (SELECT DISTINCT e.member_id FROM enrollments e
      JOIN activities a ON a.activity_id = e.activity_id)
SELECT strftime(m.joined_on, '%Y-%m') AS month, m.member_type, count(*)::BIGINT AS members,
       count(e.member_id)::BIGINT AS enrolled
FROM m LEFT JOIN e ON e.member_id = m.member_id GROUP BY 1, 2
