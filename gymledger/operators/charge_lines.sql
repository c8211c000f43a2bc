-- Charge lines of existing members and activities with the member's stored type.
WITH p AS (SELECT DISTINCT member_id, activity_id FROM enrollments),
m AS (SELECT DISTINCT m.member_id, m.member_type, t.is_gold
      FROM members m LEFT JOIN member_types t ON t.member_type = m.member_type)
SELECT p.member_id, m.member_type, m.is_gold, p.activity_id, a.activity_name, a.extra_fee,
       CAST(CASE WHEN a.extra_fee IS NULL THEN NULL
                 WHEN m.is_gold THEN round(a.extra_fee * coalesce(a.gold_discount, 0), 2)
                 ELSE 0 END AS DECIMAL(12,2)) AS discount
FROM p JOIN m ON m.member_id = p.member_id
       JOIN activities a ON a.activity_id = p.activity_id
