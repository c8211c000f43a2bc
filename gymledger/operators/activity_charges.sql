-- Extra owed per distinct enrollment of an existing member and activity.
WITH p AS (SELECT DISTINCT member_id, activity_id FROM enrollments),
m AS (SELECT DISTINCT m.member_id, t.is_gold
      FROM members m LEFT JOIN member_types t ON t.member_type = m.member_type),
l AS (SELECT p.member_id, p.activity_id, a.extra_fee,
             CASE WHEN a.extra_fee IS NULL THEN NULL
                  WHEN m.is_gold THEN round(a.extra_fee * coalesce(a.gold_discount, 0), 2)
                  ELSE 0 END AS discount
      FROM p JOIN m ON m.member_id = p.member_id
             JOIN activities a ON a.activity_id = p.activity_id)
SELECT member_id, activity_id, extra_fee, CAST(discount AS DECIMAL(12,2)) AS discount,
       CAST(extra_fee - discount AS DECIMAL(12,2)) AS charge
FROM l
