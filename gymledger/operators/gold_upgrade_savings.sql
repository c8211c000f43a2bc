-- Non-gold priced members: their bill recomputed on the 'gold' type.
WITH bills AS {{member_bills}},
s AS (SELECT p.member_id, sum(round(a.extra_fee * coalesce(a.gold_discount, 0), 2)) AS savings
      FROM (SELECT DISTINCT member_id, activity_id FROM enrollments) p
      JOIN activities a ON a.activity_id = p.activity_id GROUP BY p.member_id),
x AS (SELECT b.member_id, b.member_type, b.total_due,
             (SELECT max(base_fee) FROM member_types WHERE member_type = 'gold')
               + b.extras_gross - coalesce(s.savings, 0) AS total_as_gold
      FROM bills b JOIN member_types t ON t.member_type = b.member_type AND NOT t.is_gold
      LEFT JOIN s ON s.member_id = b.member_id
      WHERE b.total_due IS NOT NULL)
SELECT member_id, member_type, total_due, CAST(total_as_gold AS DECIMAL(18,2)) AS total_as_gold,
       CAST(total_due - total_as_gold AS DECIMAL(18,2)) AS saving
FROM x
