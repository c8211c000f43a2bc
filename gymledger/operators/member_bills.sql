-- One bill per member: gym fee of the exactly matching type plus the extras of
-- the member's distinct enrollments, less half-up rounded gold discounts.
WITH m AS (SELECT DISTINCT member_id, member_name, member_type FROM members),
p AS (SELECT DISTINCT member_id, activity_id FROM enrollments),
l AS (SELECT p.member_id, a.extra_fee,
             round(a.extra_fee * coalesce(a.gold_discount, 0), 2) AS saving
      FROM p JOIN activities a ON a.activity_id = p.activity_id),
g AS (SELECT member_id, count(*) AS n,
             CASE WHEN count(extra_fee) = count(*) THEN sum(extra_fee) END AS gross,
             CASE WHEN count(extra_fee) = count(*) THEN sum(saving) END AS savings
      FROM l GROUP BY member_id),
b AS (SELECT m.member_id, m.member_name, m.member_type, t.base_fee,
             coalesce(g.n, 0) AS n_activities,
             CASE WHEN g.n IS NULL THEN 0 ELSE g.gross END AS extras_gross,
             CASE WHEN g.n IS NULL THEN 0 WHEN g.gross IS NULL THEN NULL
                  WHEN t.is_gold THEN g.savings ELSE 0 END AS discount_total
      FROM m LEFT JOIN member_types t ON t.member_type = m.member_type
             LEFT JOIN g ON g.member_id = m.member_id)
SELECT member_id, member_name, member_type, base_fee,
       CAST(n_activities AS BIGINT) AS n_activities,
       CAST(extras_gross AS DECIMAL(18,2)) AS extras_gross,
       CAST(discount_total AS DECIMAL(18,2)) AS discount_total,
       CAST(base_fee + extras_gross - discount_total AS DECIMAL(18,2)) AS total_due
FROM b
