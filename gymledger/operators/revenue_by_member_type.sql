-- Billing totals per stored member_type value; NULL sums read 0.00.
WITH bills AS {{member_bills}}
SELECT b.member_type, t.is_gold, count(DISTINCT b.member_id)::BIGINT AS members,
       count(*) FILTER (WHERE b.total_due IS NULL)::BIGINT AS unpriced,
       CAST(coalesce(sum(b.base_fee), 0) AS DECIMAL(18,2)) AS base_fee_total,
       CAST(coalesce(sum(b.extras_gross), 0) AS DECIMAL(18,2)) AS extras_gross,
       CAST(coalesce(sum(b.discount_total), 0) AS DECIMAL(18,2)) AS discount_total,
       CAST(coalesce(sum(b.total_due), 0) AS DECIMAL(18,2)) AS total_due
FROM bills b LEFT JOIN member_types t ON t.member_type = b.member_type
GROUP BY b.member_type, t.is_gold
