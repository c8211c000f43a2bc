-- One row of reconciliation totals over the bills; sums skip unpriced bills.
WITH bills AS {{member_bills}}
SELECT count(*)::BIGINT AS members,
       coalesce(sum(n_activities), 0)::BIGINT AS lines,
       count(*) FILTER (WHERE n_activities = 0)::BIGINT AS members_without_lines,
       count(*) FILTER (WHERE total_due IS NULL)::BIGINT AS members_unpriced,
       CAST(coalesce(sum(base_fee) FILTER (WHERE total_due IS NOT NULL), 0) AS DECIMAL(18,2))
           AS sum_base_fee,
       CAST(coalesce(sum(extras_gross) FILTER (WHERE total_due IS NOT NULL), 0)
           AS DECIMAL(18,2)) AS sum_extras_gross,
       CAST(coalesce(sum(discount_total) FILTER (WHERE total_due IS NOT NULL), 0)
           AS DECIMAL(18,2)) AS sum_discount_total,
       CAST(coalesce(sum(total_due), 0) AS DECIMAL(18,2)) AS sum_total_due
FROM bills
