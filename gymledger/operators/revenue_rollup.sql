-- Extras by (member_type, activity), per member_type and in total.
WITH l AS {{charge_lines}}
SELECT CASE grouping(member_type, activity_id) WHEN 0 THEN 'type_activity'
            WHEN 1 THEN 'type' ELSE 'total' END AS level,
       member_type, activity_id, count(*)::BIGINT AS lines,
       CAST(coalesce(sum(extra_fee), 0) AS DECIMAL(18,2)) AS gross,
       CAST(coalesce(sum(discount), 0) AS DECIMAL(18,2)) AS discounts,
       CAST(coalesce(sum(extra_fee - discount), 0) AS DECIMAL(18,2)) AS net
FROM l GROUP BY ROLLUP (member_type, activity_id)
