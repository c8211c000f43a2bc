-- Per activity: lines, gold lines, gross, discounts and net over its lines.
WITH l AS {{charge_lines}},
g AS (SELECT activity_id, count(*) AS enrolled,
             count(*) FILTER (WHERE is_gold) AS gold_enrolled,
             CASE WHEN count(extra_fee) = count(*) THEN sum(extra_fee) END AS gross,
             CASE WHEN count(extra_fee) = count(*) THEN sum(discount) END AS discounts,
             CASE WHEN count(extra_fee) = count(*) THEN sum(extra_fee - discount) END AS net
      FROM l GROUP BY activity_id)
SELECT a.activity_id, a.activity_name, coalesce(g.enrolled, 0)::BIGINT AS enrolled,
       coalesce(g.gold_enrolled, 0)::BIGINT AS gold_enrolled,
       CAST(CASE WHEN g.enrolled IS NULL THEN 0 ELSE g.gross END AS DECIMAL(18,2)) AS gross,
       CAST(CASE WHEN g.enrolled IS NULL THEN 0 ELSE g.discounts END AS DECIMAL(18,2))
           AS discounts,
       CAST(CASE WHEN g.enrolled IS NULL THEN 0 ELSE g.net END AS DECIMAL(18,2)) AS net
FROM activities a LEFT JOIN g ON g.activity_id = a.activity_id
