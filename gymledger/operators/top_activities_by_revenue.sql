-- The ten activities with the largest net extras; ties by activity_id.
WITH l AS {{charge_lines}},
g AS (SELECT activity_id, count(*) AS enrolled, sum(extra_fee - discount) AS net
      FROM l GROUP BY activity_id),
r AS (SELECT a.activity_id, a.activity_name,
             CAST(coalesce(g.net, 0) AS DECIMAL(18,2)) AS net,
             coalesce(g.enrolled, 0)::BIGINT AS enrolled
      FROM activities a LEFT JOIN g ON g.activity_id = a.activity_id)
SELECT CAST(row_number() OVER (ORDER BY net DESC, activity_id) AS INTEGER) AS rank,
       activity_id, activity_name, net, enrolled
FROM r QUALIFY rank <= 10
