-- Bills of rank <= 5 by total_due within each stored member_type (SQL rank).
WITH bills AS {{member_bills}},
r AS (SELECT member_type, CAST(rank() OVER (PARTITION BY member_type ORDER BY total_due DESC)
             AS INTEGER) AS rank, member_id, total_due
      FROM bills WHERE total_due IS NOT NULL AND member_type IS NOT NULL)
SELECT * FROM r WHERE rank <= 5
