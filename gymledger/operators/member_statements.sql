-- One statement per member: bill total and its charge lines by activity_id.
WITH bills AS ({{member_bills}}),
names AS (SELECT activity_id, activity_name FROM activities),
lines AS (
  SELECT c.member_id,
         list({'activity_id': c.activity_id, 'activity_name': n.activity_name,
               'extra_fee': c.extra_fee, 'discount': c.discount, 'charge': c.charge}
              ORDER BY c.activity_id) AS lines
  FROM ({{activity_charges}}) c JOIN names n USING (activity_id) GROUP BY c.member_id)
SELECT b.member_id, b.member_name, b.base_fee, b.total_due, coalesce(l.lines, []) AS lines
FROM bills b LEFT JOIN lines l USING (member_id)
