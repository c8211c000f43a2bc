-- One row per change_id and broken rule of the change feed.
WITH r AS {{replayed_changes}},
f AS (
  SELECT change_id, 'duplicate_delivery' AS rule FROM enrollment_changes
  GROUP BY change_id HAVING count(*) > 1
  UNION ALL SELECT change_id, 'conflicting_duplicate' FROM
    (SELECT DISTINCT * FROM enrollment_changes) GROUP BY change_id HAVING count(*) > 1
  UNION ALL SELECT change_id, 'unknown_member' FROM enrollment_changes c
  WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = c.member_id)
  UNION ALL SELECT change_id, 'unknown_activity' FROM enrollment_changes c
  WHERE NOT EXISTS (SELECT 1 FROM activities a WHERE a.activity_id = c.activity_id)
  UNION ALL SELECT change_id, 'bad_action' FROM enrollment_changes
  WHERE action IS NULL OR action NOT IN ('join', 'leave')
  UNION ALL SELECT change_id, 'time_travel' FROM enrollment_changes WHERE received_at < changed_at
  UNION ALL SELECT change_id, 'late' FROM enrollment_changes
  WHERE received_at > changed_at + INTERVAL 24 HOURS
  UNION ALL SELECT change_id, CASE WHEN is_join THEN 'noop_join' ELSE 'noop_leave' END FROM r
  WHERE (is_join OR is_leave) AND NOT effective)
SELECT DISTINCT change_id, rule FROM f
