-- Pairs held after the replay, dated from the snapshot or the last adding join.
WITH r AS {{replayed_changes}},
s AS (SELECT member_id, activity_id, min(enrolled_at) AS first_enrolled_at
      FROM enrollments GROUP BY 1, 2),
o AS (SELECT member_id, activity_id, arg_max(held_after, (changed_at, change_id)) AS held_at_end,
             bool_or(effective AND is_leave) AS was_removed,
             max(changed_at) FILTER (WHERE effective AND is_join) AS last_added_at
      FROM r GROUP BY 1, 2),
m AS (SELECT coalesce(s.member_id, o.member_id) AS member_id,
             coalesce(s.activity_id, o.activity_id) AS activity_id,
             coalesce(o.held_at_end, s.member_id IS NOT NULL) AS held,
             s.member_id IS NOT NULL AND NOT coalesce(o.was_removed, false) AS from_start,
             s.first_enrolled_at, o.last_added_at
      FROM s FULL OUTER JOIN o ON o.member_id = s.member_id AND o.activity_id = s.activity_id)
SELECT member_id, activity_id,
       CASE WHEN from_start THEN first_enrolled_at ELSE last_added_at END AS enrolled_at,
       NOT from_start AS from_change
FROM m WHERE held
