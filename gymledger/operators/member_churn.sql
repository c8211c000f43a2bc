-- Members holding pairs at the start and none after the replay.
WITH r AS {{replayed_changes}},
b AS (SELECT member_id, count(DISTINCT activity_id) AS activities_before FROM enrollments
      WHERE member_id IN (SELECT member_id FROM members) GROUP BY 1),
l AS (SELECT member_id, arg_max(changed_at, (changed_at, change_id)) AS last_leave_at,
             arg_max(channel, (changed_at, change_id)) AS last_channel
      FROM r WHERE effective AND is_leave GROUP BY 1)
SELECT b.member_id, b.activities_before::BIGINT AS activities_before, l.last_leave_at,
       l.last_channel
FROM b LEFT JOIN l USING (member_id)
WHERE b.member_id NOT IN (SELECT member_id FROM {{merged_enrollments}})
