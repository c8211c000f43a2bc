-- Per activity: joins, leaves, effective ones and enrolled pairs before and after.
WITH r AS {{replayed_changes}},
mv AS (SELECT activity_id, count(*) FILTER (WHERE is_join) AS joins,
              count(*) FILTER (WHERE is_leave) AS leaves,
              count(*) FILTER (WHERE effective AND is_join) AS effective_joins,
              count(*) FILTER (WHERE effective AND is_leave) AS effective_leaves
       FROM r GROUP BY 1),
st AS (SELECT activity_id, count(DISTINCT member_id) AS start_enrolled FROM enrollments GROUP BY 1),
en AS (SELECT activity_id, count(*) AS end_enrolled FROM {{merged_enrollments}} GROUP BY 1),
ids AS (SELECT activity_id FROM mv UNION SELECT activity_id FROM st UNION SELECT activity_id FROM en)
SELECT ids.activity_id, coalesce(joins, 0)::BIGINT AS joins, coalesce(leaves, 0)::BIGINT AS leaves,
       coalesce(effective_joins, 0)::BIGINT AS effective_joins,
       coalesce(effective_leaves, 0)::BIGINT AS effective_leaves,
       coalesce(start_enrolled, 0)::BIGINT AS start_enrolled,
       coalesce(end_enrolled, 0)::BIGINT AS end_enrolled,
       (coalesce(end_enrolled, 0) - coalesce(start_enrolled, 0))::BIGINT AS net
FROM ids LEFT JOIN mv USING (activity_id) LEFT JOIN st USING (activity_id)
LEFT JOIN en USING (activity_id)
