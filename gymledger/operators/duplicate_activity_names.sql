-- Activity names shared by several ids up to case and spacing.
WITH named AS (
  SELECT activity_id, extra_fee,
         lower(regexp_replace(trim(activity_name), '\s+', ' ', 'g')) AS name_norm
  FROM activities)
SELECT name_norm, CAST(count(DISTINCT activity_id) AS BIGINT) AS activities,
       list_sort(list(DISTINCT activity_id)) AS activity_ids,
       min(extra_fee) AS fee_min, max(extra_fee) AS fee_max
FROM named WHERE name_norm IS NOT NULL
GROUP BY name_norm HAVING count(DISTINCT activity_id) >= 2
