-- Daily joins, leaves, late arrivals, distinct members and changes by channel.
WITH c AS (SELECT *, CAST(changed_at AS DATE) AS day FROM enrollment_changes
           QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1),
ch AS (SELECT day, map_from_entries(list((channel, n))) AS by_channel
       FROM (SELECT day, channel, count(*) AS n FROM c GROUP BY 1, 2) GROUP BY 1)
SELECT c.day, count(*) FILTER (WHERE action = 'join')::BIGINT AS joins,
       count(*) FILTER (WHERE action = 'leave')::BIGINT AS leaves,
       count(*) FILTER (WHERE received_at > changed_at + INTERVAL 24 HOURS)::BIGINT AS late,
       count(DISTINCT member_id)::BIGINT AS members, any_value(ch.by_channel) AS by_channel
FROM c JOIN ch USING (day) GROUP BY c.day
