-- Members whose bill differs before and after the replay of the change feed.
WITH merged AS {{merged_enrollments}},
b AS {{member_bills}},
a AS {{member_bills | enrollments=merged}}
SELECT b.member_id, b.n_activities AS n_before, a.n_activities AS n_after,
       b.total_due AS total_before, a.total_due AS total_after,
       CAST(a.total_due - b.total_due AS DECIMAL(18,2)) AS delta
FROM b JOIN a USING (member_id)
WHERE b.n_activities <> a.n_activities OR b.total_due IS DISTINCT FROM a.total_due
