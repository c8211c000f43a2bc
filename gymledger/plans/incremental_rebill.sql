-- Bills on the merged enrollments, equal to a full rebilling after the feed.
WITH merged AS {{merged_enrollments}}
SELECT * FROM {{member_bills | enrollments=merged}}
