-- Enrollments after applying the change feed to the snapshot.
SELECT * FROM {{merged_enrollments}}
