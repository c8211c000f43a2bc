-- The published weekly schedule.
SELECT * FROM {{published_schedule}}
