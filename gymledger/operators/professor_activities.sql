-- Every professor with each distinct existing activity they teach.
SELECT p.professor_id, p.professor_name, x.activity_id, x.activity_name
FROM professors p
LEFT JOIN (SELECT DISTINCT t.professor_id, t.activity_id, a.activity_name
           FROM teaching t JOIN activities a ON a.activity_id = t.activity_id) x
       ON x.professor_id = p.professor_id
