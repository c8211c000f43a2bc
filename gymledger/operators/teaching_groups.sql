-- Connected components of the professor-activity teaching graph, per activity.
WITH RECURSIVE edges AS (
  SELECT DISTINCT t.professor_id, t.activity_id FROM teaching t
  WHERE EXISTS (SELECT 1 FROM professors p WHERE p.professor_id = t.professor_id)
    AND EXISTS (SELECT 1 FROM activities a WHERE a.activity_id = t.activity_id)),
linked AS (
  SELECT DISTINCT x.activity_id AS a, y.activity_id AS b
  FROM edges x JOIN edges y ON x.professor_id = y.professor_id),
reach(a, b) AS (
  SELECT a, b FROM linked
  UNION
  SELECT r.a, l.b FROM reach r JOIN linked l ON r.b = l.a),
groups AS (SELECT a AS activity_id, min(b) AS group_id FROM reach GROUP BY a),
sizes AS (
  SELECT g.group_id, count(DISTINCT g.activity_id) AS group_activities,
         count(DISTINCT e.professor_id) AS group_professors
  FROM groups g JOIN edges e ON e.activity_id = g.activity_id GROUP BY g.group_id)
SELECT g.activity_id, g.group_id, CAST(s.group_activities AS BIGINT) AS group_activities,
       CAST(s.group_professors AS BIGINT) AS group_professors
FROM groups g JOIN sizes s USING (group_id)
