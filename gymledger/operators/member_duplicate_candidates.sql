-- Member ids sharing an e-mail address up to case and surrounding blanks.
WITH k AS (SELECT DISTINCT member_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm
           FROM members),
g AS (SELECT email_norm, count(DISTINCT member_id) AS group_size, min(member_id) AS first_member_id
      FROM k WHERE email_norm IS NOT NULL AND email_norm <> '' GROUP BY email_norm
      HAVING count(DISTINCT member_id) >= 2)
SELECT g.email_norm, k.member_id, g.group_size::BIGINT AS group_size, g.first_member_id
FROM k JOIN g ON g.email_norm = k.email_norm
