WITH planned AS (
    SELECT DISTINCT unnest(range(batch_start, batch_start + batch_n)) AS number, true AS planned FROM persona_replies
),
claimed AS (
    SELECT batch_start + position AS number, count(*) AS claims
    FROM (${_elements})
    WHERE stage = 'personas' AND is_latest AND is_object
    GROUP BY ALL
)
SELECT printf('user_%05d', number) AS user_id,
       CASE WHEN c.claims > 1 THEN 'collision' WHEN c.claims IS NULL THEN 'gap' ELSE 'unplanned' END AS problem,
       coalesce(c.claims, 0) AS claims
FROM planned p FULL JOIN claimed c USING (number)
WHERE c.claims IS DISTINCT FROM 1 OR p.planned IS NULL
