WITH memberships AS (
    SELECT persona_no, 'all' AS dimension, 'all' AS text FROM personas
    UNION ALL
    SELECT persona_no, 'age_band',
           CASE WHEN age < 25 THEN 'under 25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
                WHEN age < 55 THEN '45-54' WHEN age >= 55 THEN '55+' END
    FROM personas
    UNION ALL
    SELECT persona_no, 'location', location FROM personas
    UNION ALL
    SELECT persona_no, 'occupation', unnest(CASE WHEN len(occupations) > 0 THEN occupations ELSE [''] END) FROM personas
)
SELECT dimension, coalesce(nullif(trim(lower(text), ' '), ''), '(unknown)') AS value,
       count(DISTINCT persona_no) AS personas,
       count(DISTINCT [trim(lower(full_name), ' '), age::VARCHAR, trim(lower(location), ' '),
           trim(lower(persona_summary), ' ')]) AS profiles,
       count(DISTINCT persona_no) / (SELECT count(*) FROM personas) AS share
FROM memberships JOIN personas USING (persona_no)
GROUP BY 1, 2
