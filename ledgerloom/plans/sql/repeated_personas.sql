SELECT persona_no, user_id, min(persona_no) OVER profile AS first_persona_no,
       arg_min(user_id, persona_no) OVER profile AS first_user_id, count(*) OVER profile AS copies
FROM personas
WHERE full_name IS NOT NULL OR persona_summary IS NOT NULL
WINDOW profile AS (PARTITION BY trim(lower(full_name), ' '), age, trim(lower(location), ' '),
    trim(lower(persona_summary), ' '))
QUALIFY copies > 1
