-- Each user's latest persona, with the first word of each employer.
SELECT *,
       list_distinct(list_transform(
           coalesce(income_streams.employers_last_6_months, []) || coalesce(income_streams.formal_sources, []),
           lambda entry: nullif(regexp_extract(upper(entry), '[A-Z]+'), '')
       )) AS employer_words
FROM personas
QUALIFY persona_no = max(persona_no) OVER (PARTITION BY user_id)
