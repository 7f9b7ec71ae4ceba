SELECT batch_start, printf('user_%05d', batch_start + position) AS user_id, reply_id,
       CASE WHEN json_type(item, 'full_name') = 'VARCHAR' THEN item ->> 'full_name' END AS full_name,
       CASE WHEN json_type(item, 'age') = 'BIGINT' OR regexp_full_match(item ->> 'age', '\d+')
            THEN try_cast(item ->> 'age' AS INT) END AS age,
       CASE WHEN json_type(item, 'gender') = 'VARCHAR' THEN item ->> 'gender' END AS gender,
       CASE WHEN json_type(item, 'location') = 'VARCHAR' THEN item ->> 'location' END AS location,
       CASE WHEN json_type(item, 'ethnicity') = 'VARCHAR' THEN item ->> 'ethnicity' END AS ethnicity,
       average_income
FROM (${_elements})
JOIN (${normalize_persona_statistics}) USING (reply_id, position)
WHERE stage = 'personas' AND is_latest AND position < batch_n
