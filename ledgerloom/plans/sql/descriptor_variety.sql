SELECT user_id, party AS counterparty, count(*) AS txns, count(DISTINCT description_raw) AS spellings,
       count(DISTINCT regexp_replace(description_raw, '[0-9]', '', 'g')) AS patterns,
       txns >= 3 AND patterns = 1 AS too_uniform
FROM (${_matched_rows})
WHERE party IS NOT NULL
GROUP BY user_id, party
