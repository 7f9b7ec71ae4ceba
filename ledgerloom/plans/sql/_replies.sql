-- Each reply once, unfenced and sorted. DuckDB accepts trailing commas, NaN and Infinity, so they are ruled out here.
WITH logged AS (
    SELECT DISTINCT 'personas' AS stage, * FROM persona_replies
    UNION ALL BY NAME
    SELECT DISTINCT 'transactions' AS stage, * FROM ledger_replies
),
unfenced AS (
    SELECT *,
           regexp_replace(
               regexp_replace(coalesce(content, ''), '^[\s\v\x{85}\pZ]*(```(json)?)?[\s\v\x{85}\pZ]*', ''),
               '[\s\v\x{85}\pZ]*`*[\s\v\x{85}\pZ]*$', ''
           ) AS text
    FROM logged
),
triaged AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN 'call_error'
                WHEN text = '' THEN 'empty'
                WHEN NOT json_valid(text) THEN 'bad_json'
                WHEN regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
                    THEN 'bad_json'
                WHEN NOT starts_with(text, '[') THEN 'not_array'
                ELSE 'ok' END AS status
    FROM unfenced
),
split AS (SELECT *, json_extract(CASE WHEN status = 'ok' THEN text END, '$[*]') AS items FROM triaged)
SELECT *,
       len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) AS objects,
       status = 'ok' AND row_number() OVER (
           PARTITION BY stage, batch_start, user_id, status ORDER BY completed_at DESC, reply_id DESC
       ) = 1 AS is_latest
FROM split
