WITH objects AS (SELECT *, count(*) OVER (PARTITION BY stage) AS total_rows FROM (${_elements}) WHERE is_object)
SELECT stage, field, total_rows,
       count(*) FILTER (json_type(item, '/' || replace(replace(field, '~', '~0'), '/', '~1')) <> 'NULL') AS filled_rows,
       count(DISTINCT reply_id) AS replies
FROM (SELECT *, unnest(json_keys(item)) AS field FROM objects)
GROUP BY ALL
