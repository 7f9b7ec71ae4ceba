SELECT request_id, coalesce(model, 'quillon-2') AS model, coalesce(temperature, 0.2) AS temperature,
       coalesce(max_tokens, 4096) AS max_tokens,
       '["' || sha256(prompt) || '"]' AS content, CASE WHEN prompt IS NULL THEN 'no prompt' END AS error
FROM (SELECT *, nullif(messages[-1].content, '') AS prompt FROM model_requests)
