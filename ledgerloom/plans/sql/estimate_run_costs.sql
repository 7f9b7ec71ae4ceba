WITH runs AS (
    SELECT run_id, unnest(['personas', 'transactions']) AS stage, coalesce(model, 'gpt-4') AS model,
           num_users, months, batch_size, coalesce(max_tokens, 4096) AS per_call,
           coalesce(num_users > 0 AND months > 0 AND batch_size > 0 AND per_call > 0, false) AS valid
    FROM run_settings
)
SELECT run_id, stage, model, valid,
       CASE WHEN NOT valid THEN NULL WHEN stage = 'personas' THEN floor(num_users / batch_size * per_call)::BIGINT
            ELSE num_users * months * per_call END AS tokens,
       tokens / 1000 * usd_per_1k::DOUBLE AS cost_usd,
       CASE WHEN NOT valid THEN NULL WHEN stage = 'personas' THEN ceil(num_users / batch_size)::BIGINT
            ELSE num_users END AS actual_calls
FROM runs LEFT JOIN model_prices USING (model)
