WITH numbers AS (
    SELECT reply_id, position,
           list_transform(
               ['average_monthly_income_in_gbp', 'monthly_income_variance_in_percent',
                   'monthly_income_standard_deviation_in_gbp',
                'average_monthly_income_gbp', 'monthly_income_variance_pct', 'monthly_income_std_dev_gbp'],
               lambda name: CASE WHEN json_type(item, '$.income_streams.' || name) = 'DOUBLE'
                                   OR regexp_full_match(item ->> ('$.income_streams.' || name), '[+-]?\d+(\.\d+)?')
                                 THEN (item ->> ('$.income_streams.' || name))::DOUBLE END
           ) AS n
    FROM (${_elements})
    WHERE stage = 'personas' AND is_object
)
SELECT reply_id, position,
       coalesce(n[1], n[4]) AS average_income, coalesce(n[2], n[5]) AS variance_percent,
       coalesce(n[3], n[6]) AS deviation,
       len(list_filter([1, 2, 3], lambda i: n[i] IS NULL AND n[i + 3] IS NOT NULL))::INT AS from_short,
       coalesce(n[1] <> n[4] OR n[2] <> n[5] OR n[3] <> n[6], false) AS conflict
FROM numbers
