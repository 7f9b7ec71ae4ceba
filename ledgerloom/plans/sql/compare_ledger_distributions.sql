WITH both_ledgers AS (SELECT 1 AS side, * FROM ledger UNION ALL BY NAME SELECT 2 AS side, * FROM seeded_ledger),
grouped AS (
    SELECT side, user_id, CASE WHEN currency = 'GBP' THEN amount END AS pounds,
           floor(epoch_us("timestamp") / 1e6) AS secs, floor(secs / 86400) AS day,
           unnest(['(all)', CASE WHEN source_type IS NULL THEN '(none)'
                                 WHEN list_contains(${_source_types}, source_type) THEN source_type
                                 ELSE '(other)' END]) AS kind
    FROM both_ledgers
),
observations AS (
    SELECT side, kind, unnest(['amount', 'date', 'time']) AS measure, unnest([pounds, day, secs - day * 86400]) AS v
    FROM grouped
    UNION ALL
    SELECT side, kind, 'gap', day - lag(day) OVER (PARTITION BY side, kind, user_id ORDER BY day)
    FROM (SELECT DISTINCT side, kind, user_id, day FROM grouped WHERE day IS NOT NULL)
),
differences AS (
    SELECT kind, measure,
           abs(count_if(side = 1) OVER so_far / nullif(count_if(side = 1) OVER whole, 0)
               - count_if(side = 2) OVER so_far / nullif(count_if(side = 2) OVER whole, 0)) AS d
    FROM observations
    WHERE v IS NOT NULL
    WINDOW whole AS (PARTITION BY kind, measure), so_far AS (PARTITION BY kind, measure ORDER BY v)
),
distances AS (
    SELECT kind, max(d) FILTER (measure = 'amount') AS amount_distance,
           max(d) FILTER (measure = 'date') AS date_distance, max(d) FILTER (measure = 'time') AS time_distance,
           max(d) FILTER (measure = 'gap') AS gap_distance
    FROM differences
    GROUP BY kind
),
sizes AS (
    SELECT kind, count_if(side = 1)::BIGINT AS model_txns, count_if(side = 2)::BIGINT AS seeded_txns,
           abs(model_txns / (SELECT nullif(count(*), 0) FROM ledger)
               - seeded_txns / (SELECT nullif(count(*), 0) FROM seeded_ledger)) AS gap
    FROM grouped
    GROUP BY kind
)
SELECT kind AS source_type, model_txns, seeded_txns,
       CASE WHEN kind = '(all)' THEN sum(gap) OVER () / 2 ELSE gap END AS mix_distance,
       amount_distance, date_distance, time_distance, gap_distance
FROM sizes LEFT JOIN distances USING (kind)
