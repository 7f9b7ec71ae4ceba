WITH labels AS (
    SELECT name AS file_name, record_no,
           lower(cells[list_position(header, 'is_income')]) AS income_text,
           cells[list_position(header, 'risk_flag')] AS risk_flag,
           cells[list_position(header, 'source_type')] AS source_type
    FROM (
        SELECT name, header, generate_subscripts(records, 1) AS record_no, unnest(records) AS cells
        FROM (${_ledger_csv_files})
    )
),
typed AS (
    SELECT file_name, record_no, user_id,
           CASE WHEN regexp_full_match("timestamp",
               '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN make_timestamp(epoch_us(try_cast("timestamp" AS TIMESTAMPTZ))) END AS "timestamp",
           CASE WHEN regexp_full_match(amount, '[+-]?\d+(\.\d+)?') THEN try_cast(amount AS DECIMAL(18, 2)) END
               AS amount,
           currency, CASE income_text WHEN 'true' THEN true WHEN 'false' THEN false END AS is_income, risk_flag,
           source_type
    FROM (${export_statements}) JOIN labels USING (file_name, record_no)
)
SELECT *,
       CASE WHEN user_id IS NULL THEN 'no_user' WHEN "timestamp" IS NULL THEN 'bad_timestamp'
            WHEN amount IS NULL THEN 'bad_amount' ELSE 'loaded' END AS outcome,
       CASE WHEN outcome = 'loaded' THEN date_trunc('month', "timestamp")::DATE END AS month
FROM typed
