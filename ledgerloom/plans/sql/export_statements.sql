SELECT name AS file_name, record_no,
       cells[list_position(header, 'timestamp')] AS "timestamp",
       cells[list_position(header, 'amount')] AS amount,
       cells[list_position(header, 'transaction_type')] AS transaction_type,
       cells[list_position(header, 'currency')] AS currency,
       cells[list_position(header, 'description_raw')] AS description_raw,
       cells[list_position(header, 'user_id')] AS user_id
FROM (
    SELECT name, header, generate_subscripts(records, 1) AS record_no, unnest(records) AS cells
    FROM (${_ledger_csv_files})
    WHERE status = 'ok'
)
