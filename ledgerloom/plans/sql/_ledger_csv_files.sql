-- The ledger files named *.csv, parsed.
WITH files AS (
    SELECT file_name AS name, content,
           ['timestamp', 'amount', 'transaction_type', 'currency', 'description_raw', 'user_id'] AS required
    FROM ledger_files
    WHERE ends_with(file_name, '.csv')
)
SELECT * FROM (${_csv_files})
