SELECT file_name, coalesce(f.status, 'ignored') AS status,
       CASE WHEN f.status = 'missing_columns' THEN array_to_string(absent, ',') END AS missing,
       CASE WHEN f.status = 'ok' THEN len(f.records) END AS records
FROM ledger_files LEFT JOIN (${_ledger_csv_files}) f ON name = file_name
