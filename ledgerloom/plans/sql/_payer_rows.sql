-- Ledger rows with the first long word of their text that is a name.
SELECT *,
       list_filter(
           regexp_extract_all(regexp_replace(text, '^(POS|DD)', ''), '[A-Z]+'),
           lambda word: length(word) >= 5 AND word NOT IN ('CREDIT', 'PAYROLL', 'SALARY', 'WAGES', 'REFUND')
       )[1] AS payer
FROM (${_rows})
