WITH steps AS (
    SELECT txn_id, text, regexp_replace(text, 'REF([:/][A-Z0-9]+|[0-9][A-Z0-9]*)', ' ', 'g') AS uncoded,
           regexp_extract_all(regexp_replace(regexp_replace(uncoded, 'WK[0-9]{1,2}', ' ', 'g'), '^(POS|DD)', '\1 '),
               '[A-Z]+') AS words,
           ['FPS', 'BACS', 'POS', 'DD', 'SO', 'ATM', 'CHQ', 'CASH'] AS channels,
           ['Faster payment', 'Bank transfer', 'Card payment', 'Direct debit', 'Standing order', 'Cash machine',
               'Cheque', 'Cash'] AS wordings
    FROM (${_rows})
),
parts AS (
    SELECT *, list_filter(words, lambda word: list_contains(channels, word))[1] AS channel,
           list_filter(words, lambda word: NOT list_contains(channels || ['DEP', 'CREDIT', 'FROM', 'TO'], word)) AS name
    FROM steps
)
SELECT txn_id, channel, nullif(array_to_string(name, ' '), '') AS payer_text,
       nullif(ltrim(regexp_extract(text, 'REF([:/][A-Z0-9]+|[0-9][A-Z0-9]*)', 1), ':/'), '') AS reference,
       try_cast(regexp_extract(uncoded, 'WK([0-9]{1,2})', 1) AS INT) AS week,
       nullif(concat_ws(
           ': ', wordings[list_position(channels, channel)],
           nullif(array_to_string(list_transform(name, lambda word: word[1] || lower(word[2:])), ' '), '')
       ), '') AS description_cleaned
FROM parts
