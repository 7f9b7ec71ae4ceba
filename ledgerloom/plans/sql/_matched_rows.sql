-- Ledger rows with their winning alias, found by trying every alias on every text.
WITH worded AS (SELECT *, regexp_replace(text, '[^A-Z]+', ' ', 'g') AS words FROM (${_rows})),
texts AS (SELECT DISTINCT words, replace(words, ' ', '') AS letters, ' ' || words || ' ' AS padded FROM worded),
winners AS (
    SELECT words, c.name AS party, c.source_type AS party_type, c.category AS party_category, c.mcc AS party_mcc
    FROM texts
    JOIN counterparties c
      ON CASE WHEN length(c.alias) >= 5 THEN contains(letters, c.alias) ELSE contains(padded, ' ' || c.alias || ' ') END
    QUALIFY row_number() OVER (PARTITION BY words ORDER BY c.priority, c.alias_id) = 1
)
SELECT * FROM worded LEFT JOIN winners USING (words)
