SELECT txn_id, user_id, amount, description_raw, persona_no IS NOT NULL AS has_persona
FROM (${_rows}) LEFT JOIN (${_current_personas}) USING (user_id)
WHERE amount > 0 AND regexp_matches(text, 'PAYROLL|SALARY|WAGES')
  AND coalesce(len(list_filter(employer_words, lambda word: contains(text, word))), 0) = 0
