WITH legs AS (${_rows})
${_mutual_pairs}
