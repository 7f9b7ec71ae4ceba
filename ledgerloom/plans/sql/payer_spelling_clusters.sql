WITH RECURSIVE spellings AS (
    SELECT user_id, payer AS spelling, count(*) AS txns FROM (${_payer_rows}) WHERE payer IS NOT NULL GROUP BY ALL
),
links AS (
    SELECT user_id, a.spelling AS one, b.spelling AS other
    FROM spellings a JOIN spellings b USING (user_id)
    WHERE length(a.spelling) >= 7 AND length(b.spelling) >= 7
      AND (starts_with(a.spelling, b.spelling) OR starts_with(b.spelling, a.spelling)
          OR levenshtein(a.spelling, b.spelling) = 1)
),
reach AS (
    SELECT user_id, spelling, spelling AS member FROM spellings
    UNION
    SELECT r.user_id, r.spelling, l.other FROM reach r JOIN links l ON l.user_id = r.user_id AND l.one = r.member
)
SELECT s.user_id, s.spelling, s.txns, first(m.spelling ORDER BY m.txns DESC, m.spelling) AS canonical,
       count(*) AS cluster_size
FROM spellings s
JOIN reach r USING (user_id, spelling)
JOIN spellings m ON m.user_id = s.user_id AND m.spelling = r.member
GROUP BY ALL
