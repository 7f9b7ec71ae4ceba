-- The header, records and status of each row of a relation `files(name, content, required)`.
WITH lines AS (
    SELECT name, required,
           (length(content) - length(replace(content, '"', ''))) % 2 = 1 AS unclosed,
           regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM files
),
cells AS (
    SELECT *,
           list_transform(lines, lambda line: list_transform(
               regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
               lambda cell: nullif(CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END,
                   '')
           )) AS grid
    FROM lines
)
SELECT name, grid[1] AS header, grid[2:] AS records,
       list_filter(required, lambda wanted: NOT list_contains(grid[1], wanted)) AS absent,
       CASE WHEN len(grid) = 0 THEN 'empty'
            WHEN unclosed OR list_max(list_transform(grid, lambda record: len(record))) > len(grid[1]) THEN 'malformed'
            WHEN len(absent) > 0 THEN 'missing_columns'
            ELSE 'ok' END AS status
FROM cells
