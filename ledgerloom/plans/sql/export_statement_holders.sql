WITH files AS (
    SELECT file_path AS name, content, ['full_name', 'age', 'gender', 'location', 'ethnicity', 'user_id'] AS required
    FROM persona_files
)
SELECT name AS file_path, record_no,
       cells[list_position(header, 'full_name')] AS full_name,
       cells[list_position(header, 'age')] AS age,
       cells[list_position(header, 'gender')] AS gender,
       cells[list_position(header, 'location')] AS location,
       cells[list_position(header, 'ethnicity')] AS ethnicity,
       cells[list_position(header, 'user_id')] AS user_id
FROM (
    SELECT name, header, generate_subscripts(records, 1) AS record_no, unnest(records) AS cells
    FROM (${_csv_files})
    WHERE status = 'ok'
)
