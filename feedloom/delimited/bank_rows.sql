-- Every line that isn't blank, headers included, as a list of cells without quotes and escapes.
SELECT file_id, line_no, [
    nullif(if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')
    FOR field IN regexp_extract_all(line_text || ';', '("(?:\\"|[^"])*"|[^;]*);', 1)
] AS cells
FROM bank_lines
WHERE regexp_matches(line_text, '[^\x00-\x20]')
