-- One row per data line and header column, with the cell's value if it is a number.
-- uses: delimited.bank_rows
SELECT row_no, column_no, names[column_no] AS column_name, cells[column_no] AS cell,
    if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) AS number
FROM (
    SELECT cells, (row_number() OVER (ORDER BY file_id, line_no))::INTEGER AS row_no, names,
        unnest(generate_series(1, len(names)))::INTEGER AS column_no
    FROM (SELECT *, arg_min(cells, file_id) FILTER (line_no = 1) OVER () AS names FROM bank_rows)
    WHERE line_no != 1
)
