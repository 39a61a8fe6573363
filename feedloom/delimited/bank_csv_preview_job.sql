-- uses: delimited.bank_cells
WITH types AS (
    SELECT column_no, CASE
        WHEN count(cell) = 0 OR count(number) < count(cell) THEN 'string'
        WHEN NOT bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'double'
        WHEN count(try_cast(cell AS INTEGER)) = count(cell) THEN 'int'
        WHEN count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
        ELSE 'double'
    END AS data_type
    FROM bank_cells
    GROUP BY column_no
)
SELECT row_no, column_no, column_name, data_type,
    if(data_type = 'string', cell, NULL) AS text_value,
    if(data_type = 'string', NULL, number) AS number_value
FROM bank_cells JOIN types USING (column_no)
WHERE row_no <= 10
