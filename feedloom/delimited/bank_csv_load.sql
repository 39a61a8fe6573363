-- uses: delimited.bank_rows
SELECT file_id, line_no, try_cast(whole[1] AS BIGINT) AS acct, try_cast(whole[2] AS INTEGER) AS age,
    cells[3] AS job, try_cast(numbers[4] AS DOUBLE) AS bal, try_cast(whole[5] AS INTEGER) AS visits,
    cells[6] AS note
FROM (
    SELECT *, [regexp_extract(cell, '^[+-]?\d+$') FOR cell IN cells] AS whole,
        [regexp_extract(cell, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') FOR cell IN cells]
            AS numbers
    FROM bank_rows
    WHERE line_no != 1 AND len(cells) = 6
)
WHERE (cells[1] IS NULL OR acct IS NOT NULL) AND (cells[2] IS NULL OR age IS NOT NULL)
    AND (cells[4] IS NULL OR isfinite(bal)) AND (cells[5] IS NULL OR visits IS NOT NULL)
