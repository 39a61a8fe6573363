-- The data lines of the price files, with their fields, their prices and any reason to refuse them.
SELECT file_id, line_no, line_text,
    [regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR f IN split(line_text, ',')]
        AS fields,
    [
        if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?'),
            try_cast(rtrim(f, 'dDfF') AS DOUBLE), NULL)
        FOR f IN fields[2:3]
    ] AS prices,
    CASE
        WHEN len(fields) < 3 THEN 'short_line'
        WHEN isfinite(prices[1]) IS NOT true THEN 'bad_first_price'
        WHEN isfinite(prices[2]) IS NOT true THEN 'bad_second_price'
    END AS reason
FROM price_lines
WHERE line_no != 1
