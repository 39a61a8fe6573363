-- uses: prices.checked_price_lines
SELECT file_id, stop_line_no, reason, bool_or(reason IS NOT NULL) OVER () AS first_failed,
    if(first_failed, 0, records) AS records_after_first, records AS records_at_end
FROM (
    SELECT file_id, min(line_no) FILTER (reason IS NOT NULL) AS stop_line_no,
        arg_min(reason, line_no) FILTER (reason IS NOT NULL) AS reason,
        2 * count(line_no) FILTER (reason IS NULL) AS records
    FROM (SELECT DISTINCT file_id FROM price_lines) LEFT JOIN checked_price_lines USING (file_id)
    GROUP BY file_id
)
