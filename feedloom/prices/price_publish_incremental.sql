-- uses: prices.checked_price_lines
SELECT file_id, (ntile(2) OVER (ORDER BY file_id))::INTEGER AS run_no,
    count(fields) AS data_lines, count(reason) AS bad_lines,
    2 * (data_lines - bad_lines) AS records_written
FROM price_lines LEFT JOIN checked_price_lines USING (file_id, line_no)
GROUP BY file_id
