-- uses: prices.checked_price_lines
SELECT file_id, line_no, reason, line_text FROM checked_price_lines WHERE reason IS NOT NULL
