-- uses: delimited.bank_cells
SELECT column_no, column_name, count(*) - count(cell) AS null_count, count(cell) AS value_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length,
    count(number) AS number_count, min(number) AS min_number, max(number) AS max_number,
    avg(number) AS mean_number
FROM bank_cells
GROUP BY ALL
