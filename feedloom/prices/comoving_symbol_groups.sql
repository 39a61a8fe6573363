-- uses: prices.daily_closes
WITH RECURSIVE returns AS MATERIALIZED (
    SELECT this.symbol, this.close_date, this.close_price / last.close_price - 1 AS change
    FROM daily_closes AS this
    JOIN daily_closes AS last ON last.symbol = this.symbol AND last.close_date = this.close_date - 1
), links AS MATERIALIZED (
    SELECT one.symbol, other.symbol AS partner
    FROM returns AS one JOIN returns AS other USING (close_date)
    WHERE one.symbol != other.symbol
    GROUP BY ALL
    HAVING count(*) >= 40 AND corr(one.change, other.change) BETWEEN 0.8 AND 2
), reached AS (
    SELECT symbol, symbol AS member FROM daily_closes
    UNION
    SELECT reached.symbol, partner FROM reached JOIN links ON links.symbol = member
)
SELECT symbol, (SELECT count(*) FROM links WHERE links.symbol = reached.symbol) AS link_count,
    min(member) AS group_symbol, count(*) AS group_size
FROM reached
GROUP BY symbol
