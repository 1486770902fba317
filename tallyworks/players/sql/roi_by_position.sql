-- Market value per rating point in each position that is listed at least thirty times.
SELECT
    trim(piece, ' ' || chr(160)) AS position,
    count(value_eur) AS player_count,
    round(CAST(avg(value_eur / overall) AS DECIMAL(38, 9)), 0)::DOUBLE
        AS avg_value_per_overall_point
FROM (SELECT *, unnest(split(player_positions, ',')) AS piece FROM players)
WHERE overall > 0
GROUP BY ALL
HAVING player_count >= 30
ORDER BY avg_value_per_overall_point DESC, position
