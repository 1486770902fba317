-- Mean rating, value and wage per listed position.
SELECT
    trim(piece, ' ' || chr(160)) AS position,
    count(*) AS player_count,
    round(CAST(avg(overall) AS DECIMAL(38, 9)), 1)::DOUBLE AS avg_overall,
    round(CAST(avg(value_eur) AS DECIMAL(38, 9)), 0)::DOUBLE AS avg_value_eur,
    round(CAST(avg(wage_eur) AS DECIMAL(38, 9)), 0)::DOUBLE AS avg_wage_eur
FROM (SELECT *, unnest(split(player_positions, ',')) AS piece FROM players)
WHERE value_eur IS NOT NULL
GROUP BY ALL
ORDER BY avg_value_eur DESC, position
