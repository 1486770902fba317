-- Rating, potential and value from age 16 to 40.
SELECT
    age,
    count(*) AS player_count,
    round(CAST(avg(overall) AS DECIMAL(38, 9)), 1)::DOUBLE AS avg_overall,
    round(CAST(avg(potential) AS DECIMAL(38, 9)), 1)::DOUBLE AS avg_potential,
    round(CAST(avg(value_eur) AS DECIMAL(38, 9)), 0)::DOUBLE AS avg_value_eur
FROM players
WHERE age >= 16 AND age <= 40
GROUP BY age
ORDER BY age
