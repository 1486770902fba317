-- The twenty leagues of at least 100 paid players that pay most per rating point.
SELECT
    league_name,
    count(*) AS player_count,
    round(CAST(avg(overall) AS DECIMAL(38, 9)), 1)::DOUBLE AS avg_overall,
    round(CAST(avg(wage_eur) AS DECIMAL(38, 9)), 0)::DOUBLE AS avg_wage_eur,
    round(TRY_CAST(avg(wage_eur) / avg(overall) AS DECIMAL(38, 9)), 0)::DOUBLE
        AS wage_per_overall_point
FROM players
WHERE wage_eur IS NOT NULL
GROUP BY league_name
HAVING count(league_name) >= 100
ORDER BY wage_per_overall_point DESC, league_name
LIMIT 20
