-- The twenty most valuable strikers.
SELECT short_name, age, club_name, league_name, overall, potential, value_eur, wage_eur
FROM players
WHERE team_position = 'ST'
ORDER BY value_eur DESC, short_name, age, club_name, league_name, overall, potential, wage_eur
LIMIT 20
