-- The 200 most promising strikers with a potential from 70 and a value up to two million.
SELECT
    short_name, age, club_name, league_name, team_position, overall, potential, value_eur, wage_eur
FROM players
WHERE team_position = 'ST' AND potential >= 70 AND value_eur <= 2000000
ORDER BY potential DESC, value_eur, short_name, age, club_name, league_name, overall, wage_eur
LIMIT 200
