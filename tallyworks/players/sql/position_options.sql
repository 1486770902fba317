-- Every team position that is neither null nor empty.
SELECT team_position AS position FROM players WHERE length(team_position) > 0 GROUP BY ALL
ORDER BY position
