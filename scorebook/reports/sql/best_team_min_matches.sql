WITH sides AS (
    SELECT *, unnest([team_1, team_2]) AS team
    FROM stored_matches
    WHERE date BETWEEN '2019-01-01' AND '2019-12-31'
        AND outcome_result IS NULL AND NOT contains(coalesce(outcome_method, ''), 'D/L')
)
SELECT gender, team,
    count(*) AS total_matches,
    count(*) FILTER (outcome_winner = team) AS total_wins,
    ((20000 * total_wins + total_matches) // (2 * total_matches)) / 100 AS win_percentage
FROM sides
GROUP BY gender, team
HAVING count(*) >= 2
QUALIFY row_number() OVER (PARTITION BY gender ORDER BY total_wins / total_matches DESC, team) = 1
ORDER BY gender
