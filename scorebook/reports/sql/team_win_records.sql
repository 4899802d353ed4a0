WITH sides AS (
    SELECT *, unnest([team_1, team_2]) AS team,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001' THEN try_cast(date AS DATE) END AS day
    FROM stored_matches
    WHERE outcome_result IS NULL AND NOT contains(coalesce(outcome_method, ''), 'D/L')
)
SELECT year(day)::INT AS year, gender, team,
    count(*) AS total_matches,
    count(*) FILTER (outcome_winner = team) AS total_wins,
    ((20000 * total_wins + total_matches) // (2 * total_matches)) / 100 AS win_percentage
FROM sides
GROUP BY 1, 2, 3
ORDER BY year DESC NULLS LAST, gender, win_percentage DESC, team
