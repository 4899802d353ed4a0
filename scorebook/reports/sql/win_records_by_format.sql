WITH sides AS (
    SELECT *, unnest([team_1, team_2]) AS team,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001' THEN try_cast(date AS DATE) END AS day
    FROM stored_matches
    WHERE outcome_result IS NULL AND NOT contains(coalesce(outcome_method, ''), 'D/L')
),
levels AS (
    SELECT 'year' AS level, gender, team, match_type, year(day)::INT AS year, outcome_winner FROM sides
    UNION ALL SELECT 'format', gender, team, match_type, NULL, outcome_winner FROM sides
    UNION ALL SELECT 'team', gender, team, NULL, NULL, outcome_winner FROM sides
)
SELECT level, gender, team, match_type, year,
    count(*) AS total_matches,
    count(*) FILTER (outcome_winner = team) AS total_wins,
    ((20000 * total_wins + total_matches) // (2 * total_matches)) / 100 AS win_percentage
FROM levels
GROUP BY level, gender, team, match_type, year
