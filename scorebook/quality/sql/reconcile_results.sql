WITH scores AS (
    SELECT match_id,
        (sum(runs_total) FILTER (innings_number = 1))::BIGINT AS first_runs,
        (sum(runs_total) FILTER (innings_number = 2))::BIGINT AS second_runs,
        arg_min(team, innings_id) FILTER (innings_number = 1) AS first_team,
        arg_min(team, innings_id) FILTER (innings_number = 2) AS second_team
    FROM stored_innings
    GROUP BY match_id
    HAVING list_sort(list(DISTINCT innings_number)) = [1, 2]
),
recorded AS (
    SELECT match_id, outcome_winner, json_extract(try_cast(outcome_by AS JSON), '$.runs')::VARCHAR AS margin
    FROM stored_matches
    WHERE outcome_winner IS NOT NULL AND outcome_result IS NULL AND outcome_method IS NULL
)
SELECT match_id, first_runs, second_runs,
    CASE WHEN first_runs > second_runs THEN first_team WHEN second_runs > first_runs THEN second_team END
        AS derived_winner,
    CASE WHEN derived_winner IS DISTINCT FROM outcome_winner THEN 'wrong_winner'
        WHEN first_runs > second_runs AND margin IS DISTINCT FROM (first_runs - second_runs)::VARCHAR
            THEN 'wrong_margin'
        ELSE 'ok'
    END AS verdict
FROM scores JOIN recorded USING (match_id)
