WITH pairs AS (
    SELECT *, list_sort([batter, non_striker]) AS pair FROM stored_innings
),
changes AS (
    SELECT *, pair IS DISTINCT FROM lag(pair) OVER (PARTITION BY match_id, innings_number ORDER BY innings_id) AS is_new
    FROM pairs
),
numbered AS (
    SELECT *, (sum(is_new::INT) OVER so_far)::INT AS partnership_number, sum(runs_total) OVER so_far AS score
    FROM changes
    WINDOW so_far AS (PARTITION BY match_id, innings_number ORDER BY innings_id)
)
SELECT match_id, innings_number, partnership_number, pair[1] AS batter_a, pair[2] AS batter_b,
    sum(runs_total)::BIGINT AS runs,
    count(*) FILTER (coalesce(extras_wides, 0) <= 0 AND coalesce(extras_noballs, 0) <= 0) AS legal_balls,
    arg_max(score, innings_id)::BIGINT AS score_at_end,
    last(wicket_type ORDER BY innings_id) AS ended_by
FROM numbered
GROUP BY match_id, innings_number, partnership_number, pair
