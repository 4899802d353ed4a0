WITH progress AS (
    SELECT match_id, innings_number, batter, innings_id,
        (sum(runs_batter) OVER so_far)::BIGINT AS score,
        count(*) FILTER (coalesce(extras_wides, 0) <= 0) OVER so_far AS balls_faced
    FROM stored_innings
    WINDOW so_far AS (PARTITION BY match_id, innings_number, batter ORDER BY innings_id)
)
SELECT match_id, innings_number, batter, milestone, innings_id AS reached_innings_id, score, balls_faced
FROM (SELECT *, unnest([50, 100]) AS milestone FROM progress)
WHERE score >= milestone
QUALIFY row_number() OVER (PARTITION BY match_id, innings_number, batter, milestone ORDER BY innings_id) = 1
