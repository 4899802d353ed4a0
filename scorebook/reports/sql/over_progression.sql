WITH bowled AS (
    SELECT match_id, innings_number, "over", sum(runs_total)::BIGINT AS runs,
        count(*) FILTER (wicket_type NOT IN ('retired hurt', 'retired not out')) AS wickets
    FROM stored_innings
    GROUP BY ALL
)
SELECT *,
    (sum(runs) OVER so_far)::BIGINT AS total_runs,
    (sum(wickets) OVER so_far)::BIGINT AS total_wickets,
    (sum(runs) OVER (so_far RANGE 4 PRECEDING))::BIGINT AS runs_last_5
FROM bowled
WINDOW so_far AS (PARTITION BY match_id, innings_number ORDER BY "over"::BIGINT)
