WITH phases AS (
    SELECT gender, match_type, team,
        CASE WHEN 5 * "over"::BIGINT < overs THEN 'opening'
            WHEN 5 * "over"::BIGINT >= 4 * overs::BIGINT THEN 'closing' ELSE 'middle' END AS phase,
        sum(runs_total)::BIGINT AS runs,
        count(*) FILTER (coalesce(extras_wides, 0) <= 0 AND coalesce(extras_noballs, 0) <= 0) AS legal_balls,
        count(*) FILTER (wicket_type NOT IN ('retired hurt', 'retired not out')) AS wickets
    FROM stored_innings JOIN stored_matches USING (match_id)
    WHERE super_over IS NOT TRUE AND overs IS NOT NULL
    GROUP BY ALL
)
SELECT *, 6 * runs / nullif(legal_balls, 0) AS run_rate,
    6 * sum(runs) OVER everyone / nullif(sum(legal_balls) OVER everyone, 0) AS par_rate
FROM phases
WINDOW everyone AS (PARTITION BY gender, match_type, phase)
