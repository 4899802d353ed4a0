WITH sides AS (
    SELECT *, unnest(list_distinct([team_1, team_2])) AS team,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001' THEN try_cast(date AS DATE) END AS day
    FROM stored_matches
)
SELECT this.match_id, this.team,
    count(*) FILTER (this.day - past.day <= 365) AS played_365,
    count(*) FILTER (this.day - past.day <= 365 AND past.outcome_result IS NULL AND past.outcome_winner = this.team)
        AS won_365,
    min(this.day - past.day)::INT AS rest_days
FROM sides AS this
LEFT JOIN sides AS past ON past.gender = this.gender AND past.team = this.team AND past.day < this.day
WHERE this.day IS NOT NULL
GROUP BY this.match_id, this.team
