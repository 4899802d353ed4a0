WITH duties AS (
    SELECT DISTINCT match_id, official_name, role, season, unnest([team_1, team_2]) AS team
    FROM stored_officials JOIN stored_matches USING (match_id)
    WHERE official_name IS NOT NULL AND role IS NOT NULL
),
workloads AS (
    SELECT official_name, role, count(DISTINCT match_id) AS match_count, count(DISTINCT season) AS season_count
    FROM duties
    GROUP BY official_name, role
),
most_seen AS (
    SELECT official_name, role, team AS top_team, count(*) AS top_team_matches
    FROM duties
    GROUP BY official_name, role, team
    QUALIFY row_number() OVER (PARTITION BY official_name, role ORDER BY count(*) DESC, team) = 1
)
SELECT * FROM workloads JOIN most_seen USING (official_name, role)
