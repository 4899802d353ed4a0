WITH fielded AS (
    SELECT *, CASE WHEN team = team_1 THEN team_2 ELSE team_1 END AS fielding_team,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001' THEN try_cast(date AS DATE) END AS day
    FROM stored_innings JOIN stored_matches USING (match_id)
    WHERE team IN (team_1, team_2)
)
SELECT year(day)::INT AS year, gender, fielding_team, count(*) AS deliveries,
    coalesce(sum(extras_byes), 0)::BIGINT AS byes,
    coalesce(sum(extras_legbyes), 0)::BIGINT AS legbyes,
    coalesce(sum(extras_noballs), 0)::BIGINT AS noballs,
    coalesce(sum(extras_penalty), 0)::BIGINT AS penalty,
    coalesce(sum(extras_wides), 0)::BIGINT AS wides,
    100 * (byes + legbyes + noballs + penalty + wides) / deliveries AS extras_per_100
FROM fielded
GROUP BY 1, 2, 3
