WITH credits AS (
    SELECT match_id, wicket_type, unnest(list_distinct(fielders)) AS fielder
    FROM stored_innings
    WHERE wicket_type IN ('caught', 'stumped', 'run out')
    UNION ALL
    SELECT match_id, 'caught', bowler FROM stored_innings WHERE wicket_type = 'caught and bowled'
)
SELECT fielder,
    count(*) FILTER (wicket_type = 'caught') AS catches,
    count(*) FILTER (wicket_type = 'stumped') AS stumpings,
    count(*) FILTER (wicket_type = 'run out') AS run_outs,
    max(in_match) AS best_match_credits
FROM (SELECT *, count(*) OVER (PARTITION BY fielder, match_id) AS in_match FROM credits WHERE fielder IS NOT NULL)
GROUP BY fielder
