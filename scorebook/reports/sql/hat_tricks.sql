WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, bowler ORDER BY innings_id) AS number
    FROM stored_innings
    WHERE super_over IS NOT TRUE
),
taken AS (
    SELECT *, number - row_number() OVER (PARTITION BY match_id, bowler ORDER BY innings_id) AS streak
    FROM numbered
    WHERE wicket_type IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')
)
SELECT min(innings_id) AS first_innings_id, max(innings_id) AS last_innings_id, match_id, bowler, count(*) AS wickets
FROM taken
GROUP BY match_id, bowler, streak
HAVING count(*) >= 3
