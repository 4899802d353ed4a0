WITH days AS (
    SELECT match_id, gender,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001' THEN try_cast(date AS DATE) END AS day
    FROM stored_matches
)
SELECT year(day)::INT AS year, gender, count(DISTINCT match_id) AS match_count, count(*) AS deliveries,
    sum(runs_total)::BIGINT AS runs, min(innings_id) AS min_innings_id, max(innings_id) AS max_innings_id
FROM stored_innings JOIN days USING (match_id)
GROUP BY ALL
