WITH parsed AS (
    SELECT *, try_cast(outcome_by AS JSON) AS margins, unnest(['runs', 'wickets']) AS unit
    FROM stored_matches
    WHERE outcome_winner IS NOT NULL
),
victories AS (
    SELECT *, try_cast(json_extract_string(margins, unit) AS BIGINT) AS margin
    FROM parsed
    WHERE json_type(margins, '$.innings') IS NULL AND json_type(margins, '$.' || unit) IN ('BIGINT', 'UBIGINT')
)
SELECT gender, match_type, unit,
    row_number() OVER (PARTITION BY gender, match_type, unit ORDER BY margin DESC, match_id)::INT AS place,
    match_id, outcome_winner AS winner, margin
FROM victories
WHERE margin IS NOT NULL
QUALIFY place <= 10
