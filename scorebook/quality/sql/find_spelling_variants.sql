WITH labels AS (
    SELECT unnest(['team', 'team', 'gender', 'match_type', 'venue', 'event_name', 'toss_decision']) AS field,
        unnest([team_1, team_2, gender, match_type, venue, event_name, toss_decision]) AS spelling
    FROM stored_matches
),
spellings AS (
    SELECT field, spelling, count(*) AS uses FROM labels WHERE spelling IS NOT NULL GROUP BY field, spelling
)
SELECT *, first_value(spelling) OVER by_use AS usual_spelling, first_value(uses) OVER by_use AS usual_uses
FROM spellings
WINDOW by_use AS (PARTITION BY field, lower(regexp_replace(spelling, '\s', '', 'g')) ORDER BY uses DESC, spelling)
QUALIFY spelling <> usual_spelling
