WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), places AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest(range(1, len(words) + 1)) AS place
    FROM pieces
), counts AS (
    SELECT lang, words[place:place + size - 1] AS words, count(*) AS a
    FROM places, range(1, 4) AS sizes(size)
    WHERE place + size - 1 <= len(places.words)
    GROUP BY 1, 2
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM counts WHERE a >= 10
), scored AS (
    SELECT cuts.*, head.a AS l, rest.a AS r, (1000000::HUGEINT * cuts.a * cuts.a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
), inner_pairs AS (
    SELECT lang, words[k:k + 1] AS words, max(a) AS longer FROM cuts WHERE len(cuts.words) = 3 GROUP BY 1, 2
), sizes AS (
    SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
    array_to_string(words, ' ') AS phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang) LEFT JOIN inner_pairs USING (lang, words)
WHERE 100 * coalesce(longer, 0) < 50 * a
QUALIFY rank <= 2000
