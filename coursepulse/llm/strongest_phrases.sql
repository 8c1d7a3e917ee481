-- The 2,000 strongest collocations of two or three words in each language of `documents`.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           string_split(trim(regexp_replace(unnest(string_split_regex(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
               '[ \t]+', ' ', 'g'), ' '), ' ') AS words
    FROM documents
), starts AS (
    SELECT lang, words, unnest(range(1, len(words) + 1)) AS i FROM pieces WHERE words <> ['']
), counts AS (
    SELECT lang, words[i:i + n - 1] AS phrase, n, count(*) AS f
    FROM starts, (VALUES (1), (2), (3)) AS sizes (n)
    WHERE i + n - 1 <= len(words)
    GROUP BY ALL
), cuts AS (
    SELECT c.lang, c.phrase, c.f AS a, k, l.f AS l, r.f AS r,
           1000000::HUGEINT * c.f * c.f // (l.f::HUGEINT * r.f) AS score
    FROM (SELECT *, unnest(range(1, n)) AS k FROM counts WHERE n > 1 AND f >= 10) AS c
    JOIN counts AS l ON l.lang = c.lang AND l.phrase = c.phrase[1:k]
    JOIN counts AS r ON r.lang = c.lang AND r.phrase = c.phrase[k + 1:]
), candidates AS (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), covering AS (
    SELECT lang, phrase, max(f) AS f
    FROM (SELECT lang, unnest([phrase[1:2], phrase[2:3]]) AS phrase, f FROM counts WHERE n = 3 AND f >= 10)
    GROUP BY ALL
), words AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE n = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(phrase, ' ')) AS rank,
       array_to_string(phrase, ' ') AS phrase, a, l, r, n, score::BIGINT AS score
FROM candidates
JOIN words USING (lang)
LEFT JOIN covering USING (lang, phrase)
WHERE covering.f IS NULL OR 100 * covering.f < 50 * a
QUALIFY rank <= 2000
