WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
worded AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
occurrences AS (
    SELECT lang, unnest([words[start:start + width - 1] FOR start IN range(1, len(words) - width + 2)]) AS words
    FROM worded, range(1, 6) AS widths(width)
),
languages AS (SELECT lang, sum(len(words))::BIGINT AS n FROM worded GROUP BY lang),
frequent AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS f
    FROM occurrences GROUP BY lang, words HAVING count(*) >= 100
),
cuts AS (
    SELECT lang, words, phrase, f AS a, unnest(range(1, len(words))) AS k
    FROM frequent AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM frequent AS longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND longer.f >= own.f
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))
),
weakest AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, rest.f AS r, n,
           (1000 * a::HUGEINT * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN languages ON languages.lang = cuts.lang
    JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[1:k]
    JOIN frequent AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
