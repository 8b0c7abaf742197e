WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS words
        FROM pieces, range(1, 5) widths (width))
    GROUP BY ALL),
candidates AS (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 30),
weakest AS (
    SELECT c.lang, c.words, a, head.f AS l, tail.f AS r, (2000000 * a::HUGEINT // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1),
inside AS (
    SELECT lang, a AS around, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS part
    FROM candidates, range(2, 4) widths (width)
    WHERE width < len(words)),
kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM weakest w
    WHERE NOT EXISTS (FROM inside i WHERE i.lang = w.lang AND i.part = w.words AND 100 * around >= 80 * w.a))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000
