WITH pattern AS (SELECT '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+' AS word),
docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), word) AS words
    FROM documents, pattern),
items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), word) AS words
    FROM benchmark, pattern),
windows AS (
    SELECT item_id, least(len(words), 10) AS width, unnest(
        [array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM items WHERE len(words) > 0),
probes AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(first, first + width)) AS word
    FROM probes JOIN windows USING (width, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
