WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
worded AS (
    SELECT side, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, words[first:first + 9] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS first
          FROM worded WHERE side = 'item' AND len(words) > 0)
),
ahead AS (
    SELECT doc_id, first,
           list(word) OVER (PARTITION BY doc_id ORDER BY first
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM (SELECT id AS doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS first
          FROM worded WHERE side = 'document')
),
phrases AS (
    SELECT doc_id, first, width, ten[1:width] AS phrase
    FROM ahead, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + width)) AS word
          FROM phrases JOIN windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(n_hit, 0) > 0 AS contaminated
FROM worded LEFT JOIN hits ON hits.doc_id = worded.id
WHERE side = 'document'
