-- For each document, its words that lie in a window of ten words of a benchmark item, and those items.
WITH document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), item_words AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 10) AS width
    FROM benchmark WHERE len(words) > 0
), item_windows AS (
    SELECT item_id, width, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM item_words
), document_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_words)) AS width FROM document_words)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
        FROM document_windows JOIN item_windows USING (width, run)
    )
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
