WITH split AS (
    SELECT is_item, id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, coalesce(text, '') AS text FROM documents
        UNION ALL SELECT true, item_id, coalesce(text, '') FROM benchmark
    )
), stretches AS (
    SELECT is_item, id, start, width, least(13, len(words)) AS own_width,
           array_to_string(words[start : start + width - 1], ' ') AS stretch
    FROM split,
         (SELECT DISTINCT least(13, len(words)) AS width FROM split WHERE is_item AND width > 0),
         unnest(range(1, len(words) - width + 2)) AS starts(start)
), hits AS (
    SELECT doc.id, count(DISTINCT word) AS n_hit,
           list_sort(list(DISTINCT item.id::VARCHAR)) AS items
    FROM stretches doc JOIN stretches item USING (stretch),
         unnest(range(doc.start, doc.start + doc.width)) AS covered(word)
    WHERE item.is_item AND item.width = item.own_width AND NOT doc.is_item
    GROUP BY doc.id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
