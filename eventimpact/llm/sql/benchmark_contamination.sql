WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), passages AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM worded
    JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT d.id, len(list_distinct(flatten(list(range(d.first, d.first + d.width))))) AS n_hit,
        list_sort(list_distinct(list(b.id::VARCHAR))) AS items
    FROM passages d
    JOIN passages b ON b.passage = d.passage AND b.is_item AND NOT d.is_item
    GROUP BY d.id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(h.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * h.n_hit >= len(words), false) AS contaminated
FROM worded
LEFT JOIN hits h USING (id)
WHERE NOT is_item
