-- Where each document names a licence in so many words.
WITH words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS w
    FROM documents
), labelled AS (
    SELECT doc_id, list_transform(range(1, len(w) + 1), lambda i: CASE
        WHEN w[i] = 'mit' AND w[i + 1] = 'license' THEN 'mit'
        WHEN w[i] = 'apache' AND w[i + 1] = 'license' THEN 'apache'
        WHEN w[i] = 'general' AND w[i + 1] = 'public' AND w[i + 2] = 'license' THEN 'gpl'
    END) AS labels
    FROM words
), places AS (
    SELECT *, list_filter(range(len(labels)), lambda i: labels[i + 1] IS NOT NULL) AS starts FROM labelled
)
SELECT
    doc_id,
    len(labels) AS n_words,
    len(starts) AS n_base,
    list_min(starts) AS first_word,
    list_max(starts) AS last_word,
    coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM places
