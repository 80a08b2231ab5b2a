WITH entries AS (SELECT id, term, count(*) OVER (PARTITION BY term) AS own_docs FROM {{doc_term_matrix}})
SELECT a.term AS term_a, b.term AS term_b, count(*) AS docs,
    count(*) * (SELECT count(DISTINCT id) FROM entries) / (a.own_docs * b.own_docs) AS lift
FROM entries AS a JOIN entries AS b ON a.id = b.id AND a.term < b.term
GROUP BY a.term, b.term, a.own_docs, b.own_docs
HAVING count(*) > 10
