SELECT row_number() OVER (ORDER BY term) - 1 AS term_id, term
FROM (SELECT DISTINCT term FROM {{doc_term_matrix}})
