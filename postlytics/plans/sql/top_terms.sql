SELECT (row_number() OVER (ORDER BY cnt DESC, term))::INTEGER AS rank, term, cnt
FROM {{term_frequencies}}
QUALIFY rank <= 20
