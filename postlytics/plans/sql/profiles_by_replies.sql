SELECT *, rank() OVER (ORDER BY replies_received NULLS FIRST) AS rank
FROM {{account_profile}}
ORDER BY rank
