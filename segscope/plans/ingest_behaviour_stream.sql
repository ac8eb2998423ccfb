SELECT * FROM viewing_activity
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_seq) = 1
