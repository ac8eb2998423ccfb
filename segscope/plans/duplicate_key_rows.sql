WITH joined AS (
  SELECT v.customer_id, v.row_seq, v.exported_at
  FROM viewing_activity v JOIN customer_profile p ON v.customer_id = p.customer_id
)
SELECT customer_id, row_seq, exported_at, lines_for_key
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS lines_for_key FROM joined)
WHERE lines_for_key > 1
