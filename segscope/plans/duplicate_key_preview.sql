WITH joined AS (
  SELECT v.customer_id, v.row_seq
  FROM viewing_activity v JOIN customer_profile p ON v.customer_id = p.customer_id
),
repeated AS (
  SELECT customer_id, min(row_seq) AS first_row_seq FROM joined GROUP BY customer_id HAVING count(*) > 1
)
SELECT customer_id, first_row_seq, CAST(row_number() OVER (ORDER BY first_row_seq) AS INTEGER) AS position
FROM repeated ORDER BY first_row_seq LIMIT 10
