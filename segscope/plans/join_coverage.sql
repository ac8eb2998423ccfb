WITH lines AS (
  SELECT v.customer_id, p.customer_id IS NOT NULL AS has_profile
  FROM viewing_activity v LEFT JOIN customer_profile p ON v.customer_id = p.customer_id
)
SELECT 'behaviour_lines' AS measure, CAST(count(*) AS BIGINT) AS value FROM lines
UNION ALL SELECT 'null_key_lines', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM lines
UNION ALL SELECT 'matched_lines', CAST(count(*) FILTER (WHERE has_profile) AS BIGINT) FROM lines
UNION ALL SELECT 'unmatched_lines', CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT has_profile) AS BIGINT) FROM lines
UNION ALL SELECT 'unmatched_behaviour_customers', CAST(count(DISTINCT customer_id) FILTER (WHERE NOT has_profile) AS BIGINT) FROM lines
UNION ALL SELECT 'unmatched_profiles', CAST(count(*) AS BIGINT) FROM customer_profile p
  WHERE NOT EXISTS (SELECT 1 FROM viewing_activity v WHERE v.customer_id = p.customer_id)
