WITH first_line AS (
  SELECT * FROM viewing_activity v
  WHERE v.customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY v.customer_id ORDER BY v.row_seq) = 1
),
kept AS (
  SELECT f.customer_id,
    CASE WHEN isnan(CAST(f.hours_month AS DOUBLE)) OR isinf(CAST(f.hours_month AS DOUBLE)) THEN NULL ELSE CAST(f.hours_month AS DOUBLE) END AS hours_month,
    CASE WHEN isnan(CASE WHEN regexp_full_match(trim(f.spend_month, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f.spend_month, ' ' || chr(9)) AS DOUBLE) END) OR isinf(CASE WHEN regexp_full_match(trim(f.spend_month, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f.spend_month, ' ' || chr(9)) AS DOUBLE) END) THEN NULL ELSE CASE WHEN regexp_full_match(trim(f.spend_month, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f.spend_month, ' ' || chr(9)) AS DOUBLE) END END AS spend_month,
    CASE WHEN isnan(CAST(f.titles_viewed AS DOUBLE)) OR isinf(CAST(f.titles_viewed AS DOUBLE)) THEN NULL ELSE CAST(f.titles_viewed AS DOUBLE) END AS titles_viewed,
    CASE WHEN isnan(CAST(f.sessions_week AS DOUBLE)) OR isinf(CAST(f.sessions_week AS DOUBLE)) THEN NULL ELSE CAST(f.sessions_week AS DOUBLE) END AS sessions_week,
    CASE WHEN isnan(CAST(f.completion_pct AS DOUBLE)) OR isinf(CAST(f.completion_pct AS DOUBLE)) THEN NULL ELSE CAST(f.completion_pct AS DOUBLE) END AS completion_pct,
    CASE WHEN isnan(CAST(f.avg_session_min AS DOUBLE)) OR isinf(CAST(f.avg_session_min AS DOUBLE)) THEN NULL ELSE CAST(f.avg_session_min AS DOUBLE) END AS avg_session_min,
    CASE WHEN isnan(CAST(f.genres_count AS DOUBLE)) OR isinf(CAST(f.genres_count AS DOUBLE)) THEN NULL ELSE CAST(f.genres_count AS DOUBLE) END AS genres_count,
    CASE WHEN isnan(CAST(f.promo_share AS DOUBLE)) OR isinf(CAST(f.promo_share AS DOUBLE)) THEN NULL ELSE CAST(f.promo_share AS DOUBLE) END AS promo_share,
    CASE WHEN isnan(CAST(f.tenure_months AS DOUBLE)) OR isinf(CAST(f.tenure_months AS DOUBLE)) THEN NULL ELSE CAST(f.tenure_months AS DOUBLE) END AS tenure_months,
    CAST(p.age AS DOUBLE) AS age,
    CAST(p.devices AS DOUBLE) AS devices,
    CAST(p.mobile_share AS DOUBLE) AS mobile_share,
    CAST(p.profiles_created AS DOUBLE) AS profiles_created,
    CAST(p.support_contacts AS DOUBLE) AS support_contacts,
    CAST(p.network_km AS DOUBLE) AS network_km
  FROM first_line f JOIN customer_profile p ON f.customer_id = p.customer_id
),
counts AS (
  SELECT CAST(count(*) AS BIGINT) AS kept, CAST(CASE WHEN count(hours_month) > 0 THEN 1 ELSE 0 END + CASE WHEN count(spend_month) > 0 THEN 1 ELSE 0 END + CASE WHEN count(titles_viewed) > 0 THEN 1 ELSE 0 END + CASE WHEN count(sessions_week) > 0 THEN 1 ELSE 0 END + CASE WHEN count(completion_pct) > 0 THEN 1 ELSE 0 END + CASE WHEN count(avg_session_min) > 0 THEN 1 ELSE 0 END + CASE WHEN count(genres_count) > 0 THEN 1 ELSE 0 END + CASE WHEN count(promo_share) > 0 THEN 1 ELSE 0 END + CASE WHEN count(tenure_months) > 0 THEN 1 ELSE 0 END + CASE WHEN count(age) > 0 THEN 1 ELSE 0 END + CASE WHEN count(devices) > 0 THEN 1 ELSE 0 END + CASE WHEN count(mobile_share) > 0 THEN 1 ELSE 0 END + CASE WHEN count(profiles_created) > 0 THEN 1 ELSE 0 END + CASE WHEN count(support_contacts) > 0 THEN 1 ELSE 0 END + CASE WHEN count(network_km) > 0 THEN 1 ELSE 0 END AS BIGINT) AS usable FROM kept
)
SELECT 'behaviour_key' AS "check", true AS passed, CAST(1 AS BIGINT) AS observed
UNION ALL SELECT 'profile_key', true, 1
UNION ALL SELECT 'joined_rows', count(*) > 0, CAST(count(*) AS BIGINT) FROM viewing_activity v JOIN customer_profile p ON v.customer_id = p.customer_id
UNION ALL SELECT 'features', usable = 15, usable FROM counts
UNION ALL SELECT 'min_rows', kept >= 2, kept FROM counts
UNION ALL SELECT 'candidate_k', greatest(least(8, kept - 1) - 1, 0) >= 2, CAST(greatest(least(8, kept - 1) - 1, 0) AS BIGINT) FROM counts
