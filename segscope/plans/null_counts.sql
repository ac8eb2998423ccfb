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
per_feature AS (
SELECT 'hours_month' AS feature, CAST(count(*) FILTER (WHERE hours_month IS NULL) AS BIGINT) AS nulls_before, CAST(CASE WHEN count(hours_month) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS nulls_after FROM kept
UNION ALL
SELECT 'spend_month' AS feature, CAST(count(*) FILTER (WHERE spend_month IS NULL) AS BIGINT) AS nulls_before, CAST(CASE WHEN count(spend_month) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS nulls_after FROM kept
UNION ALL
SELECT 'titles_viewed' AS feature, CAST(count(*) FILTER (WHERE titles_viewed IS NULL) AS BIGINT) AS nulls_before, CAST(CASE WHEN count(titles_viewed) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS nulls_after FROM kept
UNION ALL
SELECT 'sessions_week' AS feature, CAST(count(*) FILTER (WHERE sessions_week IS NULL) AS BIGINT) AS nulls_before, CAST(CASE WHEN count(sessions_week) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS nulls_after FROM kept
UNION ALL
SELECT 'completion_pct' AS feature, CAST(count(*) FILTER (WHERE completion_pct IS NULL) AS BIGINT) AS nulls_before, CAST(CASE WHEN count(completion_pct) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS nulls_after FROM kept
UNION ALL
SELECT 'avg_session_min' AS feature, CAST(count(*) FILTER (WHERE avg_session_min IS NULL) AS BIGINT) AS nulls_before, CAST(CASE WHEN count(avg_session_min) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS nulls_after FROM kept
UNION ALL
SELECT 'genres_count' AS feature, CAST(count(*) FILTER (WHERE genres_count IS NULL) AS BIGINT) AS nulls_before, CAST(CASE WHEN count(genres_count) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS nulls_after FROM kept
UNION ALL
SELECT 'promo_share' AS feature, CAST(count(*) FILTER (WHERE promo_share IS NULL) AS BIGINT) AS nulls_before, CAST(CASE WHEN count(promo_share) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS nulls_after FROM kept
UNION ALL
SELECT 'tenure_months' AS feature, CAST(count(*) FILTER (WHERE tenure_months IS NULL) AS BIGINT) AS nulls_before, CAST(CASE WHEN count(tenure_months) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS nulls_after FROM kept
UNION ALL
SELECT 'age' AS feature, CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS nulls_before, CAST(CASE WHEN count(age) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS nulls_after FROM kept
UNION ALL
SELECT 'devices' AS feature, CAST(count(*) FILTER (WHERE devices IS NULL) AS BIGINT) AS nulls_before, CAST(CASE WHEN count(devices) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS nulls_after FROM kept
UNION ALL
SELECT 'mobile_share' AS feature, CAST(count(*) FILTER (WHERE mobile_share IS NULL) AS BIGINT) AS nulls_before, CAST(CASE WHEN count(mobile_share) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS nulls_after FROM kept
UNION ALL
SELECT 'profiles_created' AS feature, CAST(count(*) FILTER (WHERE profiles_created IS NULL) AS BIGINT) AS nulls_before, CAST(CASE WHEN count(profiles_created) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS nulls_after FROM kept
UNION ALL
SELECT 'support_contacts' AS feature, CAST(count(*) FILTER (WHERE support_contacts IS NULL) AS BIGINT) AS nulls_before, CAST(CASE WHEN count(support_contacts) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS nulls_after FROM kept
UNION ALL
SELECT 'network_km' AS feature, CAST(count(*) FILTER (WHERE network_km IS NULL) AS BIGINT) AS nulls_before, CAST(CASE WHEN count(network_km) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS nulls_after FROM kept
)
SELECT * FROM per_feature
UNION ALL
SELECT 'all', CAST(sum(nulls_before) AS BIGINT), CAST(sum(nulls_after) AS BIGINT) FROM per_feature
