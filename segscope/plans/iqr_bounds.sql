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
medians AS (
  SELECT
    median(hours_month) AS hours_month,
    median(spend_month) AS spend_month,
    median(titles_viewed) AS titles_viewed,
    median(sessions_week) AS sessions_week,
    median(completion_pct) AS completion_pct,
    median(avg_session_min) AS avg_session_min,
    median(genres_count) AS genres_count,
    median(promo_share) AS promo_share,
    median(tenure_months) AS tenure_months,
    median(age) AS age,
    median(devices) AS devices,
    median(mobile_share) AS mobile_share,
    median(profiles_created) AS profiles_created,
    median(support_contacts) AS support_contacts,
    median(network_km) AS network_km
  FROM kept
),
imputed AS (
  SELECT k.customer_id,
    coalesce(k.hours_month, m.hours_month) AS hours_month,
    coalesce(k.spend_month, m.spend_month) AS spend_month,
    coalesce(k.titles_viewed, m.titles_viewed) AS titles_viewed,
    coalesce(k.sessions_week, m.sessions_week) AS sessions_week,
    coalesce(k.completion_pct, m.completion_pct) AS completion_pct,
    coalesce(k.avg_session_min, m.avg_session_min) AS avg_session_min,
    coalesce(k.genres_count, m.genres_count) AS genres_count,
    coalesce(k.promo_share, m.promo_share) AS promo_share,
    coalesce(k.tenure_months, m.tenure_months) AS tenure_months,
    coalesce(k.age, m.age) AS age,
    coalesce(k.devices, m.devices) AS devices,
    coalesce(k.mobile_share, m.mobile_share) AS mobile_share,
    coalesce(k.profiles_created, m.profiles_created) AS profiles_created,
    coalesce(k.support_contacts, m.support_contacts) AS support_contacts,
    coalesce(k.network_km, m.network_km) AS network_km
  FROM kept k CROSS JOIN medians m
),
quartiles AS (
  SELECT
    quantile_cont(hours_month, 0.25) AS hours_month_q1, quantile_cont(hours_month, 0.75) AS hours_month_q3,
    quantile_cont(spend_month, 0.25) AS spend_month_q1, quantile_cont(spend_month, 0.75) AS spend_month_q3,
    quantile_cont(titles_viewed, 0.25) AS titles_viewed_q1, quantile_cont(titles_viewed, 0.75) AS titles_viewed_q3,
    quantile_cont(sessions_week, 0.25) AS sessions_week_q1, quantile_cont(sessions_week, 0.75) AS sessions_week_q3,
    quantile_cont(completion_pct, 0.25) AS completion_pct_q1, quantile_cont(completion_pct, 0.75) AS completion_pct_q3,
    quantile_cont(avg_session_min, 0.25) AS avg_session_min_q1, quantile_cont(avg_session_min, 0.75) AS avg_session_min_q3,
    quantile_cont(genres_count, 0.25) AS genres_count_q1, quantile_cont(genres_count, 0.75) AS genres_count_q3,
    quantile_cont(promo_share, 0.25) AS promo_share_q1, quantile_cont(promo_share, 0.75) AS promo_share_q3,
    quantile_cont(tenure_months, 0.25) AS tenure_months_q1, quantile_cont(tenure_months, 0.75) AS tenure_months_q3,
    quantile_cont(age, 0.25) AS age_q1, quantile_cont(age, 0.75) AS age_q3,
    quantile_cont(devices, 0.25) AS devices_q1, quantile_cont(devices, 0.75) AS devices_q3,
    quantile_cont(mobile_share, 0.25) AS mobile_share_q1, quantile_cont(mobile_share, 0.75) AS mobile_share_q3,
    quantile_cont(profiles_created, 0.25) AS profiles_created_q1, quantile_cont(profiles_created, 0.75) AS profiles_created_q3,
    quantile_cont(support_contacts, 0.25) AS support_contacts_q1, quantile_cont(support_contacts, 0.75) AS support_contacts_q3,
    quantile_cont(network_km, 0.25) AS network_km_q1, quantile_cont(network_km, 0.75) AS network_km_q3
  FROM imputed
),
bounds AS (
SELECT 'hours_month' AS feature, hours_month_q1 AS q1, hours_month_q3 AS q3, hours_month_q3 - hours_month_q1 AS iqr, hours_month_q1 - 1.5 * (hours_month_q3 - hours_month_q1) AS lower_fence, hours_month_q3 + 1.5 * (hours_month_q3 - hours_month_q1) AS upper_fence FROM quartiles
UNION ALL
SELECT 'spend_month' AS feature, spend_month_q1 AS q1, spend_month_q3 AS q3, spend_month_q3 - spend_month_q1 AS iqr, spend_month_q1 - 1.5 * (spend_month_q3 - spend_month_q1) AS lower_fence, spend_month_q3 + 1.5 * (spend_month_q3 - spend_month_q1) AS upper_fence FROM quartiles
UNION ALL
SELECT 'titles_viewed' AS feature, titles_viewed_q1 AS q1, titles_viewed_q3 AS q3, titles_viewed_q3 - titles_viewed_q1 AS iqr, titles_viewed_q1 - 1.5 * (titles_viewed_q3 - titles_viewed_q1) AS lower_fence, titles_viewed_q3 + 1.5 * (titles_viewed_q3 - titles_viewed_q1) AS upper_fence FROM quartiles
UNION ALL
SELECT 'sessions_week' AS feature, sessions_week_q1 AS q1, sessions_week_q3 AS q3, sessions_week_q3 - sessions_week_q1 AS iqr, sessions_week_q1 - 1.5 * (sessions_week_q3 - sessions_week_q1) AS lower_fence, sessions_week_q3 + 1.5 * (sessions_week_q3 - sessions_week_q1) AS upper_fence FROM quartiles
UNION ALL
SELECT 'completion_pct' AS feature, completion_pct_q1 AS q1, completion_pct_q3 AS q3, completion_pct_q3 - completion_pct_q1 AS iqr, completion_pct_q1 - 1.5 * (completion_pct_q3 - completion_pct_q1) AS lower_fence, completion_pct_q3 + 1.5 * (completion_pct_q3 - completion_pct_q1) AS upper_fence FROM quartiles
UNION ALL
SELECT 'avg_session_min' AS feature, avg_session_min_q1 AS q1, avg_session_min_q3 AS q3, avg_session_min_q3 - avg_session_min_q1 AS iqr, avg_session_min_q1 - 1.5 * (avg_session_min_q3 - avg_session_min_q1) AS lower_fence, avg_session_min_q3 + 1.5 * (avg_session_min_q3 - avg_session_min_q1) AS upper_fence FROM quartiles
UNION ALL
SELECT 'genres_count' AS feature, genres_count_q1 AS q1, genres_count_q3 AS q3, genres_count_q3 - genres_count_q1 AS iqr, genres_count_q1 - 1.5 * (genres_count_q3 - genres_count_q1) AS lower_fence, genres_count_q3 + 1.5 * (genres_count_q3 - genres_count_q1) AS upper_fence FROM quartiles
UNION ALL
SELECT 'promo_share' AS feature, promo_share_q1 AS q1, promo_share_q3 AS q3, promo_share_q3 - promo_share_q1 AS iqr, promo_share_q1 - 1.5 * (promo_share_q3 - promo_share_q1) AS lower_fence, promo_share_q3 + 1.5 * (promo_share_q3 - promo_share_q1) AS upper_fence FROM quartiles
UNION ALL
SELECT 'tenure_months' AS feature, tenure_months_q1 AS q1, tenure_months_q3 AS q3, tenure_months_q3 - tenure_months_q1 AS iqr, tenure_months_q1 - 1.5 * (tenure_months_q3 - tenure_months_q1) AS lower_fence, tenure_months_q3 + 1.5 * (tenure_months_q3 - tenure_months_q1) AS upper_fence FROM quartiles
UNION ALL
SELECT 'age' AS feature, age_q1 AS q1, age_q3 AS q3, age_q3 - age_q1 AS iqr, age_q1 - 1.5 * (age_q3 - age_q1) AS lower_fence, age_q3 + 1.5 * (age_q3 - age_q1) AS upper_fence FROM quartiles
UNION ALL
SELECT 'devices' AS feature, devices_q1 AS q1, devices_q3 AS q3, devices_q3 - devices_q1 AS iqr, devices_q1 - 1.5 * (devices_q3 - devices_q1) AS lower_fence, devices_q3 + 1.5 * (devices_q3 - devices_q1) AS upper_fence FROM quartiles
UNION ALL
SELECT 'mobile_share' AS feature, mobile_share_q1 AS q1, mobile_share_q3 AS q3, mobile_share_q3 - mobile_share_q1 AS iqr, mobile_share_q1 - 1.5 * (mobile_share_q3 - mobile_share_q1) AS lower_fence, mobile_share_q3 + 1.5 * (mobile_share_q3 - mobile_share_q1) AS upper_fence FROM quartiles
UNION ALL
SELECT 'profiles_created' AS feature, profiles_created_q1 AS q1, profiles_created_q3 AS q3, profiles_created_q3 - profiles_created_q1 AS iqr, profiles_created_q1 - 1.5 * (profiles_created_q3 - profiles_created_q1) AS lower_fence, profiles_created_q3 + 1.5 * (profiles_created_q3 - profiles_created_q1) AS upper_fence FROM quartiles
UNION ALL
SELECT 'support_contacts' AS feature, support_contacts_q1 AS q1, support_contacts_q3 AS q3, support_contacts_q3 - support_contacts_q1 AS iqr, support_contacts_q1 - 1.5 * (support_contacts_q3 - support_contacts_q1) AS lower_fence, support_contacts_q3 + 1.5 * (support_contacts_q3 - support_contacts_q1) AS upper_fence FROM quartiles
UNION ALL
SELECT 'network_km' AS feature, network_km_q1 AS q1, network_km_q3 AS q3, network_km_q3 - network_km_q1 AS iqr, network_km_q1 - 1.5 * (network_km_q3 - network_km_q1) AS lower_fence, network_km_q3 + 1.5 * (network_km_q3 - network_km_q1) AS upper_fence FROM quartiles
)
SELECT * FROM bounds
