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
)
SELECT i.customer_id,
    CASE WHEN i.hours_month < q.hours_month_q1 - 1.5 * (q.hours_month_q3 - q.hours_month_q1) THEN q.hours_month_q1 - 1.5 * (q.hours_month_q3 - q.hours_month_q1)
         WHEN i.hours_month > q.hours_month_q3 + 1.5 * (q.hours_month_q3 - q.hours_month_q1) THEN q.hours_month_q3 + 1.5 * (q.hours_month_q3 - q.hours_month_q1)
         ELSE i.hours_month END AS hours_month,
    CASE WHEN i.spend_month < q.spend_month_q1 - 1.5 * (q.spend_month_q3 - q.spend_month_q1) THEN q.spend_month_q1 - 1.5 * (q.spend_month_q3 - q.spend_month_q1)
         WHEN i.spend_month > q.spend_month_q3 + 1.5 * (q.spend_month_q3 - q.spend_month_q1) THEN q.spend_month_q3 + 1.5 * (q.spend_month_q3 - q.spend_month_q1)
         ELSE i.spend_month END AS spend_month,
    CASE WHEN i.titles_viewed < q.titles_viewed_q1 - 1.5 * (q.titles_viewed_q3 - q.titles_viewed_q1) THEN q.titles_viewed_q1 - 1.5 * (q.titles_viewed_q3 - q.titles_viewed_q1)
         WHEN i.titles_viewed > q.titles_viewed_q3 + 1.5 * (q.titles_viewed_q3 - q.titles_viewed_q1) THEN q.titles_viewed_q3 + 1.5 * (q.titles_viewed_q3 - q.titles_viewed_q1)
         ELSE i.titles_viewed END AS titles_viewed,
    CASE WHEN i.sessions_week < q.sessions_week_q1 - 1.5 * (q.sessions_week_q3 - q.sessions_week_q1) THEN q.sessions_week_q1 - 1.5 * (q.sessions_week_q3 - q.sessions_week_q1)
         WHEN i.sessions_week > q.sessions_week_q3 + 1.5 * (q.sessions_week_q3 - q.sessions_week_q1) THEN q.sessions_week_q3 + 1.5 * (q.sessions_week_q3 - q.sessions_week_q1)
         ELSE i.sessions_week END AS sessions_week,
    CASE WHEN i.completion_pct < q.completion_pct_q1 - 1.5 * (q.completion_pct_q3 - q.completion_pct_q1) THEN q.completion_pct_q1 - 1.5 * (q.completion_pct_q3 - q.completion_pct_q1)
         WHEN i.completion_pct > q.completion_pct_q3 + 1.5 * (q.completion_pct_q3 - q.completion_pct_q1) THEN q.completion_pct_q3 + 1.5 * (q.completion_pct_q3 - q.completion_pct_q1)
         ELSE i.completion_pct END AS completion_pct,
    CASE WHEN i.avg_session_min < q.avg_session_min_q1 - 1.5 * (q.avg_session_min_q3 - q.avg_session_min_q1) THEN q.avg_session_min_q1 - 1.5 * (q.avg_session_min_q3 - q.avg_session_min_q1)
         WHEN i.avg_session_min > q.avg_session_min_q3 + 1.5 * (q.avg_session_min_q3 - q.avg_session_min_q1) THEN q.avg_session_min_q3 + 1.5 * (q.avg_session_min_q3 - q.avg_session_min_q1)
         ELSE i.avg_session_min END AS avg_session_min,
    CASE WHEN i.genres_count < q.genres_count_q1 - 1.5 * (q.genres_count_q3 - q.genres_count_q1) THEN q.genres_count_q1 - 1.5 * (q.genres_count_q3 - q.genres_count_q1)
         WHEN i.genres_count > q.genres_count_q3 + 1.5 * (q.genres_count_q3 - q.genres_count_q1) THEN q.genres_count_q3 + 1.5 * (q.genres_count_q3 - q.genres_count_q1)
         ELSE i.genres_count END AS genres_count,
    CASE WHEN i.promo_share < q.promo_share_q1 - 1.5 * (q.promo_share_q3 - q.promo_share_q1) THEN q.promo_share_q1 - 1.5 * (q.promo_share_q3 - q.promo_share_q1)
         WHEN i.promo_share > q.promo_share_q3 + 1.5 * (q.promo_share_q3 - q.promo_share_q1) THEN q.promo_share_q3 + 1.5 * (q.promo_share_q3 - q.promo_share_q1)
         ELSE i.promo_share END AS promo_share,
    CASE WHEN i.tenure_months < q.tenure_months_q1 - 1.5 * (q.tenure_months_q3 - q.tenure_months_q1) THEN q.tenure_months_q1 - 1.5 * (q.tenure_months_q3 - q.tenure_months_q1)
         WHEN i.tenure_months > q.tenure_months_q3 + 1.5 * (q.tenure_months_q3 - q.tenure_months_q1) THEN q.tenure_months_q3 + 1.5 * (q.tenure_months_q3 - q.tenure_months_q1)
         ELSE i.tenure_months END AS tenure_months,
    CASE WHEN i.age < q.age_q1 - 1.5 * (q.age_q3 - q.age_q1) THEN q.age_q1 - 1.5 * (q.age_q3 - q.age_q1)
         WHEN i.age > q.age_q3 + 1.5 * (q.age_q3 - q.age_q1) THEN q.age_q3 + 1.5 * (q.age_q3 - q.age_q1)
         ELSE i.age END AS age,
    CASE WHEN i.devices < q.devices_q1 - 1.5 * (q.devices_q3 - q.devices_q1) THEN q.devices_q1 - 1.5 * (q.devices_q3 - q.devices_q1)
         WHEN i.devices > q.devices_q3 + 1.5 * (q.devices_q3 - q.devices_q1) THEN q.devices_q3 + 1.5 * (q.devices_q3 - q.devices_q1)
         ELSE i.devices END AS devices,
    CASE WHEN i.mobile_share < q.mobile_share_q1 - 1.5 * (q.mobile_share_q3 - q.mobile_share_q1) THEN q.mobile_share_q1 - 1.5 * (q.mobile_share_q3 - q.mobile_share_q1)
         WHEN i.mobile_share > q.mobile_share_q3 + 1.5 * (q.mobile_share_q3 - q.mobile_share_q1) THEN q.mobile_share_q3 + 1.5 * (q.mobile_share_q3 - q.mobile_share_q1)
         ELSE i.mobile_share END AS mobile_share,
    CASE WHEN i.profiles_created < q.profiles_created_q1 - 1.5 * (q.profiles_created_q3 - q.profiles_created_q1) THEN q.profiles_created_q1 - 1.5 * (q.profiles_created_q3 - q.profiles_created_q1)
         WHEN i.profiles_created > q.profiles_created_q3 + 1.5 * (q.profiles_created_q3 - q.profiles_created_q1) THEN q.profiles_created_q3 + 1.5 * (q.profiles_created_q3 - q.profiles_created_q1)
         ELSE i.profiles_created END AS profiles_created,
    CASE WHEN i.support_contacts < q.support_contacts_q1 - 1.5 * (q.support_contacts_q3 - q.support_contacts_q1) THEN q.support_contacts_q1 - 1.5 * (q.support_contacts_q3 - q.support_contacts_q1)
         WHEN i.support_contacts > q.support_contacts_q3 + 1.5 * (q.support_contacts_q3 - q.support_contacts_q1) THEN q.support_contacts_q3 + 1.5 * (q.support_contacts_q3 - q.support_contacts_q1)
         ELSE i.support_contacts END AS support_contacts,
    CASE WHEN i.network_km < q.network_km_q1 - 1.5 * (q.network_km_q3 - q.network_km_q1) THEN q.network_km_q1 - 1.5 * (q.network_km_q3 - q.network_km_q1)
         WHEN i.network_km > q.network_km_q3 + 1.5 * (q.network_km_q3 - q.network_km_q1) THEN q.network_km_q3 + 1.5 * (q.network_km_q3 - q.network_km_q1)
         ELSE i.network_km END AS network_km
FROM imputed i CROSS JOIN quartiles q
