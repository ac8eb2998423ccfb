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
cleaned AS (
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
),
model_rows AS (
  SELECT DISTINCT ON (run_id, cluster, position) * FROM segment_models
),
usable_runs AS (
  SELECT run_id, min(trained_at) AS trained_at, min(k) AS k
  FROM model_rows
  GROUP BY run_id
  HAVING count(*) FILTER (WHERE status <> 'complete') = 0
     AND min(k) = max(k) AND min(trained_at) = max(trained_at)
     AND count(*) FILTER (WHERE cluster >= 0 AND cluster < k AND position >= 0 AND position < 15) = min(k) * 15
     AND count(*) = min(k) * 15
),
best_run AS (
  SELECT run_id FROM usable_runs ORDER BY trained_at DESC, run_id DESC LIMIT 1
),
run AS (
  SELECT m.* FROM model_rows m JOIN best_run b ON m.run_id = b.run_id
),
centres AS (
  SELECT cluster,
    max(CASE WHEN position = 0 THEN mean END) AS m0, max(CASE WHEN position = 0 THEN scale END) AS s0, max(CASE WHEN position = 0 THEN (centre - mean) / scale END) AS z0,
    max(CASE WHEN position = 1 THEN mean END) AS m1, max(CASE WHEN position = 1 THEN scale END) AS s1, max(CASE WHEN position = 1 THEN (centre - mean) / scale END) AS z1,
    max(CASE WHEN position = 2 THEN mean END) AS m2, max(CASE WHEN position = 2 THEN scale END) AS s2, max(CASE WHEN position = 2 THEN (centre - mean) / scale END) AS z2,
    max(CASE WHEN position = 3 THEN mean END) AS m3, max(CASE WHEN position = 3 THEN scale END) AS s3, max(CASE WHEN position = 3 THEN (centre - mean) / scale END) AS z3,
    max(CASE WHEN position = 4 THEN mean END) AS m4, max(CASE WHEN position = 4 THEN scale END) AS s4, max(CASE WHEN position = 4 THEN (centre - mean) / scale END) AS z4,
    max(CASE WHEN position = 5 THEN mean END) AS m5, max(CASE WHEN position = 5 THEN scale END) AS s5, max(CASE WHEN position = 5 THEN (centre - mean) / scale END) AS z5,
    max(CASE WHEN position = 6 THEN mean END) AS m6, max(CASE WHEN position = 6 THEN scale END) AS s6, max(CASE WHEN position = 6 THEN (centre - mean) / scale END) AS z6,
    max(CASE WHEN position = 7 THEN mean END) AS m7, max(CASE WHEN position = 7 THEN scale END) AS s7, max(CASE WHEN position = 7 THEN (centre - mean) / scale END) AS z7,
    max(CASE WHEN position = 8 THEN mean END) AS m8, max(CASE WHEN position = 8 THEN scale END) AS s8, max(CASE WHEN position = 8 THEN (centre - mean) / scale END) AS z8,
    max(CASE WHEN position = 9 THEN mean END) AS m9, max(CASE WHEN position = 9 THEN scale END) AS s9, max(CASE WHEN position = 9 THEN (centre - mean) / scale END) AS z9,
    max(CASE WHEN position = 10 THEN mean END) AS m10, max(CASE WHEN position = 10 THEN scale END) AS s10, max(CASE WHEN position = 10 THEN (centre - mean) / scale END) AS z10,
    max(CASE WHEN position = 11 THEN mean END) AS m11, max(CASE WHEN position = 11 THEN scale END) AS s11, max(CASE WHEN position = 11 THEN (centre - mean) / scale END) AS z11,
    max(CASE WHEN position = 12 THEN mean END) AS m12, max(CASE WHEN position = 12 THEN scale END) AS s12, max(CASE WHEN position = 12 THEN (centre - mean) / scale END) AS z12,
    max(CASE WHEN position = 13 THEN mean END) AS m13, max(CASE WHEN position = 13 THEN scale END) AS s13, max(CASE WHEN position = 13 THEN (centre - mean) / scale END) AS z13,
    max(CASE WHEN position = 14 THEN mean END) AS m14, max(CASE WHEN position = 14 THEN scale END) AS s14, max(CASE WHEN position = 14 THEN (centre - mean) / scale END) AS z14
  FROM run GROUP BY cluster
),
distances AS (
  SELECT c.customer_id, k.cluster, ((c.hours_month - k.m0) / k.s0 - k.z0) * ((c.hours_month - k.m0) / k.s0 - k.z0) + ((c.spend_month - k.m1) / k.s1 - k.z1) * ((c.spend_month - k.m1) / k.s1 - k.z1) + ((c.titles_viewed - k.m2) / k.s2 - k.z2) * ((c.titles_viewed - k.m2) / k.s2 - k.z2) + ((c.sessions_week - k.m3) / k.s3 - k.z3) * ((c.sessions_week - k.m3) / k.s3 - k.z3) + ((c.completion_pct - k.m4) / k.s4 - k.z4) * ((c.completion_pct - k.m4) / k.s4 - k.z4) + ((c.avg_session_min - k.m5) / k.s5 - k.z5) * ((c.avg_session_min - k.m5) / k.s5 - k.z5) + ((c.genres_count - k.m6) / k.s6 - k.z6) * ((c.genres_count - k.m6) / k.s6 - k.z6) + ((c.promo_share - k.m7) / k.s7 - k.z7) * ((c.promo_share - k.m7) / k.s7 - k.z7) + ((c.tenure_months - k.m8) / k.s8 - k.z8) * ((c.tenure_months - k.m8) / k.s8 - k.z8) + ((c.age - k.m9) / k.s9 - k.z9) * ((c.age - k.m9) / k.s9 - k.z9) + ((c.devices - k.m10) / k.s10 - k.z10) * ((c.devices - k.m10) / k.s10 - k.z10) + ((c.mobile_share - k.m11) / k.s11 - k.z11) * ((c.mobile_share - k.m11) / k.s11 - k.z11) + ((c.profiles_created - k.m12) / k.s12 - k.z12) * ((c.profiles_created - k.m12) / k.s12 - k.z12) + ((c.support_contacts - k.m13) / k.s13 - k.z13) * ((c.support_contacts - k.m13) / k.s13 - k.z13) + ((c.network_km - k.m14) / k.s14 - k.z14) * ((c.network_km - k.m14) / k.s14 - k.z14) AS d
  FROM cleaned c CROSS JOIN centres k
),
segmented AS (
  SELECT c.*, CAST(d.cluster AS INTEGER) AS cluster
  FROM cleaned c JOIN (
    SELECT customer_id, cluster FROM distances
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY d, cluster) = 1
  ) d ON c.customer_id = d.customer_id
),
requests AS (
  SELECT DISTINCT ON (request_id) * FROM scoring_requests
),
typed AS (
  SELECT *, coalesce(json_valid(payload), false) AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT' AS is_object
  FROM requests
),
keyed AS (
  SELECT *, CASE WHEN is_object THEN list_filter(['hours_month', 'spend_month', 'titles_viewed', 'sessions_week', 'completion_pct', 'avg_session_min', 'genres_count', 'promo_share', 'tenure_months', 'age', 'devices', 'mobile_share', 'profiles_created', 'support_contacts', 'network_km'], lambda f: NOT list_contains(json_keys(payload), f)) ELSE [] END AS missing
  FROM typed
),
checked AS (
  SELECT *, CASE WHEN NOT is_object THEN 'not an object' WHEN len(missing) > 0 THEN 'missing: ' || array_to_string(missing, ', ') END AS error
  FROM keyed
),
parsed AS (
  SELECT request_id, received_at, channel, customer_id, missing,

    CASE WHEN error IS NULL THEN (CASE WHEN isnan((CASE json_type(payload, '$.hours_month') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.hours_month'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.hours_month'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.hours_month') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.hours_month') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.hours_month') AS DOUBLE) END)) OR isinf((CASE json_type(payload, '$.hours_month') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.hours_month'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.hours_month'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.hours_month') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.hours_month') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.hours_month') AS DOUBLE) END)) THEN NULL ELSE (CASE json_type(payload, '$.hours_month') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.hours_month'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.hours_month'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.hours_month') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.hours_month') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.hours_month') AS DOUBLE) END) END) END AS hours_month,
    CASE WHEN error IS NULL THEN (CASE WHEN isnan((CASE json_type(payload, '$.spend_month') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.spend_month'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.spend_month'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.spend_month') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.spend_month') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.spend_month') AS DOUBLE) END)) OR isinf((CASE json_type(payload, '$.spend_month') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.spend_month'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.spend_month'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.spend_month') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.spend_month') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.spend_month') AS DOUBLE) END)) THEN NULL ELSE (CASE json_type(payload, '$.spend_month') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.spend_month'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.spend_month'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.spend_month') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.spend_month') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.spend_month') AS DOUBLE) END) END) END AS spend_month,
    CASE WHEN error IS NULL THEN (CASE WHEN isnan((CASE json_type(payload, '$.titles_viewed') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.titles_viewed'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.titles_viewed'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.titles_viewed') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.titles_viewed') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.titles_viewed') AS DOUBLE) END)) OR isinf((CASE json_type(payload, '$.titles_viewed') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.titles_viewed'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.titles_viewed'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.titles_viewed') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.titles_viewed') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.titles_viewed') AS DOUBLE) END)) THEN NULL ELSE (CASE json_type(payload, '$.titles_viewed') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.titles_viewed'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.titles_viewed'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.titles_viewed') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.titles_viewed') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.titles_viewed') AS DOUBLE) END) END) END AS titles_viewed,
    CASE WHEN error IS NULL THEN (CASE WHEN isnan((CASE json_type(payload, '$.sessions_week') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.sessions_week'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.sessions_week'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.sessions_week') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.sessions_week') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.sessions_week') AS DOUBLE) END)) OR isinf((CASE json_type(payload, '$.sessions_week') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.sessions_week'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.sessions_week'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.sessions_week') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.sessions_week') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.sessions_week') AS DOUBLE) END)) THEN NULL ELSE (CASE json_type(payload, '$.sessions_week') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.sessions_week'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.sessions_week'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.sessions_week') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.sessions_week') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.sessions_week') AS DOUBLE) END) END) END AS sessions_week,
    CASE WHEN error IS NULL THEN (CASE WHEN isnan((CASE json_type(payload, '$.completion_pct') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.completion_pct'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.completion_pct'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.completion_pct') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.completion_pct') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.completion_pct') AS DOUBLE) END)) OR isinf((CASE json_type(payload, '$.completion_pct') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.completion_pct'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.completion_pct'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.completion_pct') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.completion_pct') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.completion_pct') AS DOUBLE) END)) THEN NULL ELSE (CASE json_type(payload, '$.completion_pct') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.completion_pct'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.completion_pct'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.completion_pct') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.completion_pct') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.completion_pct') AS DOUBLE) END) END) END AS completion_pct,
    CASE WHEN error IS NULL THEN (CASE WHEN isnan((CASE json_type(payload, '$.avg_session_min') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.avg_session_min'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.avg_session_min'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.avg_session_min') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.avg_session_min') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.avg_session_min') AS DOUBLE) END)) OR isinf((CASE json_type(payload, '$.avg_session_min') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.avg_session_min'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.avg_session_min'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.avg_session_min') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.avg_session_min') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.avg_session_min') AS DOUBLE) END)) THEN NULL ELSE (CASE json_type(payload, '$.avg_session_min') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.avg_session_min'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.avg_session_min'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.avg_session_min') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.avg_session_min') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.avg_session_min') AS DOUBLE) END) END) END AS avg_session_min,
    CASE WHEN error IS NULL THEN (CASE WHEN isnan((CASE json_type(payload, '$.genres_count') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.genres_count'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.genres_count'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.genres_count') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.genres_count') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.genres_count') AS DOUBLE) END)) OR isinf((CASE json_type(payload, '$.genres_count') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.genres_count'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.genres_count'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.genres_count') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.genres_count') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.genres_count') AS DOUBLE) END)) THEN NULL ELSE (CASE json_type(payload, '$.genres_count') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.genres_count'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.genres_count'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.genres_count') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.genres_count') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.genres_count') AS DOUBLE) END) END) END AS genres_count,
    CASE WHEN error IS NULL THEN (CASE WHEN isnan((CASE json_type(payload, '$.promo_share') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.promo_share'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.promo_share'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.promo_share') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.promo_share') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.promo_share') AS DOUBLE) END)) OR isinf((CASE json_type(payload, '$.promo_share') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.promo_share'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.promo_share'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.promo_share') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.promo_share') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.promo_share') AS DOUBLE) END)) THEN NULL ELSE (CASE json_type(payload, '$.promo_share') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.promo_share'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.promo_share'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.promo_share') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.promo_share') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.promo_share') AS DOUBLE) END) END) END AS promo_share,
    CASE WHEN error IS NULL THEN (CASE WHEN isnan((CASE json_type(payload, '$.tenure_months') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.tenure_months'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.tenure_months'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.tenure_months') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.tenure_months') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.tenure_months') AS DOUBLE) END)) OR isinf((CASE json_type(payload, '$.tenure_months') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.tenure_months'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.tenure_months'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.tenure_months') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.tenure_months') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.tenure_months') AS DOUBLE) END)) THEN NULL ELSE (CASE json_type(payload, '$.tenure_months') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.tenure_months'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.tenure_months'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.tenure_months') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.tenure_months') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.tenure_months') AS DOUBLE) END) END) END AS tenure_months,
    CASE WHEN error IS NULL THEN (CASE WHEN isnan((CASE json_type(payload, '$.age') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.age'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.age'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.age') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.age') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.age') AS DOUBLE) END)) OR isinf((CASE json_type(payload, '$.age') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.age'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.age'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.age') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.age') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.age') AS DOUBLE) END)) THEN NULL ELSE (CASE json_type(payload, '$.age') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.age'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.age'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.age') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.age') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.age') AS DOUBLE) END) END) END AS age,
    CASE WHEN error IS NULL THEN (CASE WHEN isnan((CASE json_type(payload, '$.devices') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.devices'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.devices'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.devices') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.devices') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.devices') AS DOUBLE) END)) OR isinf((CASE json_type(payload, '$.devices') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.devices'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.devices'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.devices') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.devices') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.devices') AS DOUBLE) END)) THEN NULL ELSE (CASE json_type(payload, '$.devices') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.devices'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.devices'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.devices') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.devices') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.devices') AS DOUBLE) END) END) END AS devices,
    CASE WHEN error IS NULL THEN (CASE WHEN isnan((CASE json_type(payload, '$.mobile_share') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.mobile_share'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.mobile_share'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.mobile_share') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.mobile_share') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.mobile_share') AS DOUBLE) END)) OR isinf((CASE json_type(payload, '$.mobile_share') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.mobile_share'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.mobile_share'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.mobile_share') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.mobile_share') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.mobile_share') AS DOUBLE) END)) THEN NULL ELSE (CASE json_type(payload, '$.mobile_share') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.mobile_share'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.mobile_share'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.mobile_share') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.mobile_share') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.mobile_share') AS DOUBLE) END) END) END AS mobile_share,
    CASE WHEN error IS NULL THEN (CASE WHEN isnan((CASE json_type(payload, '$.profiles_created') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.profiles_created'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.profiles_created'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.profiles_created') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.profiles_created') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.profiles_created') AS DOUBLE) END)) OR isinf((CASE json_type(payload, '$.profiles_created') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.profiles_created'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.profiles_created'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.profiles_created') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.profiles_created') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.profiles_created') AS DOUBLE) END)) THEN NULL ELSE (CASE json_type(payload, '$.profiles_created') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.profiles_created'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.profiles_created'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.profiles_created') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.profiles_created') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.profiles_created') AS DOUBLE) END) END) END AS profiles_created,
    CASE WHEN error IS NULL THEN (CASE WHEN isnan((CASE json_type(payload, '$.support_contacts') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.support_contacts'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.support_contacts'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.support_contacts') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.support_contacts') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.support_contacts') AS DOUBLE) END)) OR isinf((CASE json_type(payload, '$.support_contacts') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.support_contacts'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.support_contacts'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.support_contacts') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.support_contacts') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.support_contacts') AS DOUBLE) END)) THEN NULL ELSE (CASE json_type(payload, '$.support_contacts') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.support_contacts'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.support_contacts'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.support_contacts') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.support_contacts') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.support_contacts') AS DOUBLE) END) END) END AS support_contacts,
    CASE WHEN error IS NULL THEN (CASE WHEN isnan((CASE json_type(payload, '$.network_km') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.network_km'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.network_km'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.network_km') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.network_km') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.network_km') AS DOUBLE) END)) OR isinf((CASE json_type(payload, '$.network_km') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.network_km'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.network_km'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.network_km') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.network_km') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.network_km') AS DOUBLE) END)) THEN NULL ELSE (CASE json_type(payload, '$.network_km') WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.network_km'), ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.network_km'), ' ' || chr(9)) AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(payload, '$.network_km') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(payload, '$.network_km') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(payload, '$.network_km') AS DOUBLE) END) END) END AS network_km,
    error
  FROM checked
),
req_dist AS (
  SELECT p.request_id, k.cluster, ((coalesce(p.hours_month, 0.0) - k.m0) / k.s0 - k.z0) * ((coalesce(p.hours_month, 0.0) - k.m0) / k.s0 - k.z0) + ((coalesce(p.spend_month, 0.0) - k.m1) / k.s1 - k.z1) * ((coalesce(p.spend_month, 0.0) - k.m1) / k.s1 - k.z1) + ((coalesce(p.titles_viewed, 0.0) - k.m2) / k.s2 - k.z2) * ((coalesce(p.titles_viewed, 0.0) - k.m2) / k.s2 - k.z2) + ((coalesce(p.sessions_week, 0.0) - k.m3) / k.s3 - k.z3) * ((coalesce(p.sessions_week, 0.0) - k.m3) / k.s3 - k.z3) + ((coalesce(p.completion_pct, 0.0) - k.m4) / k.s4 - k.z4) * ((coalesce(p.completion_pct, 0.0) - k.m4) / k.s4 - k.z4) + ((coalesce(p.avg_session_min, 0.0) - k.m5) / k.s5 - k.z5) * ((coalesce(p.avg_session_min, 0.0) - k.m5) / k.s5 - k.z5) + ((coalesce(p.genres_count, 0.0) - k.m6) / k.s6 - k.z6) * ((coalesce(p.genres_count, 0.0) - k.m6) / k.s6 - k.z6) + ((coalesce(p.promo_share, 0.0) - k.m7) / k.s7 - k.z7) * ((coalesce(p.promo_share, 0.0) - k.m7) / k.s7 - k.z7) + ((coalesce(p.tenure_months, 0.0) - k.m8) / k.s8 - k.z8) * ((coalesce(p.tenure_months, 0.0) - k.m8) / k.s8 - k.z8) + ((coalesce(p.age, 0.0) - k.m9) / k.s9 - k.z9) * ((coalesce(p.age, 0.0) - k.m9) / k.s9 - k.z9) + ((coalesce(p.devices, 0.0) - k.m10) / k.s10 - k.z10) * ((coalesce(p.devices, 0.0) - k.m10) / k.s10 - k.z10) + ((coalesce(p.mobile_share, 0.0) - k.m11) / k.s11 - k.z11) * ((coalesce(p.mobile_share, 0.0) - k.m11) / k.s11 - k.z11) + ((coalesce(p.profiles_created, 0.0) - k.m12) / k.s12 - k.z12) * ((coalesce(p.profiles_created, 0.0) - k.m12) / k.s12 - k.z12) + ((coalesce(p.support_contacts, 0.0) - k.m13) / k.s13 - k.z13) * ((coalesce(p.support_contacts, 0.0) - k.m13) / k.s13 - k.z13) + ((coalesce(p.network_km, 0.0) - k.m14) / k.s14 - k.z14) * ((coalesce(p.network_km, 0.0) - k.m14) / k.s14 - k.z14) AS d
  FROM parsed p CROSS JOIN centres k WHERE p.error IS NULL
),
scored AS (
  SELECT p.request_id, p.received_at, p.channel, p.customer_id, (SELECT run_id FROM best_run) AS run_id, CAST(d.cluster AS INTEGER) AS cluster, p.error
  FROM parsed p LEFT JOIN (
    SELECT request_id, cluster FROM req_dist QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY d, cluster) = 1
  ) d ON d.request_id = p.request_id
),
base AS (
  SELECT cluster, count(*) / sum(count(*)) OVER () AS p FROM segmented GROUP BY cluster
),
per_day AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, cluster, count(*) AS n
  FROM scored WHERE error IS NULL GROUP BY 1, 2
),
shares AS (
  SELECT d.day, d.cluster, d.n, d.n / sum(d.n) OVER (PARTITION BY d.day) AS q, b.p
  FROM per_day d LEFT JOIN base b ON b.cluster = d.cluster
)
SELECT day, CAST(sum(n) AS BIGINT) AS requests, CAST(count(*) AS INTEGER) AS segments,
       sum(CASE WHEN p > 0 AND q > 0 THEN (q - p) * ln(q / p) END) AS psi
FROM shares GROUP BY day
