WITH lines AS (
  SELECT f.customer_id, f.row_seq,
    CASE WHEN isnan(CAST(f.hours_month AS DOUBLE)) OR isinf(CAST(f.hours_month AS DOUBLE)) THEN NULL ELSE CAST(f.hours_month AS DOUBLE) END AS hours_month,
    CASE WHEN isnan(CASE WHEN regexp_full_match(trim(f.spend_month, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f.spend_month, ' ' || chr(9)) AS DOUBLE) END) OR isinf(CASE WHEN regexp_full_match(trim(f.spend_month, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f.spend_month, ' ' || chr(9)) AS DOUBLE) END) THEN NULL ELSE CASE WHEN regexp_full_match(trim(f.spend_month, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f.spend_month, ' ' || chr(9)) AS DOUBLE) END END AS spend_month,
    CASE WHEN isnan(CAST(f.titles_viewed AS DOUBLE)) OR isinf(CAST(f.titles_viewed AS DOUBLE)) THEN NULL ELSE CAST(f.titles_viewed AS DOUBLE) END AS titles_viewed,
    CASE WHEN isnan(CAST(f.sessions_week AS DOUBLE)) OR isinf(CAST(f.sessions_week AS DOUBLE)) THEN NULL ELSE CAST(f.sessions_week AS DOUBLE) END AS sessions_week,
    CASE WHEN isnan(CAST(f.completion_pct AS DOUBLE)) OR isinf(CAST(f.completion_pct AS DOUBLE)) THEN NULL ELSE CAST(f.completion_pct AS DOUBLE) END AS completion_pct,
    CASE WHEN isnan(CAST(f.avg_session_min AS DOUBLE)) OR isinf(CAST(f.avg_session_min AS DOUBLE)) THEN NULL ELSE CAST(f.avg_session_min AS DOUBLE) END AS avg_session_min,
    CASE WHEN isnan(CAST(f.genres_count AS DOUBLE)) OR isinf(CAST(f.genres_count AS DOUBLE)) THEN NULL ELSE CAST(f.genres_count AS DOUBLE) END AS genres_count,
    CASE WHEN isnan(CAST(f.promo_share AS DOUBLE)) OR isinf(CAST(f.promo_share AS DOUBLE)) THEN NULL ELSE CAST(f.promo_share AS DOUBLE) END AS promo_share,
    CASE WHEN isnan(CAST(f.tenure_months AS DOUBLE)) OR isinf(CAST(f.tenure_months AS DOUBLE)) THEN NULL ELSE CAST(f.tenure_months AS DOUBLE) END AS tenure_months
  FROM viewing_activity f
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
    quantile_cont(tenure_months, 0.25) AS tenure_months_q1, quantile_cont(tenure_months, 0.75) AS tenure_months_q3
  FROM lines
)
SELECT l.customer_id, l.row_seq,
    CASE WHEN l.hours_month < q.hours_month_q1 - 1.5 * (q.hours_month_q3 - q.hours_month_q1) THEN q.hours_month_q1 - 1.5 * (q.hours_month_q3 - q.hours_month_q1)
         WHEN l.hours_month > q.hours_month_q3 + 1.5 * (q.hours_month_q3 - q.hours_month_q1) THEN q.hours_month_q3 + 1.5 * (q.hours_month_q3 - q.hours_month_q1)
         ELSE l.hours_month END AS hours_month,
    CASE WHEN l.spend_month < q.spend_month_q1 - 1.5 * (q.spend_month_q3 - q.spend_month_q1) THEN q.spend_month_q1 - 1.5 * (q.spend_month_q3 - q.spend_month_q1)
         WHEN l.spend_month > q.spend_month_q3 + 1.5 * (q.spend_month_q3 - q.spend_month_q1) THEN q.spend_month_q3 + 1.5 * (q.spend_month_q3 - q.spend_month_q1)
         ELSE l.spend_month END AS spend_month,
    CASE WHEN l.titles_viewed < q.titles_viewed_q1 - 1.5 * (q.titles_viewed_q3 - q.titles_viewed_q1) THEN q.titles_viewed_q1 - 1.5 * (q.titles_viewed_q3 - q.titles_viewed_q1)
         WHEN l.titles_viewed > q.titles_viewed_q3 + 1.5 * (q.titles_viewed_q3 - q.titles_viewed_q1) THEN q.titles_viewed_q3 + 1.5 * (q.titles_viewed_q3 - q.titles_viewed_q1)
         ELSE l.titles_viewed END AS titles_viewed,
    CASE WHEN l.sessions_week < q.sessions_week_q1 - 1.5 * (q.sessions_week_q3 - q.sessions_week_q1) THEN q.sessions_week_q1 - 1.5 * (q.sessions_week_q3 - q.sessions_week_q1)
         WHEN l.sessions_week > q.sessions_week_q3 + 1.5 * (q.sessions_week_q3 - q.sessions_week_q1) THEN q.sessions_week_q3 + 1.5 * (q.sessions_week_q3 - q.sessions_week_q1)
         ELSE l.sessions_week END AS sessions_week,
    CASE WHEN l.completion_pct < q.completion_pct_q1 - 1.5 * (q.completion_pct_q3 - q.completion_pct_q1) THEN q.completion_pct_q1 - 1.5 * (q.completion_pct_q3 - q.completion_pct_q1)
         WHEN l.completion_pct > q.completion_pct_q3 + 1.5 * (q.completion_pct_q3 - q.completion_pct_q1) THEN q.completion_pct_q3 + 1.5 * (q.completion_pct_q3 - q.completion_pct_q1)
         ELSE l.completion_pct END AS completion_pct,
    CASE WHEN l.avg_session_min < q.avg_session_min_q1 - 1.5 * (q.avg_session_min_q3 - q.avg_session_min_q1) THEN q.avg_session_min_q1 - 1.5 * (q.avg_session_min_q3 - q.avg_session_min_q1)
         WHEN l.avg_session_min > q.avg_session_min_q3 + 1.5 * (q.avg_session_min_q3 - q.avg_session_min_q1) THEN q.avg_session_min_q3 + 1.5 * (q.avg_session_min_q3 - q.avg_session_min_q1)
         ELSE l.avg_session_min END AS avg_session_min,
    CASE WHEN l.genres_count < q.genres_count_q1 - 1.5 * (q.genres_count_q3 - q.genres_count_q1) THEN q.genres_count_q1 - 1.5 * (q.genres_count_q3 - q.genres_count_q1)
         WHEN l.genres_count > q.genres_count_q3 + 1.5 * (q.genres_count_q3 - q.genres_count_q1) THEN q.genres_count_q3 + 1.5 * (q.genres_count_q3 - q.genres_count_q1)
         ELSE l.genres_count END AS genres_count,
    CASE WHEN l.promo_share < q.promo_share_q1 - 1.5 * (q.promo_share_q3 - q.promo_share_q1) THEN q.promo_share_q1 - 1.5 * (q.promo_share_q3 - q.promo_share_q1)
         WHEN l.promo_share > q.promo_share_q3 + 1.5 * (q.promo_share_q3 - q.promo_share_q1) THEN q.promo_share_q3 + 1.5 * (q.promo_share_q3 - q.promo_share_q1)
         ELSE l.promo_share END AS promo_share,
    CASE WHEN l.tenure_months < q.tenure_months_q1 - 1.5 * (q.tenure_months_q3 - q.tenure_months_q1) THEN q.tenure_months_q1 - 1.5 * (q.tenure_months_q3 - q.tenure_months_q1)
         WHEN l.tenure_months > q.tenure_months_q3 + 1.5 * (q.tenure_months_q3 - q.tenure_months_q1) THEN q.tenure_months_q3 + 1.5 * (q.tenure_months_q3 - q.tenure_months_q1)
         ELSE l.tenure_months END AS tenure_months
FROM lines l CROSS JOIN quartiles q
