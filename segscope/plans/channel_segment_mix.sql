WITH requests AS (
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
  SELECT request_id, channel, customer_id, missing,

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
req_dist AS (
  SELECT p.request_id, k.cluster, ((coalesce(p.hours_month, 0.0) - k.m0) / k.s0 - k.z0) * ((coalesce(p.hours_month, 0.0) - k.m0) / k.s0 - k.z0) + ((coalesce(p.spend_month, 0.0) - k.m1) / k.s1 - k.z1) * ((coalesce(p.spend_month, 0.0) - k.m1) / k.s1 - k.z1) + ((coalesce(p.titles_viewed, 0.0) - k.m2) / k.s2 - k.z2) * ((coalesce(p.titles_viewed, 0.0) - k.m2) / k.s2 - k.z2) + ((coalesce(p.sessions_week, 0.0) - k.m3) / k.s3 - k.z3) * ((coalesce(p.sessions_week, 0.0) - k.m3) / k.s3 - k.z3) + ((coalesce(p.completion_pct, 0.0) - k.m4) / k.s4 - k.z4) * ((coalesce(p.completion_pct, 0.0) - k.m4) / k.s4 - k.z4) + ((coalesce(p.avg_session_min, 0.0) - k.m5) / k.s5 - k.z5) * ((coalesce(p.avg_session_min, 0.0) - k.m5) / k.s5 - k.z5) + ((coalesce(p.genres_count, 0.0) - k.m6) / k.s6 - k.z6) * ((coalesce(p.genres_count, 0.0) - k.m6) / k.s6 - k.z6) + ((coalesce(p.promo_share, 0.0) - k.m7) / k.s7 - k.z7) * ((coalesce(p.promo_share, 0.0) - k.m7) / k.s7 - k.z7) + ((coalesce(p.tenure_months, 0.0) - k.m8) / k.s8 - k.z8) * ((coalesce(p.tenure_months, 0.0) - k.m8) / k.s8 - k.z8) + ((coalesce(p.age, 0.0) - k.m9) / k.s9 - k.z9) * ((coalesce(p.age, 0.0) - k.m9) / k.s9 - k.z9) + ((coalesce(p.devices, 0.0) - k.m10) / k.s10 - k.z10) * ((coalesce(p.devices, 0.0) - k.m10) / k.s10 - k.z10) + ((coalesce(p.mobile_share, 0.0) - k.m11) / k.s11 - k.z11) * ((coalesce(p.mobile_share, 0.0) - k.m11) / k.s11 - k.z11) + ((coalesce(p.profiles_created, 0.0) - k.m12) / k.s12 - k.z12) * ((coalesce(p.profiles_created, 0.0) - k.m12) / k.s12 - k.z12) + ((coalesce(p.support_contacts, 0.0) - k.m13) / k.s13 - k.z13) * ((coalesce(p.support_contacts, 0.0) - k.m13) / k.s13 - k.z13) + ((coalesce(p.network_km, 0.0) - k.m14) / k.s14 - k.z14) * ((coalesce(p.network_km, 0.0) - k.m14) / k.s14 - k.z14) AS d
  FROM parsed p CROSS JOIN centres k WHERE p.error IS NULL
),
scored AS (
  SELECT p.request_id, p.channel, p.customer_id, (SELECT run_id FROM best_run) AS run_id, CAST(d.cluster AS INTEGER) AS cluster, p.error
  FROM parsed p LEFT JOIN (
    SELECT request_id, cluster FROM req_dist QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY d, cluster) = 1
  ) d ON d.request_id = p.request_id
),
counts AS (
  SELECT coalesce(lower(trim(channel)), 'unknown') AS channel, cluster, CAST(count(*) AS BIGINT) AS requests
  FROM scored WHERE error IS NULL
  GROUP BY 1, 2
)
SELECT channel, cluster, requests,
  (CASE WHEN round_even(100.0 * requests / sum(requests) OVER (PARTITION BY channel) * 10.0, 0) / 10.0 = 0 THEN 0.0 ELSE round_even(100.0 * requests / sum(requests) OVER (PARTITION BY channel) * 10.0, 0) / 10.0 END) AS share_pct
FROM counts
