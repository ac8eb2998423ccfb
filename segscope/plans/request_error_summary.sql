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
  SELECT request_id, customer_id, missing,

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
)
SELECT 'not an object' AS reason, CAST(NULL AS VARCHAR) AS feature, CAST(count(*) AS BIGINT) AS requests
FROM parsed WHERE error = 'not an object' HAVING count(*) > 0
UNION ALL
SELECT 'missing', feature, CAST(count(*) AS BIGINT) FROM (SELECT unnest(missing) AS feature FROM parsed WHERE error IS NOT NULL) GROUP BY feature
