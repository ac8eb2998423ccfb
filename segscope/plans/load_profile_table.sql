WITH checked AS (
  SELECT s.line_no,
    CASE WHEN ((CASE WHEN trim(s.customer_id, ' ') = '' THEN NULL ELSE trim(s.customer_id, ' ') END) IS NOT NULL AND regexp_full_match(CASE WHEN trim(s.customer_id, ' ') = '' THEN NULL ELSE trim(s.customer_id, ' ') END, '[0-9]{1,18}')) THEN CAST(CASE WHEN trim(s.customer_id, ' ') = '' THEN NULL ELSE trim(s.customer_id, ' ') END AS BIGINT) END AS customer_id,
    CASE WHEN regexp_full_match(CASE WHEN trim(s.age, ' ') = '' THEN NULL ELSE trim(s.age, ' ') END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN trim(s.age, ' ') = '' THEN NULL ELSE trim(s.age, ' ') END AS INTEGER) END AS age,
    CASE WHEN regexp_full_match(CASE WHEN trim(s.devices, ' ') = '' THEN NULL ELSE trim(s.devices, ' ') END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN trim(s.devices, ' ') = '' THEN NULL ELSE trim(s.devices, ' ') END AS INTEGER) END AS devices,
    CASE WHEN regexp_full_match(CASE WHEN trim(s.mobile_share, ' ') = '' THEN NULL ELSE trim(s.mobile_share, ' ') END, '[+-]?([0-9]{1,8}([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN trim(s.mobile_share, ' ') = '' THEN NULL ELSE trim(s.mobile_share, ' ') END AS DECIMAL(12,4)) END AS mobile_share,
    CASE WHEN regexp_full_match(CASE WHEN trim(s.profiles_created, ' ') = '' THEN NULL ELSE trim(s.profiles_created, ' ') END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN trim(s.profiles_created, ' ') = '' THEN NULL ELSE trim(s.profiles_created, ' ') END AS INTEGER) END AS profiles_created,
    CASE WHEN regexp_full_match(CASE WHEN trim(s.support_contacts, ' ') = '' THEN NULL ELSE trim(s.support_contacts, ' ') END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN trim(s.support_contacts, ' ') = '' THEN NULL ELSE trim(s.support_contacts, ' ') END AS INTEGER) END AS support_contacts,
    CASE WHEN regexp_full_match(CASE WHEN trim(s.network_km, ' ') = '' THEN NULL ELSE trim(s.network_km, ' ') END, '[+-]?([0-9]{1,8}([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN trim(s.network_km, ' ') = '' THEN NULL ELSE trim(s.network_km, ' ') END AS DECIMAL(12,4)) END AS network_km,
    CASE WHEN NOT ((CASE WHEN trim(s.customer_id, ' ') = '' THEN NULL ELSE trim(s.customer_id, ' ') END) IS NOT NULL AND regexp_full_match(CASE WHEN trim(s.customer_id, ' ') = '' THEN NULL ELSE trim(s.customer_id, ' ') END, '[0-9]{1,18}')) THEN 'bad_key' WHEN (CASE WHEN NOT ((CASE WHEN trim(s.age, ' ') = '' THEN NULL ELSE trim(s.age, ' ') END) IS NULL OR (CASE WHEN regexp_full_match(CASE WHEN trim(s.age, ' ') = '' THEN NULL ELSE trim(s.age, ' ') END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN trim(s.age, ' ') = '' THEN NULL ELSE trim(s.age, ' ') END AS INTEGER) END) IS NOT NULL) THEN 'age' WHEN NOT ((CASE WHEN trim(s.devices, ' ') = '' THEN NULL ELSE trim(s.devices, ' ') END) IS NULL OR (CASE WHEN regexp_full_match(CASE WHEN trim(s.devices, ' ') = '' THEN NULL ELSE trim(s.devices, ' ') END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN trim(s.devices, ' ') = '' THEN NULL ELSE trim(s.devices, ' ') END AS INTEGER) END) IS NOT NULL) THEN 'devices' WHEN NOT ((CASE WHEN trim(s.mobile_share, ' ') = '' THEN NULL ELSE trim(s.mobile_share, ' ') END) IS NULL OR (CASE WHEN regexp_full_match(CASE WHEN trim(s.mobile_share, ' ') = '' THEN NULL ELSE trim(s.mobile_share, ' ') END, '[+-]?([0-9]{1,8}([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN trim(s.mobile_share, ' ') = '' THEN NULL ELSE trim(s.mobile_share, ' ') END AS DECIMAL(12,4)) END) IS NOT NULL) THEN 'mobile_share' WHEN NOT ((CASE WHEN trim(s.profiles_created, ' ') = '' THEN NULL ELSE trim(s.profiles_created, ' ') END) IS NULL OR (CASE WHEN regexp_full_match(CASE WHEN trim(s.profiles_created, ' ') = '' THEN NULL ELSE trim(s.profiles_created, ' ') END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN trim(s.profiles_created, ' ') = '' THEN NULL ELSE trim(s.profiles_created, ' ') END AS INTEGER) END) IS NOT NULL) THEN 'profiles_created' WHEN NOT ((CASE WHEN trim(s.support_contacts, ' ') = '' THEN NULL ELSE trim(s.support_contacts, ' ') END) IS NULL OR (CASE WHEN regexp_full_match(CASE WHEN trim(s.support_contacts, ' ') = '' THEN NULL ELSE trim(s.support_contacts, ' ') END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN trim(s.support_contacts, ' ') = '' THEN NULL ELSE trim(s.support_contacts, ' ') END AS INTEGER) END) IS NOT NULL) THEN 'support_contacts' WHEN NOT ((CASE WHEN trim(s.network_km, ' ') = '' THEN NULL ELSE trim(s.network_km, ' ') END) IS NULL OR (CASE WHEN regexp_full_match(CASE WHEN trim(s.network_km, ' ') = '' THEN NULL ELSE trim(s.network_km, ' ') END, '[+-]?([0-9]{1,8}([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN trim(s.network_km, ' ') = '' THEN NULL ELSE trim(s.network_km, ' ') END AS DECIMAL(12,4)) END) IS NOT NULL) THEN 'network_km' END) IS NOT NULL THEN 'bad_value' END AS reason,
    CASE WHEN ((CASE WHEN trim(s.customer_id, ' ') = '' THEN NULL ELSE trim(s.customer_id, ' ') END) IS NOT NULL AND regexp_full_match(CASE WHEN trim(s.customer_id, ' ') = '' THEN NULL ELSE trim(s.customer_id, ' ') END, '[0-9]{1,18}')) THEN CASE WHEN NOT ((CASE WHEN trim(s.age, ' ') = '' THEN NULL ELSE trim(s.age, ' ') END) IS NULL OR (CASE WHEN regexp_full_match(CASE WHEN trim(s.age, ' ') = '' THEN NULL ELSE trim(s.age, ' ') END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN trim(s.age, ' ') = '' THEN NULL ELSE trim(s.age, ' ') END AS INTEGER) END) IS NOT NULL) THEN 'age' WHEN NOT ((CASE WHEN trim(s.devices, ' ') = '' THEN NULL ELSE trim(s.devices, ' ') END) IS NULL OR (CASE WHEN regexp_full_match(CASE WHEN trim(s.devices, ' ') = '' THEN NULL ELSE trim(s.devices, ' ') END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN trim(s.devices, ' ') = '' THEN NULL ELSE trim(s.devices, ' ') END AS INTEGER) END) IS NOT NULL) THEN 'devices' WHEN NOT ((CASE WHEN trim(s.mobile_share, ' ') = '' THEN NULL ELSE trim(s.mobile_share, ' ') END) IS NULL OR (CASE WHEN regexp_full_match(CASE WHEN trim(s.mobile_share, ' ') = '' THEN NULL ELSE trim(s.mobile_share, ' ') END, '[+-]?([0-9]{1,8}([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN trim(s.mobile_share, ' ') = '' THEN NULL ELSE trim(s.mobile_share, ' ') END AS DECIMAL(12,4)) END) IS NOT NULL) THEN 'mobile_share' WHEN NOT ((CASE WHEN trim(s.profiles_created, ' ') = '' THEN NULL ELSE trim(s.profiles_created, ' ') END) IS NULL OR (CASE WHEN regexp_full_match(CASE WHEN trim(s.profiles_created, ' ') = '' THEN NULL ELSE trim(s.profiles_created, ' ') END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN trim(s.profiles_created, ' ') = '' THEN NULL ELSE trim(s.profiles_created, ' ') END AS INTEGER) END) IS NOT NULL) THEN 'profiles_created' WHEN NOT ((CASE WHEN trim(s.support_contacts, ' ') = '' THEN NULL ELSE trim(s.support_contacts, ' ') END) IS NULL OR (CASE WHEN regexp_full_match(CASE WHEN trim(s.support_contacts, ' ') = '' THEN NULL ELSE trim(s.support_contacts, ' ') END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN trim(s.support_contacts, ' ') = '' THEN NULL ELSE trim(s.support_contacts, ' ') END AS INTEGER) END) IS NOT NULL) THEN 'support_contacts' WHEN NOT ((CASE WHEN trim(s.network_km, ' ') = '' THEN NULL ELSE trim(s.network_km, ' ') END) IS NULL OR (CASE WHEN regexp_full_match(CASE WHEN trim(s.network_km, ' ') = '' THEN NULL ELSE trim(s.network_km, ' ') END, '[+-]?([0-9]{1,8}([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN trim(s.network_km, ' ') = '' THEN NULL ELSE trim(s.network_km, ' ') END AS DECIMAL(12,4)) END) IS NOT NULL) THEN 'network_km' END END AS column_name
  FROM profile_staging s
),
valid AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id) AS holders FROM checked WHERE reason IS NULL
)
SELECT customer_id, age, devices, mobile_share, profiles_created, support_contacts, network_km FROM valid WHERE holders = 1
