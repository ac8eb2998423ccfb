SELECT v.*, p.age, p.devices, p.mobile_share, p.profiles_created, p.support_contacts, p.network_km
FROM viewing_activity v JOIN customer_profile p ON v.customer_id = p.customer_id
QUALIFY row_number() OVER (PARTITION BY v.customer_id ORDER BY v.row_seq) = 1
