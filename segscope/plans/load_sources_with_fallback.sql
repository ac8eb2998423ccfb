SELECT *, 'primary' AS source FROM customer_profile
