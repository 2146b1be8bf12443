-- Raw trips with their payment method name.
SELECT t.*, p.payment_type_name
FROM trip_extracts t LEFT JOIN payment_types p ON t.payment_type = p.payment_type_id
