-- The lookup as stored, typed by its declared schema.
SELECT * FROM payment_types
