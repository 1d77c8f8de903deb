SELECT s.*, d.email AS previous_email, d.datetime_updated AS previous_updated
FROM customer_snapshot AS s JOIN dim_customer AS d ON s.customer_id = d.customer_id
WHERE d.is_current AND s.datetime_updated > d.datetime_updated
