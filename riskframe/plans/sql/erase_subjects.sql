-- Stored events of customers who did not ask for erasure.
SELECT e.* FROM transaction_events e
WHERE NOT EXISTS (SELECT 1 FROM erasure_requests r WHERE r.customer_token = e.customer_token)
