-- Requests per method, path and status code.
SELECT method, path, status_code, count(*) AS requests
FROM request_log
GROUP BY method, path, status_code
