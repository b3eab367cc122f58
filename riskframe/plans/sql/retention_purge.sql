-- Stored events kept by a 90-day retention period ending at the end of the latest event day.
WITH clock AS (
    SELECT (floor(max(epoch_us(event_time)) / 86400000000) + 1) * 86400000000 AS as_of_us FROM transaction_events
)
SELECT e.* FROM transaction_events e, clock WHERE epoch_us(e.event_time) >= clock.as_of_us - 90 * 86400000000
