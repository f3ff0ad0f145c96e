-- Epoch seconds and clock text of every event.
SELECT event_id,
       epoch(date_trunc('second', ts))::BIGINT AS epoch_seconds,
       strftime(ts, '%d/%m/%Y %H:%M:%S.%S') AS clock_text
FROM events
