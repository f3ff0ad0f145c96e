-- The delivered rows per UTC hour and label once all rows have arrived.
SELECT make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(op_time)))))
           AS hour_start,
       op_type, count(*) AS row_count,
       count(*) FILTER (epoch_us(arrived_at) - epoch_us(op_time) > 3600000000) AS late_rows,
       min(id) AS min_id, max(id) AS max_id
FROM sent_rows
GROUP BY hour_start, op_type
