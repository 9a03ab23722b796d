SELECT insert_id, abs(epoch_us("timestamp") - epoch_us(receive_timestamp)) // 1000 AS distance_ms
FROM logs WHERE "timestamp" IS NOT NULL AND receive_timestamp IS NOT NULL
