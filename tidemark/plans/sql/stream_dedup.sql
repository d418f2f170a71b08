-- One message per distinct payload text: the earliest received, ties to the lowest id.
SELECT msg_id, received_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY payload ORDER BY received_at, msg_id) AS rn FROM kline_update)
WHERE rn = 1
