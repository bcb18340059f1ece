-- The single latest body measurement by (batch_id, seq).
SELECT account_id,
    CASE WHEN json_type(payload::JSON, '$.height_meter') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(payload->>'$.height_meter' AS DOUBLE) END AS height_meter,
    CASE WHEN json_type(payload::JSON, '$.weight_kilogram') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(payload->>'$.weight_kilogram' AS DOUBLE) END AS weight_kilogram,
    CASE WHEN json_type(payload::JSON, '$.max_heart_rate') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(payload->>'$.max_heart_rate' AS INTEGER) END AS max_heart_rate,
    batch_id, seq
FROM wearable_records
WHERE resource = 'body' AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
ORDER BY batch_id DESC, seq DESC
LIMIT 1
