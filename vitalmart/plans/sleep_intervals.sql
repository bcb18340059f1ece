-- Sleep length in seconds, mart minutes (seconds rounded half away from zero, then truncated) and canonical minutes.
WITH arrivals AS (
    SELECT * FROM wearable_records WHERE resource = 'sleeps' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), objects AS (
    SELECT seq, payload::JSON AS j FROM arrivals WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
), times AS (
    SELECT seq,
        CASE WHEN json_type(j, '$.start') = 'VARCHAR' AND regexp_matches(j->>'$.start', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
             THEN TRY_CAST(j->>'$.start' AS TIMESTAMPTZ) END AS s,
        CASE WHEN json_type(j, '$.end') = 'VARCHAR' AND regexp_matches(j->>'$.end', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
             THEN TRY_CAST(j->>'$.end' AS TIMESTAMPTZ) END AS e
    FROM objects
), micros AS (
    SELECT seq, epoch_us(e) - epoch_us(s) AS us FROM times
)
SELECT seq, us / 1000000.0 AS seconds,
    CAST(trunc(round(us / 1000000.0) / 60) AS INTEGER) AS mart_minutes,
    CAST(trunc(us / 60000000.0) AS INTEGER) AS canonical_minutes
FROM micros
