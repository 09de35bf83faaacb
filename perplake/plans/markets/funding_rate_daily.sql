WITH used AS (
    SELECT * FROM typed_funding WHERE asset IS NOT NULL AND funding_rate IS NOT NULL
), spells AS (
    SELECT asset, ts, last(funding_rate ORDER BY sequence_length NULLS FIRST, id) AS rate, count(*) AS updates,
           coalesce(lead(ts) OVER (PARTITION BY asset ORDER BY ts), (floor(ts / 86400)::BIGINT + 1) * 86400) AS until_ts
    FROM used GROUP BY asset, ts
), pieces AS (
    SELECT *, least(until_ts, day_ts + 86400) - greatest(ts, day_ts) AS seconds
    FROM (SELECT *, unnest(range(floor(ts / 86400)::BIGINT * 86400, until_ts, 86400)) AS day_ts FROM spells)
)
SELECT asset, utc_day(day_ts) AS day, sum(if(ts >= day_ts, updates, 0))::BIGINT AS updates,
       sum(seconds)::BIGINT AS covered_seconds, sum(rate::DOUBLE * seconds) / sum(seconds) AS avg_rate,
       last(rate ORDER BY ts) AS close_rate
FROM pieces GROUP BY asset, day_ts
