WITH dated AS (
    SELECT id, block, is_open, asset, size, utc_day(ts) AS changed_on FROM typed_positions
), days AS (
    SELECT unnest(generate_series(min(changed_on), max(changed_on), INTERVAL 1 DAY))::DATE AS day FROM dated
), states AS (
    SELECT day, id, max(block) AS block FROM days JOIN dated ON changed_on <= day GROUP BY day, id
)
SELECT day, asset, count(*) AS open_positions, sum(greatest(size, 0)) AS long_size,
       -sum(least(size, 0)) AS short_size, sum(size) AS skew
FROM states JOIN dated USING (id, block)
WHERE is_open AND asset IS NOT NULL AND size IS NOT NULL
GROUP BY day, asset
