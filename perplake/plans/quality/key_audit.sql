WITH ids AS (
    SELECT 'trades' AS table_name, count(*) AS copies, count(DISTINCT t) AS variants FROM trades t GROUP BY id
    UNION ALL SELECT 'transfers', count(*), count(DISTINCT t) FROM transfers t GROUP BY id
    UNION ALL SELECT 'futures_orders', count(*), count(DISTINCT t) FROM futures_orders t GROUP BY id
    UNION ALL SELECT 'funding_rates', count(*), count(DISTINCT t) FROM funding_rates t GROUP BY id
    UNION ALL SELECT 'position_versions', count(*), count(DISTINCT t) FROM position_versions t GROUP BY id
    UNION ALL SELECT 'stat_versions', count(*), count(DISTINCT t) FROM stat_versions t GROUP BY id
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, coalesce(sum(variants), 0)::BIGINT AS distinct_rows,
       count(copies) AS distinct_ids, count(*) FILTER (WHERE copies > 1) AS repeated_ids,
       count(*) FILTER (WHERE variants > 1) AS changing_ids, coalesce(max(copies), 0) AS max_rows_per_id,
       row_count = distinct_ids AS is_unique
FROM unnest(['trades', 'transfers', 'futures_orders', 'funding_rates', 'position_versions', 'stat_versions'])
     AS names (table_name)
LEFT JOIN ids USING (table_name)
GROUP BY table_name
