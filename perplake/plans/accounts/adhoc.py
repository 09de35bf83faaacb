"""Ad hoc SQL over the typed entity tables, read directly from the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from perplake.ingest.entities import ENTITIES
from perplake.ingest.sync import decode_latest_records
from perplake.sinks.files import SharedPath

ACCOUNT_SUMMARY_SQL = """
SELECT account,
       count_if(kind = 'trade') AS trades,
       coalesce(sum(amount) FILTER (WHERE kind = 'trade'), 0) AS fees_paid,
       max(ts) AS last_trade_ts,
       coalesce(sum(amount) FILTER (WHERE kind = 'transfer'), 0) AS net_transfers,
       count_if(kind = 'order' AND is_live) AS pending_orders,
       count_if(kind = 'position' AND is_live) AS open_positions
FROM (
    SELECT account, 'trade' AS kind, fees_paid AS amount, ts, NULL AS is_live FROM trades
    UNION ALL SELECT account, 'transfer', size, NULL, NULL FROM transfers
    UNION ALL SELECT account, 'order', NULL, NULL, status = 'Pending' FROM futures_orders
    UNION ALL SELECT account, 'position', NULL, NULL, is_open FROM positions
)
WHERE account IS NOT NULL
GROUP BY account
"""


def query_feeds(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run a SQL query over `trades`, `transfers`, `futures_orders`, `funding_rates`, `positions` and `stats`.

    Each has the schema of its stored table and one row per id. The names are CTEs scoped to this query, so the
    session's views are unaffected. Only the feeds and columns that the query uses are read.
    """
    tables = {
        entity.table: decode_latest_records(entity, entity.feed.raw(spark, data_dir))
        for entity in ENTITIES
        if SharedPath(spark, entity.feed.path(data_dir)).exists()
    }
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_sql = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} ({escaped_sql}\n)", **tables)


def adhoc_sql_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each account's trades, fees, net transfers, pending orders and open positions using SQL."""
    return query_feeds(spark, data_dir, ACCOUNT_SUMMARY_SQL)
