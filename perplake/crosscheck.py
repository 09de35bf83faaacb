"""Reference SQL queries, in DuckDB's dialect, for validating job results.

Each job's query is stored next to its module as `<job>.sql`. It expresses the expected result as directly as possible,
without regard for scalability, and builds on the decoded tables in `sources/decoded_feeds.sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

DECODED_FEEDS_SQL_PATH = Path(__file__).parent / "sources" / "decoded_feeds.sql"


def _numeric_decoder_sql(pattern: str, sql_type: str, multiplier: str = "1") -> str:
    return f"CASE WHEN regexp_full_match($, '{pattern}') THEN TRY_CAST($ AS {sql_type}) * {multiplier} END"


# Macros available to the reference queries. `$` is the placeholder for the argument.
SQL_MACROS = {
    "amount": _numeric_decoder_sql(
        "-?[0-9]{1,38}", "DECIMAL(38, 0)", "0.000000000000000001"
    ),
    "micro_amount": _numeric_decoder_sql("-?[0-9]{1,38}", "DECIMAL(38, 0)", "0.000001"),
    "integer_text": _numeric_decoder_sql("-?[0-9]{1,18}", "BIGINT"),
    "plain_decimal": _numeric_decoder_sql(
        "-?[0-9]{1,20}([.][0-9]{1,18})?", "DECIMAL(38, 18)"
    ),
    "hex_text": "CASE WHEN regexp_full_match($, '0x([0-9a-fA-F]{2})*') "
    "THEN replace(try(decode(unhex(substr($, 3)))), chr(0), '') END",
    "utc_day": "(DATE '1970-01-01' + floor(($) / 86400)::INTEGER)",
}


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference SQL as a self-contained query over the raw feed views, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    query = (
        f"{DECODED_FEEDS_SQL_PATH.read_text()}SELECT * FROM (\n{sql_path.read_text()})"
    )
    macro_pattern = rf"\b({'|'.join(SQL_MACROS)})\(([^()]*)\)"
    return re.sub(
        macro_pattern, lambda match: SQL_MACROS[match[1]].replace("$", match[2]), query
    )
