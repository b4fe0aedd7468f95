"""Default parameters of the reports and jobs, and the shared valid-row SQL.

Reports that need a run time use ``DEFAULT_RUN_TIME`` when the caller gives
none; the TTL reports use ``DEFAULT_TTL_NOW`` with a six-hour interval.
"""

from __future__ import annotations

from featurefold.functions.predicates import DEFAULT_EXCHANGES
from featurefold.functions.runtime import parse_run_time

DEFAULT_RUN_TIME = "2026-02-20T07:50:00"
DEFAULT_RUN = parse_run_time(DEFAULT_RUN_TIME)
DEFAULT_LOOKBACK = 604800
DEFAULT_TTL_NOW = 1772193600  # 2026-02-27T12:00:00 UTC
DEFAULT_TTL_INTERVAL_SECONDS = 21600
DEFAULT_HORIZON = 605820

_T = DEFAULT_RUN.epoch
_EXCHANGES_SQL = ", ".join(f"'{e}'" for e in DEFAULT_EXCHANGES)

# Valid in-app impressions of any time with their derived keys (DuckDB).
VALID_ANY_TIME_SQL = f"""
SELECT impression_id, ingest_unixtime, ifa, exchange,
       concat_ws('__', ad_placement, ad_format_type) AS adunit,
       concat_ws('__', activity, traffic_type) AS activity,
       app_id, request_unixtime,
       request_unixtime - ((request_unixtime % 86400) + 86400) % 86400 AS trunc_day_request_unixtime
FROM impressions
WHERE request_unixtime IS NOT NULL
  AND (publisher_type IS NULL OR lower(publisher_type) = 'app')
  AND ifa IS NOT NULL AND length(ifa) = 32 AND ifa <> repeat('0', 32)
  AND exchange IN ({_EXCHANGES_SQL})
"""

# Those that arrived within two weeks of their event (DuckDB).
TIMELY_SQL = f"SELECT * FROM ({VALID_ANY_TIME_SQL}) WHERE ingest_unixtime - request_unixtime BETWEEN 0 AND 1209600"

# Those of the default run's window.
VALID_IMPRESSIONS_SQL = f"""
SELECT * FROM ({VALID_ANY_TIME_SQL})
WHERE request_unixtime BETWEEN {_T - DEFAULT_LOOKBACK} AND {_T}
"""

# Window rows of the default run (DuckDB): daily counts and the device TTL.
WINDOW_ROWS_SQL = f"""
WITH valid AS ({VALID_IMPRESSIONS_SQL}),
counts AS (
  SELECT ifa, exchange, adunit, activity, app_id, trunc_day_request_unixtime,
         CAST(count(*) AS BIGINT) AS impression_count,
         max(request_unixtime) AS max_request_unixtime
  FROM valid GROUP BY ALL)
SELECT *, CAST({DEFAULT_HORIZON} - ({_T} - max(max_request_unixtime) OVER (PARTITION BY ifa)) AS BIGINT) AS ttl
FROM counts
"""
