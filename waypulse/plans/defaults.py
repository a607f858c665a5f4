"""Default as-of timestamp and lookback periods for the named queries."""

from datetime import datetime, timedelta, timezone

AS_OF = datetime(2025, 4, 14, tzinfo=timezone.utc)
DASHBOARD_RANGE = timedelta(hours=6)
SCORING_PERIOD = timedelta(days=7)
