"""Default parameters of the jobs. ``AS_OF`` stands in for the wall clock so reruns are reproducible."""

from __future__ import annotations

import datetime as dt

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RETENTION_DAYS = 300
# Activity keys at or below this value are too small to be a trustworthy retention cutoff.
KEY_FLOOR = 11699424969
