"""Defaults shared by the ready-made jobs."""

from __future__ import annotations

import datetime as dt

# The snapshot date the reports are computed for ("today" of the warehouse copy).
# Fixing it makes every report repeatable; pass another date for a live run.
REPORT_AS_OF = dt.date(2026, 11, 5)
