"""Battery-check reminder campaigns for smart-lock fleets, on Apache Spark.

The library finds overdue locks, notifies their users, records the resulting clicks and battery checks, and reports
on campaign effectiveness.
"""

from latchwork.session import build_session
from latchwork.sources.store import Store, open_tables

__all__ = ["Store", "build_session", "open_tables"]
