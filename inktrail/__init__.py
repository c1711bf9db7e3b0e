"""Event-log ingestion and analytics for a shared-documents app, on Apache Spark."""

from inktrail.session import build_session, configure
from inktrail.sources.store import Store

__all__ = ["Store", "build_session", "configure"]
