"""Customer event analytics on Apache Spark."""

from trailtally.session import build_session

__all__ = ["build_session"]
