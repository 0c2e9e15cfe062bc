"""Spark pipelines that turn raw company, people and buying-signal data into ranked B2B leads."""

from leadmill.runtime import build_session, local_session
from leadmill.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings", "build_session", "local_session"]
