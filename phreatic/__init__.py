"""Spark jobs for field inspections of groundwater instruments."""

from phreatic.session import build_session, configure
from phreatic.settings import Settings

__all__ = ["Settings", "build_session", "configure"]
