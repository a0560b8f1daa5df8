"""Rebuild and analyse conversations from raw chat exports with Spark."""

from threadtrace.plans.reconstruction import rebuild
from threadtrace.settings import ExportSettings
from threadtrace.sources.message_files import load_messages

__all__ = ["ExportSettings", "load_messages", "rebuild"]
__version__ = "0.2.0"
