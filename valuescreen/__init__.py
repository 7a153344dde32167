"""Market-wide value screening of listed companies on Apache Spark."""

from valuescreen.config import Limits, ScreenConfig
from valuescreen.plans.delivery import Destination, RejectedTickersError
from valuescreen.plans.market import load_and_screen, run_screen
from valuescreen.plans.store import SourceStore
from valuescreen.screen.assessment import rescore, screen_results
from valuescreen.session import build_session
from valuescreen.sinks.history import read_history
from valuescreen.sinks.sql_table import SqlTable
from valuescreen.sources.requests import typed_lists
from valuescreen.sources.tables import Sources, read_table

__all__ = [
    "Destination",
    "Limits",
    "RejectedTickersError",
    "ScreenConfig",
    "SourceStore",
    "Sources",
    "SqlTable",
    "build_session",
    "load_and_screen",
    "read_history",
    "read_table",
    "rescore",
    "run_screen",
    "screen_results",
    "typed_lists",
]
