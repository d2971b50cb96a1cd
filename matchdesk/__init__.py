"""Match incoming customers with the sales agents best placed to serve them, on Spark."""

from matchdesk.config import Request, Weights
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.shortlist import best_agents
from matchdesk.operators.single_request import rank_for_request
from matchdesk.operators.upkeep import read_last_refresh
from matchdesk.session import build_session
from matchdesk.sources.store import StoredTable
from matchdesk.sources.tables import History, read_history

__all__ = [
    "History",
    "Request",
    "Scorebook",
    "StoredTable",
    "Weights",
    "best_agents",
    "build_session",
    "rank_for_request",
    "read_history",
    "read_last_refresh",
]
