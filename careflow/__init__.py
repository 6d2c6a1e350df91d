"""Hospital demand and capacity analytics on Apache Spark."""

from careflow.scope import Scope
from careflow.session import build_session

__all__ = ["Scope", "build_session"]
