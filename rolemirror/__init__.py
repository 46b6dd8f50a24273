"""Sync a target application's cost-centre access with a system of record using Spark."""

from rolemirror.config import Role, SyncConfig

__all__ = ["Role", "SyncConfig"]
