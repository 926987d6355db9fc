"""Restartable stages that load captured responses into the store, and their orchestration."""
