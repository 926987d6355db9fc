"""Helpers for tracking shuffle metrics during community detection."""

from itertools import combinations

from feedmill.graph import communities
from feedmill.sources.scratch import staged
from tests.support import sum_shuffle_metric

CLIQUES = [
    pair for start in (100, 200) for pair in combinations(range(start, start + 50), 2)
]


def track_sweep_metrics(
    monkeypatch, metric: str = "shuffleRecordsWritten"
) -> list[int]:
    """Return a list that collects a shuffle metric (rows written by default) for each sweep."""
    sweep_metrics = []

    def stage_with_metrics(df, label):
        if label == "sweep":
            sweep_metrics.append(sum_shuffle_metric(df, metric))
        return staged(df, label)

    monkeypatch.setattr(communities, "staged", stage_with_metrics)
    return sweep_metrics
