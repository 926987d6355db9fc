"""Per-partition steps of one community detection iteration.

Each partition holds its edges (``ties``) and a routing table (``routes``) listing which partitions
need the community of each node it owns. In an iteration it sends those ``labels``, and asks each
community's owner partition to send the community's ``volume`` (sum of degrees) to the same
partitions. Each partition then uses the labels and volumes to find the best move for each node.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from feedmill.graph.parcels import (
    gather_responses,
    decode_messages,
    decode_message_from,
    compress_array,
    find_run_starts,
    encode_messages,
    unpacked,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit(weight, degree, other_volume, total_weight: int):
    """Compute a node's modularity contribution as a member of a community.

    ``other_volume`` is the other members' sum of degrees. Accepts NumPy arrays or Spark columns.
    """
    return (weight - degree * (other_volume / total_weight)) / total_weight


def pack_ties(rows: pa.Table) -> pa.Table:
    """Pack a partition into one row holding its node list and its edges as indices into that list."""

    def concat_columns(*names: str) -> np.ndarray:
        return np.concatenate([rows[name].to_numpy() for name in names])

    nodes, node_indices = np.unique(
        concat_columns("node", "neighbour"), return_inverse=True
    )
    src, dst = np.split(node_indices, 2)
    owners, degrees = np.zeros((2, len(nodes)), np.int64)
    owners[node_indices], degrees[src] = (
        concat_columns("home", "neighbour_home"),
        rows["degree"].to_numpy(),
    )
    order = np.argsort(src)
    columns = (
        nodes,
        owners,
        degrees,
        src[order],
        dst[order],
        rows["weight"].to_numpy()[order],
    )
    return pa.table(
        {
            "part": rows["part"][:1],
            "ties": [[compress_array(column) for column in columns]],
        }
    )


def ask_for_labels(part: int, ties: pa.Array) -> Iterator[dict]:
    """Request each endpoint's label from its owner partition, including degrees for local nodes."""
    nodes, owners, degrees = map(unpacked, ties[:3].to_pylist())
    return encode_messages(part, owners, nodes, degrees * (owners == part))


def alone(part: int, routes: pa.Array) -> Iterator[dict]:
    """Initialize each node as a singleton community."""
    yield {
        "part": [part],
        "labels": [compress_array(decode_message_from(part, routes)[0])],
    }


def send_labels(part: int, routes: pa.Array, placed: pa.Array) -> Iterator[dict]:
    """Respond to ``ask_for_labels`` with the community labels after applying moves."""
    nodes, labels = _apply_moves(part, routes, placed)
    requesters, requested_nodes, _ = decode_messages(routes)
    return encode_messages(
        part, requesters, labels[np.searchsorted(nodes, requested_nodes)]
    )


def ask_for_volumes(
    parts: int, part: int, routes: pa.Array, placed: pa.Array
) -> Iterator[dict]:
    """Send each community's owner the local degree sum and the partitions that need its volume."""
    nodes, labels = _apply_moves(part, routes, placed)
    requesters, requested_nodes, degrees = decode_messages(routes)
    community_ids, codes = np.unique(labels, return_inverse=True)
    code, requester, partial_volume = _sum_by_pair(
        codes[np.searchsorted(nodes, requested_nodes)], requesters, degrees
    )
    return encode_messages(
        part,
        _get_owner_partitions(community_ids, parts)[code],
        community_ids[code],
        requester,
        partial_volume,
    )


def send_volumes(part: int, questions: pa.Array) -> Iterator[dict]:
    """Send each partition its requested volumes, one per community, ordered by community ID."""
    _, requested_communities, requesters, partial_volumes = decode_messages(questions)
    community_ids, codes = np.unique(requested_communities, return_inverse=True)
    volumes = np.zeros_like(community_ids)
    np.add.at(volumes, codes, partial_volumes)
    requester, code, _ = _sum_by_pair(requesters, codes, partial_volumes)
    return encode_messages(part, requester, volumes[code])


def members(part: int, routes: pa.Array, placed: pa.Array) -> Iterator[dict]:
    """Yield each ``node`` owned by this partition with its ``community``."""
    yield dict(zip(("node", "community"), _apply_moves(part, routes, placed)))


class Neighbourhood:
    """A partition's edges, with each endpoint's community label and that community's volume."""

    def __init__(
        self, parts: int, part: int, ties: pa.Array, labels: pa.Array, volumes: pa.Array
    ):
        self.part = part
        columns = map(unpacked, ties.to_pylist())
        self.nodes, self.homes, self.degrees, self.near, self.far, self.weights = (
            columns
        )
        self.names, self.codes = np.unique(
            gather_responses(labels, self.homes), return_inverse=True
        )
        self.volumes = gather_responses(
            volumes, _get_owner_partitions(self.names, parts)
        )

    def moves(self, hub_degree: int, total_weight: int) -> Iterator[dict]:
        """Yield the partition's labels and modularity totals, then the proposed moves.

        A move is a ``node`` and its target community (``prefers``). On equal scores the current
        community wins, then the highest community ID. Hubs are excluded.
        """
        node, code, weight = self._choices(self.degrees <= hub_degree)
        is_current = code == self.codes[node]
        degree = self.degrees[node]
        starts = find_run_starts(node)
        scores = fit(
            weight, degree, self.volumes[code] - degree * is_current, total_weight
        )
        current_scores = scores[is_current]
        best_scores = np.maximum.reduceat(scores, starts)
        is_best = scores == np.repeat(best_scores, np.diff(starts, append=len(scores)))
        best_codes = np.maximum.reduceat(code * is_best, starts)
        has_gain = best_scores > current_scores
        yield {
            "part": [self.part],
            "labels": [compress_array(self.names[self.codes[self.homes == self.part]])],
            "fit": [current_scores.sum()],
            "gain": [(best_scores - current_scores).sum()],
        }
        yield {
            "node": self.nodes[node[starts][has_gain]],
            "prefers": self.names[best_codes[has_gain]],
        }

    def hub_choices(self, hub_degree: int) -> Iterator[dict]:
        """Yield this partition's partial sum of edge ``weight`` for each hub and community."""
        node, code, weight = self._choices(self.degrees > hub_degree)
        yield {
            "node": self.nodes[node],
            "degree": self.degrees[node],
            "community": self.names[code],
            "volume": self.volumes[code],
            "is_own": code == self.codes[node],
            "weight": weight,
        }

    def coarse_ties(self) -> Iterator[dict]:
        """Aggregate this partition's edges by community pair. Intra-community edges get weight 0."""
        src, dst, weight = _sum_by_pair(
            self.codes[self.near], self.codes[self.far], self.weights
        )
        yield {
            "node": self.names[src],
            "degree": self.volumes[src],
            "neighbour": self.names[dst],
            "weight": weight * (src != dst),
        }

    def _choices(self, node_mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Sum the edge weights from each selected node to each adjacent community."""
        edge_mask = node_mask[self.near]
        return _sum_by_pair(
            self.near[edge_mask],
            self.codes[self.far[edge_mask]],
            self.weights[edge_mask],
        )


def _sum_by_pair(
    first: np.ndarray, second: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group ``values`` by two index arrays and return the sorted distinct pairs with their sums."""
    width = second.max(initial=0) + 1
    keys = first * width + second
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return *np.divmod(keys[order[starts]], width), np.add.reduceat(
        values[order], starts
    )


def _apply_moves(
    part: int, routes: pa.Array, placed: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    previous_labels, moved_nodes, new_labels = (
        field.drop_null() for field in placed.flatten()
    )
    nodes = decode_message_from(part, routes)[0]
    labels = unpacked(previous_labels[0].as_py())
    labels[np.searchsorted(nodes, moved_nodes.to_numpy())] = new_labels.to_numpy()
    return nodes, labels


def _get_owner_partitions(communities: np.ndarray, parts: int) -> np.ndarray:
    """Return the partition that aggregates each community's volume, using a multiplicative hash."""
    hashes = communities.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(32)).astype(np.int64) % parts
