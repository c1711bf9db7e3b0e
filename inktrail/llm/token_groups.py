"""Groups of similar token sets, each stored as a token union and a membership matrix."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LIST_FIELDS = ("ids", "copies", "tokens")
GROUP_SCHEMA = (
    "struct<ids: array<long>, copies: array<long>, tokens: array<long>, has: binary>"
)
GROUP_TYPE = pa.struct(
    {**dict.fromkeys(_LIST_FIELDS, pa.list_(pa.int64())), "has": pa.binary()}
)

# Per-group limits that keep the membership matrix small. A single set may be of any size.
MAX_MEMBERS = 256
MAX_TOKENS = 2**16


class TokenSet(NamedTuple):
    """A deduplicated set: its sorted `tokens`, its number of `copies` and their minimum `id`."""

    id: int
    copies: int
    tokens: np.ndarray


def min_required_overlap(size, threshold: Fraction):
    """Return the minimum overlap a set of this size needs to reach the Jaccard threshold."""
    return -(-size * threshold.numerator // threshold.denominator)


def _intersect_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in each of two sorted arrays."""
    positions = np.minimum(right.searchsorted(left), len(right) - 1)
    left_idx = np.flatnonzero(right[positions] == left)
    return left_idx, positions[left_idx]


@dataclass(frozen=True)
class Group:
    """A group of sets. `has[i, j]` is true if `ids[i]` contains `tokens[j]` of the sorted union."""

    ids: np.ndarray
    copies: np.ndarray
    tokens: np.ndarray
    has: np.ndarray

    @classmethod
    def of(cls, members: list[TokenSet]) -> "Group":
        ids, copies, sets = zip(*members)
        tokens, columns = np.unique(np.concatenate(sets), return_inverse=True)
        membership = np.zeros((len(members), len(tokens)), bool)
        membership[
            np.repeat(np.arange(len(members)), [len(s) for s in sets]), columns
        ] = True
        return cls(
            np.array(ids, np.int64), np.array(copies, np.int64), tokens, membership
        )

    @classmethod
    def unpack(cls, packed: pa.StructScalar) -> "Group":
        ids, copies, tokens = (packed[name].values.to_numpy() for name in _LIST_FIELDS)
        bits = np.frombuffer(packed["has"].as_buffer(), np.uint8)
        membership = np.unpackbits(bits, count=len(ids) * len(tokens)).view(bool)
        return cls(ids, copies, tokens, membership.reshape(len(ids), len(tokens)))

    def pack(self) -> dict:
        """Serialize the group to a dict matching `GROUP_SCHEMA`."""
        bitmap = np.packbits(self.has).tobytes()
        return {
            "ids": self.ids,
            "copies": self.copies,
            "tokens": self.tokens,
            "has": bitmap,
        }

    @property
    def sizes(self) -> np.ndarray:
        return self.has.sum(axis=1)

    def probes(self, group_freq: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the prefix filter tokens. A group with none of them cannot match any member.

        A match can lack at most `size - min_required_overlap` of a member's tokens, so the prefix
        is one token longer than that. Tokens are chosen by lowest `group_freq`, the number of
        groups containing them. Tokens unique to this group need no lookup and are omitted.
        """
        rarest_first = np.argsort(group_freq, kind="stable")
        membership = self.has[:, rarest_first]
        sizes = self.sizes
        prefix_lens = sizes - min_required_overlap(sizes, threshold) + 1
        in_prefix = membership & (
            membership.cumsum(axis=1, dtype=np.int32) <= prefix_lens[:, None]
        )
        prefix_idx = rarest_first[in_prefix.any(axis=0)]
        return self.tokens[prefix_idx[group_freq[prefix_idx] > 1]]

    def links_to(
        self, other: "Group", threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (self, other) member indices whose Jaccard similarity meets the threshold.

        A member's overlap with the other group's union is an upper bound on its overlap with any
        set in that group. Exact overlaps are computed only for members whose bound is high enough.
        """
        self_idx, other_idx = _intersect_indices(self.tokens, other.tokens)
        shared, sizes = self.has[:, self_idx], self.sizes
        candidates = np.flatnonzero(
            shared.sum(axis=1) >= min_required_overlap(sizes, threshold)
        )
        if not len(candidates):
            return candidates, candidates
        overlaps = (
            shared[candidates].astype(float) @ other.has[:, other_idx].astype(float).T
        )
        unions = sizes[candidates, None] + other.sizes - overlaps
        rows, columns = np.nonzero(
            overlaps * threshold.denominator >= unions * threshold.numerator
        )
        return candidates[rows], columns


def form_groups(sets: Iterable[TokenSet]) -> Iterator[Group]:
    """Group consecutive sets that share at least half their tokens with the group's first set."""
    members, n_tokens = [], 0
    for candidate in sets:
        size = len(candidate.tokens)
        if members:
            first = members[0].tokens
            has_capacity = len(members) < MAX_MEMBERS and n_tokens + size <= MAX_TOKENS
            is_similar = 2 * len(_intersect_indices(candidate.tokens, first)[0]) >= max(
                size, len(first)
            )
            if not (has_capacity and is_similar):
                yield Group.of(members)
                members, n_tokens = [], 0
        members.append(candidate)
        n_tokens += size
    if members:
        yield Group.of(members)
