"""Delta encoding of similar sets against a shared anchor, and intersections computed from it.

These are the executor-side steps of ``jaccard``. Each operates on a bounded block of sets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from routecast.llm.hashing import distinct, locate
from routecast.operators.components import label_components

BLOCK_SCHEMA = (
    "family bigint, block bigint, core boolean, anchor array<bigint>, sets array<bigint>, "
    "copies array<bigint>, sizes array<bigint>, n_changes array<bigint>, changes array<bigint>"
)

# Below this similarity delta encoding has no benefit, so the set becomes its own anchor.
MIN_ANCHOR_SIMILARITY = 0.5

_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class Block:
    """A subset of one family's members, delta-encoded against the family's anchor.

    Attributes:
        anchor: the shingles of the family's anchor.
        sets, copies, sizes: each member's set id, document count and shingle count.
        n_changes, changes: each member's change count, and the shingles added or removed relative
            to the anchor, concatenated in member order.
    """

    anchor: np.ndarray
    sets: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    n_changes: np.ndarray
    changes: np.ndarray

    @classmethod
    def read(cls, row: pa.StructScalar) -> "Block":
        """Build a block from a struct with the fields of ``BLOCK_SCHEMA``."""
        return cls(*(row[name].values.to_numpy() for name in cls.__annotations__))

    def owners(self) -> np.ndarray:
        """Return the member index of each change."""
        return np.repeat(np.arange(len(self.sets)), self.n_changes)

    def signs(self) -> np.ndarray:
        """Return 1 for each change that adds a shingle and -1 for each that removes one."""
        return np.where(locate(self.changes, self.anchor)[0], -1, 1)

    def gains(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted ``shingles`` minus the anchor's overlap."""
        deltas = self.signs() * locate(self.changes, shingles)[0]
        return np.bincount(self.owners(), deltas, len(self.sets)).astype(np.int64)

    def change_matrix(self, shingles: np.ndarray) -> np.ndarray:
        """Return a member-by-shingle matrix of signed changes to the sorted ``shingles``."""
        found, columns = locate(self.changes, shingles)
        matrix = np.zeros((len(self.sets), len(shingles)), np.float32)
        matrix[self.owners()[found], columns] = self.signs()[found]
        return matrix


def build_family_blocks(
    family_id: int,
    anchor: np.ndarray,
    members: Sequence[tuple[int, int, np.ndarray]],
    core_percent: float,
) -> Iterator[dict]:
    """Yield ``BLOCK_SCHEMA`` rows for candidate members given as (set id, copies, shingles).

    Members at least ``core_percent`` similar to the anchor form a core block, if there are two or
    more. Other members that reach ``MIN_ANCHOR_SIMILARITY`` form a second block, and each
    remaining set becomes a singleton family.
    """
    core, non_core = [], []
    for set_id, copies, shingles in members:
        changes = np.setxor1d(shingles, anchor, assume_unique=True)
        intersection_size = (len(shingles) + len(anchor) - len(changes)) // 2
        union_size = intersection_size + len(changes)
        if 100 * intersection_size >= core_percent * union_size:
            core.append((set_id, copies, len(shingles), changes))
        elif intersection_size >= MIN_ANCHOR_SIMILARITY * union_size:
            non_core.append((set_id, copies, len(shingles), changes))
        else:
            yield _row(
                set_id, shingles, False, [(set_id, copies, len(shingles), changes[:0])]
            )
    if len(core) > 1:
        yield _row(family_id, anchor, True, core)
    else:
        non_core += core
    if non_core:
        yield _row(family_id, anchor, False, non_core)


def prefix_entries(
    block: Block, ranked_shingles: np.ndarray, threshold_percent: int
) -> dict[str, np.ndarray]:
    """Return a block's entries in the prefix filter index.

    ``ranked_shingles`` holds the block's shingles that also occur in other families, rarest first.
    A set's other shingles rank before these. The position of the first shingle common to two sets
    bounds their overlap, and therefore the size of a matching set; that maximum size is ``reach``.
    A shingle gets one entry for all members, with their minimum ``size`` and maximum ``reach``,
    provided that at least one member can still meet the threshold from that position.
    """
    sort_order = np.argsort(ranked_shingles)
    sorted_shingles = ranked_shingles[sort_order]
    in_anchor = locate(ranked_shingles, block.anchor)[0]
    min_size = np.full(len(ranked_shingles), np.iinfo(np.int64).max)
    max_reach = np.zeros(len(ranked_shingles), np.int64)
    changes_by_member = np.split(block.changes, np.cumsum(block.n_changes)[:-1])
    for size, member_changes in zip(block.sizes, changes_by_member, strict=True):
        in_member = in_anchor.copy()
        in_member[sort_order[locate(member_changes, sorted_shingles)[1]]] ^= True
        positions = np.flatnonzero(in_member)
        max_overlap = np.arange(
            len(positions), (size * threshold_percent + 99) // 100 - 1, -1
        )
        prefix = positions[: len(max_overlap)]
        min_size[prefix] = np.minimum(min_size[prefix], size)
        max_reach[prefix] = np.maximum(
            max_reach[prefix],
            max_overlap * (100 + threshold_percent) // threshold_percent - size,
        )
    in_prefix = max_reach > 0
    return {
        "shingle": ranked_shingles[in_prefix],
        "size": min_size[in_prefix],
        "reach": max_reach[in_prefix],
    }


def intersection_sizes(left: Block, right: Block) -> np.ndarray:
    """Compute pairwise member intersection sizes from the anchors' overlap and the changes."""
    anchor_overlap = np.count_nonzero(locate(left.anchor, right.anchor)[0])
    overlaps = (
        anchor_overlap + left.gains(right.anchor)[:, None] + right.gains(left.anchor)
    )
    left_changes = distinct(left.changes)
    common_changes = left_changes[locate(left_changes, distinct(right.changes))[0]]
    for start in range(0, len(common_changes), _COLUMNS_PER_PRODUCT):
        columns = common_changes[start : start + _COLUMNS_PER_PRODUCT]
        overlaps += (
            left.change_matrix(columns) @ right.change_matrix(columns).T
        ).astype(np.int64)
    return overlaps


def summarise_links(
    left: Block, right: Block, threshold_percent: int
) -> dict[str, np.ndarray]:
    """Summarise similarity links between two blocks, or within one, as one row per linked member.

    ``node`` is the member, ``other`` is the root of its connected component under these links, and
    ``n_links`` is the number of documents it links to directly.
    """
    overlaps = intersection_sizes(left, right)
    adjacency = 100 * overlaps >= threshold_percent * (
        left.sizes[:, None] + right.sizes - overlaps
    )
    if left.sets[0] == right.sets[0]:
        adjacency = np.triu(adjacency, 1)
    nodes = np.concatenate([left.sets, right.sets])
    n_links = np.concatenate([adjacency @ right.copies, left.copies @ adjacency])
    rows, columns = np.nonzero(adjacency)
    roots = label_components(len(nodes), rows, columns + len(left.sets))
    has_links = n_links > 0
    return {
        "node": nodes[has_links],
        "other": nodes[roots[has_links]],
        "n_links": n_links[has_links],
    }


def _row(
    family_id: int, anchor: np.ndarray, is_core: bool, members: list[tuple]
) -> dict:
    set_ids, copies, sizes, changes = zip(*members, strict=True)
    return {
        "family": family_id,
        "block": min(set_ids),
        "core": is_core,
        "anchor": anchor,
        "sets": set_ids,
        "copies": copies,
        "sizes": sizes,
        "n_changes": [len(member_changes) for member_changes in changes],
        "changes": np.concatenate(changes),
    }
