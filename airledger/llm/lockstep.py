"""Two-pointer merge of the token boundaries of two tokenizations, A and B, vectorized over a batch of documents.

The two current tokens overlap and form an alignment link, and the pointer whose token ends first advances. If both
end at the same byte, both advance, marking a shared boundary between two token groups. Each link is stored as a
one-byte step that records which pointers advanced, so the steps encode the full alignment.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airledger.llm.batches import binary_array, lengths_to_offsets, text_bytes

A_ENDS, B_ENDS = 1, 2
SHARED_BOUNDARY = A_ENDS | B_ENDS

# Maximum A tokens per lane (pointer pair). Long documents are split across lanes so they don't become stragglers.
LANE_TOKENS = 512


def merge_token_boundaries(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    a_offsets: np.ndarray,
    b_offsets: np.ndarray,
    lane_tokens: int = LANE_TOKENS,
) -> pa.Array:
    """Return each document's alignment steps, given token end bytes within the batch and document token offsets."""
    a_starts = np.union1d(a_offsets, np.arange(0, len(a_ends), lane_tokens))
    b_starts = np.searchsorted(b_ends, np.append(0, a_ends)[a_starts[:-1]], "right")
    state = np.stack([a_starts[:-1], b_starts, a_starts[1:]])
    # The sum of the two pointers strictly increases, so it gives each link a unique slot and preserves order.
    slots = np.zeros(len(a_ends) + len(b_ends), np.uint8)
    while state.size:
        a, b, stop = state
        end_diff = a_ends[a] - b_ends[b]
        advance_a = end_diff <= 0
        advance_b = end_diff >= 0
        slots[a + b] = advance_a * A_ENDS + advance_b * B_ENDS
        a += advance_a
        b += advance_b
        if not (is_active := a < stop).all():
            state = state.compress(is_active, axis=1)
    used_slots = np.flatnonzero(slots)
    return binary_array(
        slots[used_slots], np.searchsorted(used_slots, a_offsets + b_offsets)
    )


def unpack_ids(packed: pa.Array, count: int) -> np.ndarray:
    """Decode the concatenated binary values as ``count`` fixed-width little-endian integers."""
    data = text_bytes(packed)[0]
    return data.view(f"<u{len(data) // count}") if count else data


class Links(NamedTuple):
    """Ordered alignment links for a batch of documents: both token ids, the steps, and document offsets (``edges``)."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    steps: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, steps: pa.Array, a_ids: pa.Array, b_ids: pa.Array) -> "Links":
        steps, offsets = text_bytes(steps)

        def gather_token_ids(packed: pa.Array, side: int) -> np.ndarray:
            advances = (steps & side) != 0
            return unpack_ids(packed, np.count_nonzero(advances))[
                np.cumsum(advances, dtype=np.int32) - advances
            ]

        return cls(
            gather_token_ids(a_ids, A_ENDS),
            gather_token_ids(b_ids, B_ENDS),
            steps,
            offsets,
        )

    def pairs(self) -> np.ndarray:
        """Pack each link's two token ids into one int64."""
        return self.a_ids.astype(np.int64) << 32 | self.b_ids

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-link ``values`` by document."""
        return np.diff(lengths_to_offsets(values)[self.edges])

    def written_groups(self) -> pa.Array:
        """Serialize each document's token groups as ``a1,a2|b1;a3|b2,b3``."""
        is_boundary = self.steps == SHARED_BOUNDARY
        a_links, b_links = (
            np.flatnonzero(self.steps & side) for side in (A_ENDS, B_ENDS)
        )
        a_ends_group = is_boundary[a_links]
        b_ends_group = is_boundary[b_links]
        a_sizes, b_sizes = (
            np.diff(np.flatnonzero(mask), prepend=-1)
            for mask in (a_ends_group, b_ends_group)
        )
        is_b = np.repeat(
            np.tile([False, True], len(a_sizes)),
            np.column_stack([a_sizes, b_sizes]).ravel(),
        )

        # Each code packs a token id with the index of its trailing separator in the low two bits.
        seps = (",", "|", ";", "")
        b_sep_indices = is_boundary * 2
        b_sep_indices[self.edges[1:][np.diff(self.edges) > 0] - 1] = 3
        codes = np.empty(len(is_b), np.int64)
        codes[~is_b] = self.a_ids[a_links].astype(np.int64) << 2 | a_ends_group
        codes[is_b] = self.b_ids[b_links].astype(np.int64) << 2 | b_sep_indices[b_links]
        encoded = pa.array(codes).dictionary_encode()
        strings = pa.array(
            [f"{code >> 2}{seps[code & 3]}" for code in encoded.dictionary.to_pylist()],
            pa.string(),
        )
        data, byte_offsets = text_bytes(strings.take(encoded.indices))
        return binary_array(
            data, byte_offsets[self.edges + lengths_to_offsets(is_boundary)[self.edges]]
        )
