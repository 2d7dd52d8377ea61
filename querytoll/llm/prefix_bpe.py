"""Byte-pair encoding (BPE) of a single piece of text using dynamic programming over its prefixes.

A token sequence matches the output of iterative merging if and only if every adjacent pair re-encodes to itself.
So, of all tokens that end a prefix, exactly one is compatible with the last token of the prefix before it. The table
of these last tokens is built in one pass, holds the encoding of every prefix, and stays valid when bytes are appended.
"""

import base64
import math
from itertools import pairwise
from pathlib import Path

import ahocorasick

# Sentinel for the last token of the empty prefix.
NO_TOKEN = -1
_MAX_CACHED_PAIRS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class PrefixEncoder:
    """Builds and reads last-token tables, where entry `n` is the last token of a piece's first `n` bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int]] = {}
        self._made_out_of_order: set[int] = set()
        self._verdicts: dict[int, bool] = {}
        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            parts, merges = self._merge(token)
            # Some tokens are unreachable by merging and can only match an entire piece.
            if parts == [token]:
                self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
                if merges:
                    self._halves[rank] = merges[-1][1:]
                if any(earlier[0] > later[0] for earlier, later in pairwise(merges)):
                    self._made_out_of_order.add(rank)
        self._endings.make_automaton()

    def _merge(self, data: bytes) -> tuple[list[bytes], list[tuple[int, int, int]]]:
        """Merge a short input, lowest rank first; return the parts and each merge as (merged, left, right) ranks."""
        parts = [data[pos : pos + 1] for pos in range(len(data))]
        merges = []
        while len(parts) > 1:
            rank, pos = min(
                (self.ranks.get(a + b, math.inf), pos)
                for pos, (a, b) in enumerate(pairwise(parts))
            )
            if rank == math.inf:
                break
            merges.append((rank, self.ranks[parts[pos]], self.ranks[parts[pos + 1]]))
            parts[pos : pos + 2] = [self.tokens[rank]]
        return parts, merges

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible, meaning they re-encode to the same pair.

        Undoes the merges at their boundary, latest first, checking if a cross-boundary merge would take priority.
        """
        tokens, splits = self.tokens, self._halves
        if left == NO_TOKEN:
            return True
        if left in self._made_out_of_order or right in self._made_out_of_order:
            return self._merge(tokens[left] + tokens[right])[0] == [
                tokens[left],
                tokens[right],
            ]
        rank_limit = math.inf
        while self.ranks.get(tokens[left] + tokens[right], math.inf) >= rank_limit:
            if left in splits and (left > right or right not in splits):
                rank_limit, left = left, splits[left][1]
            elif right in splits:
                # Rank ties go to the leftmost merge, which here is the cross-boundary one.
                rank_limit, right = right + 1, splits[right][0]
            else:
                return True
        return False

    def extend(
        self, table: list[int], piece: bytes, end: int | None = None
    ) -> list[int]:
        """Extend the `table` for a prefix of `piece` in place, up to `end` bytes. A new table is `[NO_TOKEN]`."""
        pair_cache = self._verdicts
        if len(pair_cache) > _MAX_CACHED_PAIRS:
            pair_cache.clear()
        scan_start = max(0, len(table) - self._longest)
        next_position = len(table) - 1 - scan_start
        for position, (token, size) in self._endings.iter(
            piece[scan_start:end].decode("latin-1")
        ):
            if position == next_position:
                pair_key = table[-size] << 32 | token
                if (is_compatible := pair_cache.get(pair_key)) is None:
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        table[-size], token
                    )
                if is_compatible:
                    table.append(token)
                    next_position += 1
        return table

    def edit(self, table: list[int], edited: bytes, start: int, end: int) -> list[int]:
        """Return the table for `edited`, given the original piece's `table` and that only `edited[start:end]` changed.

        Once the new entries match the old ones for the maximum token length, all later entries match and are reused.
        """
        shift = len(edited) + 1 - len(table)
        new_table = self.extend(table[: start + 1], edited, end)
        while (n_filled := len(new_table)) <= len(edited):
            self.extend(new_table, edited, n_filled - 1 + self._longest)
            if new_table[n_filled:] == table[n_filled - shift : len(new_table) - shift]:
                new_table += table[len(new_table) - shift :]
        return new_table

    def read(self, table: list[int]) -> list[int]:
        """Backtrack from the end of `table` and return the token ids in text order."""
        ids, prefix_len = [], len(table) - 1
        while prefix_len:
            ids.append(token := table[prefix_len])
            prefix_len -= len(self.tokens[token])
        return ids[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for a single piece."""
        return (
            [self.ranks[piece]]
            if piece in self.ranks
            else self.read(self.extend([NO_TOKEN], piece))
        )
