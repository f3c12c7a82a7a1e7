"""Sorted runs of byte strings that carry their common prefixes.

A run stores each string as the length of the prefix that it shares with the
string before it, and the rest. Runs are merged by a loser tree that keeps
these lengths: of two strings compared with the same winner, the one that
shares more with it is smaller, and only strings that share equally much are
compared, from there on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix; the first ``known`` bytes are equal."""
    size = min(len(a), len(b))
    a, b = a[known:size], b[known:size]
    if a == b:
        return size
    differ = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
    return size - (differ.bit_length() + 7) // 8


def encode_run(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """(shared lengths, rest lengths, rests) of sorted strings."""
    before, shared, rests = b"", [], []
    for string in strings:
        known = common_prefix(before, string)
        shared.append(known)
        rests.append(string[known:])
        before = string
    return (np.array(shared, np.uint16).tobytes(),
            np.array([len(rest) for rest in rests], np.uint16).tobytes(), b"".join(rests))


def decode_run(shared: bytes, sizes: bytes, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """(length shared with the string before, string) in order."""
    string, at = b"", 0
    for known, size in zip(np.frombuffer(shared, np.uint16).tolist(), np.frombuffer(sizes, np.uint16).tolist()):
        string = string[:known] + rests[at:at + size]
        at += size
        yield known, string


def merge_runs(runs: Iterable[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs: (length shared with the string before, run) for each
    string in order. Equal strings come in the order of their runs, and the
    strings of a run in their own order.
    """
    runs = list(runs)
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    # The string each run offers, and what it shares with the last winner on
    # its path. A finished run offers None, which loses to all.
    strings: list[bytes | None] = [None] * leaves
    shared = [0] * leaves
    for run, items in enumerate(runs):
        first = next(items, None)
        strings[run] = first and first[1]

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's shared length is then with the winner."""
        x, y = strings[a], strings[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        both = common_prefix(x, y, shared[a])
        if (x[both:both + 1], a) > (y[both:both + 1], b):
            a, b = b, a
        shared[b] = both
        return a, b

    losers = [0] * leaves
    winners = list(range(leaves))
    for level in range(leaves.bit_length() - 2, -1, -1):
        games = [play(winners[2 * i], winners[2 * i + 1]) for i in range(1 << level)]
        for i, (_, loser) in enumerate(games):
            losers[(1 << level) + i] = loser
        winners = [winner for winner, _ in games]
    winner = winners[0]
    while strings[winner] is not None:
        yield shared[winner], winner
        following = next(runs[winner], None)
        shared[winner], strings[winner] = following or (0, None)
        node = (winner + leaves) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1
