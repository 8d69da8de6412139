"""Sorted runs of byte strings: front coding and a merge that never re-compares known prefixes."""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(x: bytes, y: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes are known to be equal."""
    end = min(len(x), len(y))
    step = 32
    while known < end and x[known : known + step] == y[known : known + step]:
        known += step
    known = min(known, end)
    while known < end and x[known] == y[known]:
        known += 1
    return known


def front_coded(strings: list[bytes]) -> tuple[list[int], bytes, list[int]]:
    """Per string the prefix it shares with the one before, and the rest of it: ``(shared, rests, rest sizes)``."""
    shared, rests, before = [], [], b""
    for string in strings:
        length = common_prefix(before, string)
        shared.append(length)
        rests.append(string[length:])
        before = string
    return shared, b"".join(rests), [len(rest) for rest in rests]


def decoded(shared: list[int], rests: bytes, sizes: list[int]) -> Iterator[tuple[int, bytes]]:
    """The strings of a front-coded run, each with the prefix length it shares with the one before."""
    string, at = b"", 0
    for length, size in zip(shared, sizes):
        string = string[:length] + rests[at : at + size]
        at += size
        yield length, string


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs: ``(prefix shared with the last string given out, run, string)`` in order.

    A loser tree holds, for every run's next string, the prefix that it shares
    with the winner that passed it.  The longer prefix wins without a look at
    the strings; equal ones are compared from there on.
    """
    width = 1
    while width < len(runs):
        width *= 2
    heads: list[bytes | None] = [None] * width
    known = [0] * width

    def advance(run: int) -> None:
        known[run], heads[run] = next(runs[run], (0, None)) if run < len(runs) else (0, None)

    def loses(x: int, y: int) -> bool:
        """Whether ``x`` comes after ``y``; sets what the loser shares with the winner."""
        a, b = heads[x], heads[y]
        if a is None or b is None:
            return a is None
        if known[x] != known[y]:
            return known[x] < known[y]
        length = common_prefix(a, b, known[x])
        after = a[length:] > b[length:]
        known[x if after else y] = length
        return after

    for run in range(width):
        advance(run)
    known = [0] * width
    losers, winners = [0] * width, [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        x, y = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (y, x) if loses(x, y) else (x, y)
    champion = winners[1] if width > 1 else 0
    while heads[champion] is not None:
        yield known[champion], champion, heads[champion]
        advance(champion)
        node = (champion + width) // 2
        while node:
            if loses(champion, losers[node]):
                champion, losers[node] = losers[node], champion
            node //= 2
