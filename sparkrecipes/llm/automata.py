"""Running a finite automaton over many texts at once.

Texts are cut into pieces of equal length that step through the automaton
side by side, so the time follows the total length and not the longest text.
"""

from __future__ import annotations

import numpy as np


def pieces(bounds: np.ndarray, codes: np.ndarray, width: int, lead: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """`steps, owner`: column `p` of `steps` holds piece `p`, of up to
    `width` codes of text `owner[p]`, after the `lead` codes before it.
    Places outside the text hold 0."""
    n = -(-np.diff(bounds) // width)
    owner = np.repeat(np.arange(len(n)), n)
    start = bounds[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * width
    at = start[None, :] + np.arange(-lead, width)[:, None]
    inside = (at >= bounds[owner]) & (at < bounds[owner + 1])
    return np.where(inside, codes[np.clip(at, 0, max(len(codes) - 1, 0))], 0), owner


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts exactly the
    substrings of `text`; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    longest, link, last = [0], [-1], 0
    for byte in text:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and byte not in moves[state]:
            moves[state][byte] = new
            state = link[state]
        if state >= 0:
            target = moves[state][byte]
            if longest[target] != longest[state] + 1:
                # Split off the part of the target that is reached from here.
                split = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[state] + 1)
                link.append(link[target])
                while state >= 0 and moves[state].get(byte) == target:
                    moves[state][byte] = split
                    state = link[state]
                link[target] = split
                target = split
            link[new] = target
        last = new
    return moves
