"""Cheapest edits of a conversation, and the least of them in alphabetical order.

A step is one turn (or one block of turns). It leads from the state before it
to the state after it at a cost and under a label. ``cheapest`` keeps one best
path for each state. Paths share their beginnings: an ``Edit`` links to the
one before it, so a path costs one object per step and is never copied.

Paths of equal cost are compared as texts. Every edit holds a rolling hash of
its path and links to ancestors 1, 2, 4, ... steps back, so the first
difference of two paths is found in a logarithmic number of steps. Equal
hashes are never trusted: the common part is confirmed edit by edit, which is
immediate where both paths share the same objects.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence

MODULUS = (1 << 61) - 1
BASE = 1_000_003

# For each state before a step: the states after it, with cost and label.
Step = dict[int, dict[int, tuple[int, Hashable]]]


class Edit:
    """The last edit of a path."""
    __slots__ = ("back", "label", "state", "hash")

    def __init__(self, before: Edit | None, label: Hashable, state: int):
        self.label, self.state = label, state
        self.hash = 0 if before is None else (before.hash * BASE + hash(label) + 1) % MODULUS
        self.back: list[Edit] = []
        while before is not None:
            self.back.append(before)
            level = len(self.back) - 1
            before = before.back[level] if level < len(before.back) else None

    def path(self) -> list[Edit]:
        """All edits up to this one, in order."""
        found, at = [], self
        while at.back:
            found.append(at)
            at = at.back[0]
        return found[::-1]


def same_path(a: Edit, b: Edit) -> bool:
    """Whether two paths of one length have equal labels throughout."""
    while a is not b:
        if a.label != b.label:
            return False
        if not a.back:
            return True
        a, b = a.back[0], b.back[0]
    return True


def first_difference(a: Edit, b: Edit) -> tuple[Edit, Edit]:
    """The earliest edits in which two different paths of one length differ."""
    x, y = a, b
    for level in reversed(range(len(a.back))):
        if level < len(x.back) and x.back[level].hash != y.back[level].hash:
            x, y = x.back[level], y.back[level]
    if x.label != y.label and same_path(x.back[0], y.back[0]):
        return x, y
    # Two different beginnings have the same hash: look at every edit.
    return next((x, y) for x, y in zip(a.path(), b.path()) if x.label != y.label)


def compare(a: Edit, b: Edit) -> int:
    """-1, 0 or 1, as the labels of one path come before, equal or follow those of another of the same length."""
    if a is b or a.hash == b.hash and same_path(a, b):
        return 0
    x, y = first_difference(a, b)
    return -1 if x.label < y.label else 1


def cheapest(steps: Sequence[Step], entry: int) -> dict[int, tuple[int, Edit]]:
    """For each state reachable through all steps: the least cost and the path, ties by label order."""
    best = {entry: (0, Edit(None, "", entry))}
    for step in steps:
        found: dict[int, tuple[int, Edit, Hashable]] = {}
        for before, (cost, edit) in best.items():
            for after, (more, label) in step.get(before, {}).items():
                old, total = found.get(after), cost + more
                if old is None or total < old[0]:
                    found[after] = (total, edit, label)
                elif total == old[0]:
                    order = compare(edit, old[1])
                    if order < 0 or order == 0 and label < old[2]:
                        found[after] = (total, edit, label)
        best = {after: (cost, Edit(edit, label, after)) for after, (cost, edit, label) in found.items()}
    return best
