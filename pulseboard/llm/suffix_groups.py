"""Suffix sorting by linear grouping.

Suffixes are grouped by their Lyndon prefix, the longest prefix that is smaller
than all of its own proper suffixes.  Groups are processed in descending order:
each member extends the prefix of the nearest suffix before it that lies in a
smaller group, which moves that suffix to the upper end of its own group.  Once
all groups stand, one pass over the order emits them; no suffix is ever renamed
and no shorter text is sorted first.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

#: Groups of at least so many members are processed as arrays, smaller ones member by member.
WIDE = 48


class _Groups:
    """The groups of a text's suffixes; a group is named by the place in the order where it starts.

    ``smaller`` holds, for each suffix of a processed group, the nearest suffix
    before it in a smaller group, or -1.  The text ends with a mark that is
    smaller than every byte, so place -1 belongs to the smallest group.
    """

    def __init__(self, data: np.ndarray) -> None:
        _, kind, count = np.unique(data, return_inverse=True, return_counts=True)
        first = np.cumsum(count) - count
        self.start = first[kind].astype(np.int32)
        self.smaller = np.full(len(data), -1, np.int32)
        self.size = np.zeros(len(data), np.int32)
        self.size[first] = count
        self.start_view, self.smaller_view, self.size_view = map(memoryview, (self.start, self.smaller, self.size))
        #: Members of each group; those that have moved on since are still listed.
        self.members: list = [None] * len(data)
        for at, listed in zip(first.tolist(), np.split(np.argsort(kind, kind="stable"), first[1:]), strict=True):
            self.members[at] = listed
        for at in range(len(data) - 1, 0, -1):
            listed = self.members[at]
            if listed is None:
                continue
            self.members[at] = None
            if len(listed) >= WIDE:
                listed = np.asarray(listed)
                self._move_wide(self._heads_wide(listed[self.start[listed] == at], at))
            else:
                self._process(listed if type(listed) is list else listed.tolist(), at)

    def _heads_wide(self, group: np.ndarray, at: int) -> np.ndarray:
        """The nearest suffix before each member that lies in a smaller group, where there is one."""
        start, smaller = self.start, self.smaller
        head = group - 1
        above = np.flatnonzero(start[head] > at)
        while len(above):
            head[above] = smaller[head[above]]
            above = above[start[head[above]] > at]
        # Members that follow another member share its head.
        smaller[group] = head
        same = np.flatnonzero(start[head] == at)
        while len(same):
            head[same] = smaller[head[same]]
            smaller[group[same]] = head[same]
            same = same[start[head[same]] == at]
        return head[head >= 0]

    def _move_wide(self, heads: np.ndarray) -> None:
        """Move the suffixes whose Lyndon prefix the group has extended."""
        start, size = self.start, self.size
        heads, times = np.unique(heads, return_counts=True)
        # Heads that the group follows more often are greater.
        for n in np.unique(times)[::-1]:
            layer = heads[times == n]
            layer = layer[np.argsort(start[layer], kind="stable")]
            old, first, count = np.unique(start[layer], return_index=True, return_counts=True)
            left = size[old] - count
            new = old + left
            size[old] = left
            size[new] = count
            start[layer] = np.repeat(new, count)
            for k in np.flatnonzero(left).tolist():
                self.members[int(new[k])] = layer[first[k] : first[k] + count[k]]

    def _process(self, listed: list[int], at: int) -> None:
        """Find and move the heads of a small group."""
        start, smaller, heads = self.start_view, self.smaller_view, []
        for i in listed:
            if start[i] == at:
                head = i - 1
                while start[head] >= at:
                    head = smaller[head]
                smaller[i] = head
                if head >= 0:
                    heads.append(head)
        if len(heads) == 1:
            self._move(start[heads[0]], heads)
        elif heads:
            parts = defaultdict(list)
            for head, n in Counter(sorted(heads)).items():
                parts[-n, start[head]].append(head)
            for (_, old), part in sorted(parts.items()):
                self._move(old, part)

    def _move(self, old: int, part: list[int]) -> None:
        """Make a part of a group a group of its own, at the upper end of the old one."""
        size = self.size_view
        left = size[old] - len(part)
        if left:
            new = old + left
            size[old], size[new], self.members[new] = left, len(part), part
            for head in part:
                self.start_view[head] = new


def suffix_order(data: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``data`` (bytes) in lexicographic order."""
    groups = _Groups(np.append(data.astype(np.int16), -1))
    order, free = np.full(len(data) + 1, len(data), np.int32), np.arange(len(data) + 1, dtype=np.int32)
    _emit(*map(memoryview, (order, free, groups.start, groups.smaller)))
    return order[1:]


def _emit(order: memoryview, free: memoryview, start: memoryview, smaller: memoryview) -> None:
    """Each suffix, in order, places those whose Lyndon prefix ends before it: next in their groups.

    A placed suffix leaves its group (``start`` becomes -1), as does the end mark, which is place -1.
    """
    start[-1] = -1
    for at in range(len(order)):
        s = order[at] - 1
        group = start[s]
        while group >= 0:
            place = free[group]
            order[place] = s
            free[group] = place + 1
            start[s] = -1
            s = smaller[s]
            group = start[s]


def equal_strings(data: np.ndarray, size: int) -> np.ndarray:
    """A number for every string of ``size`` neighbouring bytes; equal strings, and only these, have the same one.

    Equal strings are neighbours in the order of suffixes, so each is compared with the one before it.
    """
    if len(data) < size:
        return np.zeros(0, np.int64)
    order = suffix_order(data)
    order = order[order <= len(data) - size]
    windows = np.lib.stride_tricks.sliding_window_view(data, size)
    new = np.ones(len(order), bool)
    for low in range(1, len(order), 1 << 14):
        here = order[low : low + (1 << 14)]
        new[low : low + len(here)] = (windows[here] != windows[order[low - 1 : low - 1 + len(here)]]).any(axis=1)
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out
