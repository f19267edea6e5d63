"""Sort suffixes of a byte string by comparing hashes.

Prefix polynomial hashes tell in constant time whether two stretches are equal, so
a binary search over lengths finds how far two suffixes agree, and the byte after
that decides their order.  Merge sort then needs a logarithmic number of steps for
each comparison, however long the common prefixes are.  All runs of a level are
merged at once: elements of a right run find their rank in the left one.
"""

from __future__ import annotations

import numpy as np

from keyline.llm.arrow_text import PrefixHashes


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``length`` bytes; every suffix has at least as many."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length, self.hashes = data, length, PrefixHashes.of_bytes(data)

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of bytes, up to ``length``, in which the suffixes at ``a`` and ``b`` agree."""
        sums, (scale_a, scale_b) = self.hashes.sums, self.hashes.scales(a, b)
        before_a, before_b = sums[a], sums[b]
        agreed = np.zeros(len(a), np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            reach = np.minimum(agreed + step, self.length)
            same = (sums[a + reach] - before_a) * scale_a == (sums[b + reach] - before_b) * scale_b
            agreed = np.where(same, reach, agreed)
            step >>= 1
        return agreed

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``a`` sorts before a different one at ``b``."""
        at = np.minimum(self.extension(a, b), self.length - 1)
        return self.data[a + at] < self.data[b + at]

    def sort(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Order of the suffixes at ``starts`` within each group; equal ``groups`` must stand together."""
        order, whole = np.arange(len(starts)), self.hashes.raw(starts, starts + self.length)
        heads = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1]))) if len(groups) else order
        sizes = np.diff(np.append(heads, len(starts)))
        head, size = np.repeat(heads, sizes), np.repeat(sizes, sizes)
        width = 1
        while True:
            run = (np.arange(len(starts)) - head) // width
            right = (size > width) & (run % 2 == 1)
            place = np.flatnonzero(right)
            if not len(place):
                return order
            # Each element of a right run counts the elements of the left run that go before it.
            begin = head[place] + (run[place] - 1) * width
            low, high = np.zeros(len(place), np.int64), np.full(len(place), width)
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                left, own = order[begin[active] + middle], order[place[active]]
                goes = np.ones(len(active), bool)  # equal ones keep their order
                differ = np.flatnonzero(whole[left] != whole[own])
                goes[differ] = self.before(starts[left[differ]], starts[own[differ]])
                low[active] = np.where(goes, middle + 1, low[active])
                high[active] = np.where(goes, high[active], middle)
            # Elements of left runs fill the places that are free, in their order.
            merged, taken = np.empty_like(order), np.zeros(len(order), bool)
            goal = place - width + low
            merged[goal], taken[goal] = order[place], True
            merged[~taken] = order[~right]
            order, width = merged, width * 2

    def repeats(self, starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order, and for each sorted suffix whether its first ``length`` bytes equal those of the one before.

        Equal hashes are verified by comparing the bytes.
        """
        order = self.sort(starts, groups)
        a, b = starts[order[:-1]], starts[order[1:]]
        same = (groups[order[:-1]] == groups[order[1:]]) & (self.hashes.raw(a, a + self.length) == self.hashes.raw(b, b + self.length))
        found = np.flatnonzero(same)
        for step in range(self.length):
            found = found[self.data[a[found] + step] == self.data[b[found] + step]]
        equal = np.zeros(len(starts), bool)
        equal[found + 1] = True
        return order, equal
