"""Deep-shallow sorting of byte strings that share long prefixes.

Multikey quicksort orders the strings by eight bytes at a time down to a
shallow depth. Strings that are still equal there share a long prefix, and
comparing them again and again would read it each time; a blind trie orders
them instead, which looks at one byte per branch and compares each string with
one other.
"""

from __future__ import annotations

SHALLOW = 96
_WORD = 8


def common_prefix(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class BlindTrie:
    """A trie that stores at each branch only its depth and the next bytes."""

    def __init__(self, strings: list[bytes]):
        self._strings = strings
        self._root: list | None = None

    def add(self, i: int) -> None:
        text = self._strings[i]
        if self._root is None:
            self._root = [len(text), None, [i]]
            return
        node = self._root
        while node[1] is not None:  # down by single bytes, without looking between
            node = node[1].get(text[node[0]] if node[0] < len(text) else -1) or next(iter(node[1].values()))
        other = self._strings[node[2][0]]
        same = common_prefix(text, other)
        if same == len(text) == len(other):
            node[2].append(i)
            return
        node = self._root
        while node[0] < same or (node[0] == same and node[1] is not None):
            key = text[node[0]] if node[0] < len(text) else -1
            if node[0] == same and key not in node[1]:
                node[1][key] = [len(text), None, [i]]
                return
            node = node[1][key]
        split = [node[0], node[1], node[2]]
        old = other[same] if same < len(other) else -1
        new = text[same] if same < len(text) else -1
        node[:] = [same, {old: split, new: [len(text), None, [i]]}, []]

    def ordered(self) -> list[int]:
        out, stack = [], [self._root] if self._root else []
        while stack:
            node = stack.pop()
            if node[1] is None:
                out.extend(node[2])
            else:
                stack.extend(node[1][k] for k in sorted(node[1], reverse=True))
        return out


def deep_shallow_order(strings: list[bytes], shallow: int = SHALLOW) -> list[int]:
    """The indexes of ``strings`` in ascending order."""
    out: list[int] = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        some, depth = stack.pop()
        if len(some) < 2:
            out.extend(some)
        elif depth >= shallow:
            trie = BlindTrie(strings)
            for i in some:
                trie.add(i)
            out.extend(trie.ordered())
        else:
            words = [strings[i][depth : depth + _WORD] for i in some]
            pivot = sorted((words[0], words[len(words) // 2], words[-1]))[1]
            less = [i for i, w in zip(some, words, strict=True) if w < pivot]
            more = [i for i, w in zip(some, words, strict=True) if w > pivot]
            same = [i for i, w in zip(some, words, strict=True) if w == pivot]
            # A word cut short by the string's end is equal only among strings that end there.
            stack += [(more, depth), (same, depth + _WORD if len(pivot) == _WORD else shallow), (less, depth)]
    return out
