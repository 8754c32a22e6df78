"""A deterministic finite automaton (DFA) that accepts exactly the token sequences a list of BPE merges can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
It starts with one state and a self-loop for every byte. Each merge ``u v`` then adds a transition ``uv`` alongside
every path ``u, v``, and redirects the ``u`` transitions to a copy of their target state that has no ``v`` transition.
In the final DFA exactly one path matches each word, and the labels on that path are its tokens.

A dense transition table would have billions of cells. However, all transitions with the same label share a target
state, and ``uv`` has the source states that ``u`` had at the time of the merge. Labels are therefore numbered so that
``v`` and all later labels that extend it are contiguous: a merge disables one range of columns, and shares the
remaining pages of its row with the state that it copies.
"""

from collections.abc import Sequence

import numpy as np

from gazelake.llm.arrays import lengths_to_offsets

_PAGE_BITS = 10
_PAGE = 1 << _PAGE_BITS

# This byte never occurs in UTF-8. It is inserted between words so that no label crosses a word boundary.
_SEPARATOR = 0xFF

# With this few words remaining, a vectorized step is slower than processing each word individually.
_SMALL_BATCH_WORDS = 16


class MergeAutomaton:
    """The BPE DFA. Label ``b`` is byte ``b``, ``256 + i`` the result of merge ``i``, and ``none`` the empty label."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        token_to_label = {bytes([byte]): byte for byte in range(256)}
        merge_pairs = []
        for left, right in merges:
            if (
                left not in token_to_label
                or right not in token_to_label
                or left + right in token_to_label
            ):
                raise ValueError(
                    f"merging {left!r} and {right!r} must make a new token out of earlier ones"
                )
            merge_pairs.append((token_to_label[left], token_to_label[right]))
            token_to_label[left + right] = len(token_to_label)
        self.spellings = [*token_to_label, b""]
        self.none = len(token_to_label)
        self._length = np.array([len(token) for token in self.spellings])
        self._arcs = _TransitionTable(merge_pairs)
        reachable = {self.spellings[label]: label for label in self._arcs.labels}
        self._trie = _LabelTrie(
            {key: label for key, label in reachable.items() if _SEPARATOR not in key},
            self.none,
        )

    def accepts(self, labels: Sequence[int]) -> bool:
        """Return whether the labels form a path, i.e. are the BPE tokenization of their concatenated bytes."""
        path = np.array([self.none, *labels])
        return bool(
            np.isin(path[1:], self._arcs.labels).all()
            and self._arcs.exist(path[:-1], path[1:]).all()
        )

    def paths(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word, and return the labels on its path along with the per-word offsets.

        The search is vectorized across words. Each word tries the longest label matching its next bytes, then shorter
        ones, and backtracks at a dead end. Only one path leads to any position, so no position is reached twice
        and the running time is linear in the length of the word.
        """
        buffer = np.insert(data, offsets[1:], _SEPARATOR)
        starts = offsets + np.arange(len(offsets))
        longest_match = self._trie.longest_labels(buffer)
        incoming = np.full(len(buffer), self.none)
        pos, end = starts[:-1], starts[1:] - 1
        label = longest_match[pos]
        while len(active := np.flatnonzero(pos < end)) > _SMALL_BATCH_WORDS:
            pos = pos[active]
            end = end[active]
            label = label[active]
            dead_ends = np.flatnonzero(label == self.none)
            while len(dead_ends):
                pos[dead_ends], label[dead_ends] = self._step_back(
                    incoming, pos[dead_ends]
                )
                dead_ends = dead_ends[label[dead_ends] == self.none]
            valid = np.flatnonzero(self._arcs.exist(incoming[pos], label))
            candidate = label
            label = self._trie.shorter[label]
            pos[valid], label[valid] = self._step_on(
                incoming, pos[valid], candidate[valid], longest_match
            )
        for word in active:
            self._finish_alone(
                incoming, pos[word], end[word], label[word], longest_match
            )
        token_ends = np.flatnonzero(incoming != self.none)
        return incoming[token_ends], np.searchsorted(token_ends, starts)

    def _finish_alone(
        self,
        incoming: np.ndarray,
        pos: int,
        end: int,
        label: int,
        longest_match: np.ndarray,
    ) -> None:
        while pos < end:
            if label == self.none:
                pos, label = self._step_back(incoming, pos)
            elif self._arcs.exist(incoming[pos], label):
                pos, label = self._step_on(incoming, pos, label, longest_match)
            else:
                label = self._trie.shorter[label]

    def _step_on(
        self,
        incoming: np.ndarray,
        pos: np.ndarray,
        label: np.ndarray,
        longest_match: np.ndarray,
    ) -> tuple:
        """Follow a transition. Return the new position and the label to try there."""
        pos = pos + self._length[label]
        incoming[pos] = label
        return pos, longest_match[pos]

    def _step_back(self, incoming: np.ndarray, pos: np.ndarray) -> tuple:
        """Backtrack one transition. Return the previous position and the next label to try there."""
        label = incoming[pos]
        incoming[pos] = self.none
        return pos - self._length[label], self._trie.shorter[label]


class _TransitionTable:
    """The transitions of each state after all merges are applied. ``labels`` holds the reachable labels."""

    def __init__(self, merge_pairs: Sequence[tuple[int, int]]) -> None:
        num_labels = 256 + len(merge_pairs)
        subtree_sizes = [1] * num_labels
        for merged in reversed(range(256, num_labels)):
            subtree_sizes[merge_pairs[merged - 256][0]] += subtree_sizes[merged]
        # Columns are assigned in post-order: first the labels that extend a label, in merge order, then the label.
        next_free = lengths_to_offsets(subtree_sizes[:255]).tolist()
        column = [first + size - 1 for first, size in zip(next_free, subtree_sizes)]

        # A page is a bitset of disabled columns. State 0 is the start state, and only references the empty page 0.
        pages = [0]
        page_table = np.zeros((len(merge_pairs) + 1, num_labels // _PAGE + 1), np.int32)
        target, is_reachable = [0] * 256, [True] * 256
        for new_state, (left, right) in enumerate(merge_pairs, 1):
            merged, first, last = new_state + 255, next_free[right], column[right]
            next_free.append(next_free[left])
            next_free[left] += subtree_sizes[merged]
            column.append(next_free[left] - 1)
            target.append(target[right])
            is_disabled = (
                pages[page_table[target[left], last // _PAGE]] >> last % _PAGE & 1
            )
            is_reachable.append(
                is_reachable[left] and is_reachable[right] and not is_disabled
            )

            page_table[new_state] = page_table[target[left]]
            target[left] = new_state
            for page_index in range(first // _PAGE, last // _PAGE + 1):
                low = max(first - page_index * _PAGE, 0)
                high = min(last + 1 - page_index * _PAGE, _PAGE)
                pages.append(
                    pages[page_table[new_state, page_index]] | (1 << high) - (1 << low)
                )
                page_table[new_state, page_index] = len(pages) - 1

        states, next_state = np.unique([*target, 0], return_inverse=True)
        self.labels = np.flatnonzero(is_reachable)
        self._column = np.array(column)
        self._row_after = next_state * page_table.shape[1]
        self._page_start = page_table[states].ravel() * (_PAGE // 8)
        self._struck_out = np.frombuffer(
            b"".join(page.to_bytes(_PAGE // 8, "little") for page in pages), np.uint8
        )

    def exist(self, prev_label: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Return whether ``label`` can follow ``prev_label``. The empty label leads to the start state."""
        column = self._column[label]
        page_start = self._page_start[
            self._row_after[prev_label] + (column >> _PAGE_BITS)
        ]
        return (
            self._struck_out[page_start + ((column & (_PAGE - 1)) >> 3)] >> (column & 7)
            & 1
            == 0
        )


class _LabelTrie:
    """A trie for longest-prefix matching of labels. Each byte is read as two nibbles to keep the tables small."""

    _DEAD, _ROOT = 0, 1

    def __init__(self, token_to_label: dict[bytes, int], empty_label: int) -> None:
        prefix_to_node = {b"": self._ROOT}
        longest_match = [empty_label, empty_label]
        edges = []
        for prefix in sorted(
            {
                token[:size]
                for token in token_to_label
                for size in range(1, len(token) + 1)
            }
        ):
            parent = prefix_to_node[prefix[:-1]]
            prefix_to_node[prefix] = len(longest_match)
            edges.append((parent, prefix[-1], len(longest_match)))
            longest_match.append(token_to_label.get(prefix, longest_match[parent]))
        self._longest = np.array(longest_match)
        self.shorter = np.full(empty_label + 1, empty_label)
        self.shorter[list(token_to_label.values())] = [
            longest_match[prefix_to_node[t[:-1]]] for t in token_to_label
        ]

        parent, byte, child = np.array(edges).T
        high_nibble_keys, key_index = np.unique(
            16 * parent + (byte >> 4), return_inverse=True
        )
        self._first_half = np.zeros(16 * len(longest_match), np.int32)
        self._first_half[high_nibble_keys] = 16 * np.arange(
            1, len(high_nibble_keys) + 1
        )
        self._second_half = np.full(
            16 * (len(high_nibble_keys) + 1), self._DEAD, np.int32
        )
        self._second_half[16 * (key_index + 1) + (byte & 15)] = 16 * child

    def longest_labels(self, buffer: np.ndarray) -> np.ndarray:
        """Return the longest label that starts at each position. The buffer must end with the separator."""
        start = np.arange(len(buffer))
        node = np.full(len(buffer), 16 * self._ROOT, np.int32)
        deepest_node, remaining = node.copy(), buffer
        while len(start):
            byte = remaining[start]
            node = self._second_half.take(
                self._first_half.take(node + (byte >> 4)) + (byte & 15)
            )
            active = np.flatnonzero(node != self._DEAD)
            start = start[active]
            node = node[active]
            remaining = remaining[1:]
            deepest_node[start] = node
        return self._longest.take(deepest_node >> 4)
