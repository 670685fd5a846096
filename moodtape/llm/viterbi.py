"""Batched Viterbi segmentation that reuses the forward pass across words with a common prefix.

The best segmentation of a prefix does not depend on what follows it. Iterating over sorted words is
a depth-first traversal of their trie, so a single stack of forward states is enough: each word pops
the stack back to its common prefix with the previous word and computes only the remaining states.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import inf

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_PAIRS = 200_000

State = tuple[float, str]


class UnigramLattice:
    """Unigram model lattice, where a path's score is the sum of its pieces' log probabilities.

    An out-of-vocabulary character becomes a single-character piece.
    """

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._endings = {
            piece[start:] for piece in scores for start in range(len(piece))
        }

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield each distinct word in sorted order, with the pieces of its best segmentation."""
        states: list[State] = [(0.0, "")]
        for prev_word, word in pairwise(["", *sorted(set(words))]):
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del states[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                states.append(self._advance(states, self._pieces_ending(word, end)))

            pieces, end = [], len(word)
            while end:
                pieces.append(states[end][1])
                end -= len(pieces[-1])
            yield word, pieces[::-1]

    def _pieces_ending(self, word: str, end: int) -> list[str]:
        """Return the candidate pieces that are suffixes of ``word[:end]``, longest first."""
        pieces = [word[end - 1]]
        for start in range(end - 2, -1, -1):
            suffix = word[start:end]
            if suffix not in self._endings:
                break
            if suffix in self._scores:
                pieces.append(suffix)
        return pieces[::-1]

    def _advance(self, states: list[State], pieces: list[str]) -> State:
        """Return the forward score and last piece after extending the current prefix by one character."""
        candidates = (
            (states[-len(piece)][0] + self._scores.get(piece, self._unknown), piece)
            for piece in pieces
        )
        return max(candidates, key=lambda state: state[0])


class MergeLattice(UnigramLattice):
    """BPE model lattice, where scores are merge priorities and cannot meaningfully be summed.

    A segmentation matches BPE's if and only if every adjacent pair of pieces is unchanged when re-encoded
    in isolation (Berglund and van der Merwe, 2023). Such transitions score 0 and all others negative
    infinity, so each prefix has exactly one finite-score path, which is its BPE segmentation.
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__(scores)
        self._steps: dict[tuple[str, str], float] = {}

    def _advance(self, states: list[State], pieces: list[str]) -> State:
        for piece in pieces:
            score, prev_piece = states[-len(piece)]
            cached_score = self._steps.get((prev_piece, piece))
            score += (
                self._score_step(prev_piece, piece)
                if cached_score is None
                else cached_score
            )
            if score > -inf:
                break
        return score, piece

    def _score_step(self, prev_piece: str, piece: str) -> float:
        if len(self._steps) >= MAX_CACHED_PAIRS:
            self._steps.clear()
        is_valid_pair = self._merge(prev_piece + piece) == (
            [prev_piece, piece] if prev_piece else [piece]
        )
        return self._steps.setdefault(
            (prev_piece, piece), 0.0 if is_valid_pair else -inf
        )

    def _merge(self, text: str) -> list[str]:
        pieces = list(text)
        while priorities := [
            self._scores.get(left + right, -inf) for left, right in pairwise(pieces)
        ]:
            if (max_priority := max(priorities)) == -inf:
                break
            index = priorities.index(max_priority)
            pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
        return pieces
