"""Single-pass, left-to-right byte-pair encoding (BPE) without a priority queue of merges.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning that the pair is the encoding of its own text. Each prefix of a word therefore has a unique
last token: the one that ends there and is compatible with the last token of the preceding prefix.
An Aho-Corasick automaton enumerates the tokens ending at each position, a dynamic programming table
stores the last token of each prefix, and backtracking through the table recovers the encoding.

See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import math
from collections.abc import Mapping, Sequence

import ahocorasick

MAX_REMEMBERED_PAIRS = 500_000

_NO_TOKEN = -1

Step = tuple[str, str, float]
"""One step in a token's merge history: first symbol, last symbol and score of the next merge."""


class PrefixTableEncoder:
    """BPE encoder equivalent to repeatedly merging the highest-scoring pair, leftmost on ties."""

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], byte_ids: Sequence[int]
    ):
        """`pieces` maps each token to its id and score; `byte_ids` are the byte fallback ids."""
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._byte_ids = byte_ids
        self._steps: dict[int, list[Step]] = {}
        self._lengths: dict[int, int] = {}
        self._verdicts: dict[tuple[int, int], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, (token, _) in pieces.items():
            if steps := self._making_of(piece):
                self._steps[token], self._lengths[token] = steps, len(piece)
                self._automaton.add_word(piece, token)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Encode one word as token ids, in time linear in its length."""
        last_tokens = self._last_tokens(word)
        ids: list[int] = []
        end = len(word) - 1
        while end >= 0:
            token = last_tokens[end]
            if token == _NO_TOKEN:
                ids += [self._byte_ids[byte] for byte in reversed(word[end].encode())]
                end -= 1
            else:
                ids.append(token)
                end -= self._lengths[token]
        ids.reverse()
        return ids

    def _last_tokens(self, word: str) -> list[int]:
        """Return the last token of each prefix by end position; index -1 is the empty prefix."""
        lengths = self._lengths
        pair_cache = self._verdicts
        table = [_NO_TOKEN] * (len(word) + 1)
        resolved_end = -1
        for end, token in self._automaton.iter(word):
            if end == resolved_end:
                continue
            prev_token = table[end - lengths[token]]
            is_compatible = prev_token == _NO_TOKEN or pair_cache.get(
                (prev_token, token)
            )
            if is_compatible is None:
                if len(pair_cache) >= MAX_REMEMBERED_PAIRS:
                    pair_cache.clear()
                is_compatible = pair_cache[prev_token, token] = self.compatible(
                    prev_token, token
                )
            if is_compatible:
                table[end], resolved_end = token, end
        return table

    def compatible(self, left: int, right: int) -> bool:
        """Replay both tokens' merge histories and check that no merge crosses their boundary."""
        left_steps = iter(self._steps[left])
        right_steps = iter(self._steps[right])
        _, left_edge, left_score = next(left_steps)
        right_edge, _, right_score = next(right_steps)
        while True:
            boundary_score = self._scores.get(left_edge + right_edge, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, left_edge, left_score = next(left_steps)
            else:
                right_edge, _, right_score = next(right_steps)

    def _making_of(self, piece: str) -> list[Step] | None:
        """Return a piece's merge history, or None if merging its characters doesn't produce it."""
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                return None
            steps.append((symbols[0], symbols[-1], best_score))
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return [*steps, (piece, piece, -math.inf)]
