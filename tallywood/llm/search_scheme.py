"""Search an `FmIndex` for words at edit distance 1 from a query word.

A single edit leaves one half of a word unchanged. The search first matches that half exactly, from
the middle out to the delimiter, which prunes most candidates. It then reverses direction and scans
the other half, branching at each position on the symbols that occur there in the index.

Only substitutions and deletions are searched, since an insertion is a deletion from the other word.
Only the first symbol in a run of equal symbols is deleted, so each match is found exactly once.

See Kucherov, Salikhov and Tsur, "Approximate String Matching Using a Bidirectional Index" (2014).
"""

import numpy as np

from tallywood.llm.fm_index import DELIMITER, LEFT, RIGHT, FmIndex, Matches


def find_one_edit_pairs(
    index: FmIndex, word_ids: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, match) word ids that differ by one edit at a position in `[low, high)`."""
    starts = index.starts[word_ids]
    lengths = np.diff(index.starts, append=len(index.text))[word_ids] - 1
    in_second_half = low >= lengths // 2
    pairs = []
    for direction, mask, offsets in (RIGHT, in_second_half, low), (
        LEFT,
        ~in_second_half,
        high - 1,
    ):
        positions = (starts + offsets)[mask]
        exact = _match_exact(index, positions - direction, -direction)
        matches = _match_with_one_edit(
            index, exact, positions, (high - low)[mask], direction
        )
        pairs.append((word_ids[mask][matches.search], matches.forward))
    return tuple(map(np.concatenate, zip(*pairs)))


def _match_exact(index: FmIndex, positions: np.ndarray, direction: int) -> Matches:
    """Match exactly from each position to the next delimiter, pruning matches that are unique."""
    matches = index.empty_matches(len(positions))
    finished = [matches.take(slice(0))]
    while len(matches.search):
        matches = index.extended(
            matches, index.text[positions[matches.search]], direction
        )
        is_shared = matches.size > 1
        at_end = index.text[positions[matches.search]] == DELIMITER
        finished.append(matches.take(is_shared & at_end))
        matches = matches.take(is_shared & ~at_end)
        positions[matches.search] += direction
    return Matches.joined(*finished)


def _match_with_one_edit(
    index: FmIndex,
    exact: Matches,
    positions: np.ndarray,
    widths: np.ndarray,
    direction: int,
) -> Matches:
    """Extend to the delimiter with exactly one edit, within `widths` symbols of `positions`."""
    edited, step = exact.take(slice(0)), 0
    finished = [edited]

    def get_query_symbols(matches: Matches, shift: int = 0) -> np.ndarray:
        return index.text[positions[matches.search] + step * direction + shift]

    while len(exact.search) or len(edited.search):
        edited = index.extended(edited, get_query_symbols(edited), direction)
        if (at_end := get_query_symbols(edited) == DELIMITER).any():
            finished.append(edited.take(at_end))
            edited = edited.take(~at_end)
        if len(exact.search):
            branches, symbols = index.branched(exact, direction)
            is_match = symbols == get_query_symbols(branches)
            substitutions = branches.take(~is_match & (symbols != DELIMITER))
            deletions = exact.take(
                get_query_symbols(exact) != get_query_symbols(exact, LEFT)
            )
            edited = Matches.joined(edited, substitutions, deletions)
            exact = branches.take(
                is_match & (branches.size > 1) & (step + 1 < widths[branches.search])
            )
        step += 1
    return Matches.joined(*finished)
