"""Fixed bins for reports, and adaptive bins that let searches avoid a full column sort."""

from collections.abc import Sequence
from itertools import pairwise

from tallywood.functions.sql import Sql, constant_array, literal

COARSE_BITS = 7
FINER_PARTS = 4096
MAX_SORTED_VALUES = 250_000


class Bins:
    """Left-closed intervals between strictly increasing edges, labelled like `0-10` by default."""

    def __init__(self, edges: Sequence[float], labels: Sequence[str] | None = None):
        intervals = list(pairwise(edges))
        if not intervals or not all(low < high for low, high in intervals):
            raise ValueError("Bins need two or more strictly rising edges")
        if labels is not None and len(labels) != len(intervals):
            raise ValueError(
                f"{len(intervals)} bins need as many labels, not {len(labels)}"
            )
        self.edges = tuple(edges)
        self.labels = tuple(labels or (f"{low}-{high}" for low, high in intervals))

    def index(self, value: Sql) -> Sql:
        """Return a value's 0-based bin, or null if missing or outside [first edge, last edge)."""
        first_edge, *upper_edges = map(literal, self.edges)
        cases = " ".join(
            f"WHEN {value} < {edge} THEN {i}" for i, edge in enumerate(upper_edges)
        )
        return f"CASE WHEN {value} < {first_edge} THEN NULL {cases} END"

    def label(self, index: Sql) -> Sql:
        """Return the label for a bin index."""
        return f"{constant_array(self.labels, 'string')}[{index}]"


def coarse_bin(value: Sql) -> Sql:
    """Return a bin id shared by doubles that round to the same leading bits in the same direction.

    Bin width is under 1% of the value's magnitude, so no prior pass is needed to find the column's
    range. Values unchanged by rounding, such as small integers, tend to be frequent and get their
    own bin. Rounding uses Veltkamp splitting (Dekker, 1971); values that could overflow it also get
    their own bin.
    """
    scaled = f"{value} * {literal(2.0 ** (53 - COARSE_BITS) + 1)}"
    rounded = f"({scaled} - ({scaled} - {value}))"
    bin_key = f"{rounded} + sign({value} - {rounded}) * abs({rounded}) * 1e-9D"
    return _bin_id(f"IF(abs({value}) < {literal(2.0**900)}, {bin_key}, {value})")


def value_bin(value: Sql) -> Sql:
    """Return the id of a single-value bin."""
    return _bin_id(value)


def refine_bin(value: Sql, low: Sql, high: Sql, size: Sql) -> Sql:
    """Return a value's sub-bin id within a bin of `size` values between `low` and `high`.

    A bin small enough to sort in one task is split by distinct value, and a larger one into
    equal-width sub-bins. Each id is derived from a number inside the parent bin, so sub-bins of
    different parents never collide.
    """
    width = f"(({high} - {low}) / {FINER_PARTS})"
    lower_edge = f"least({low} + floor(({value} - {low}) / {width}) * {width}, {high})"
    return _bin_id(
        f"IF({size} > {MAX_SORTED_VALUES} AND {width} > 0, {lower_edge}, {value})"
    )


def max_finer_bins(size: Sql) -> Sql:
    """Return the maximum number of sub-bins that `refine_bin` can produce for a bin."""
    return f"IF({size} > {MAX_SORTED_VALUES}, {FINER_PARTS + 1}, {size})"


def _bin_id(bin_key: Sql) -> Sql:
    """Hash a bin key, since round doubles would otherwise collide in Spark's hash tables.

    The hash is one-to-one for 64-bit inputs.
    """
    return f"xxhash64({bin_key})"
