"""Find record boundaries in a byte range of a CSV file without reading the preceding bytes.

A line feed ends a record only after an even number of quotes, counted from the start of the file.
A task that starts mid-file doesn't know that count, so it produces two scan results: one assuming
the range starts outside quotes, and one assuming it starts inside. A running sum of the quote
counts per range later determines which is correct.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np

SCAN_RESULT_TYPE = (
    "struct<starts_inside: boolean, is_sound: boolean, records_before: bigint, n_records: bigint, "
    "first_start: int, second_start: int, last_start: int>"
)

_QUOTE, _RETURN, _LINE_FEED = b'"\r\n'
_VALID_QUOTE_NEIGHBOUR = np.isin(np.arange(256), [*b'",\n'])
_BLANK_RECORD_START = np.isin(np.arange(256), [*b" \r\n"])
_BLANK_RECORD = re.compile(rb" *(?:\r?\n|\Z)")


def scan_chunks(blocks: Iterable[bytes]) -> Iterator[dict]:
    """Split one range into line-aligned chunks with `text`, `n_quotes` and two `readings`.

    Each entry of `readings` is a `SCAN_RESULT_TYPE`. `records_before` counts the records that start
    earlier in the range. The three `*_start` fields are offsets into the text, or its length if
    there is no such record. Blank records are ignored. Only records between `second_start` and
    `last_start` are guaranteed to be complete, non-header records.
    """
    n_quotes, records_before = 0, [0, 0]
    for text in _split_at_line_ends(blocks):
        # Pad with sentinel bytes for the preceding line ending and for the end of the file.
        data = np.frombuffer(b"\n%b,," % text, np.uint8)
        quote_offsets = np.flatnonzero(data == _QUOTE)
        line_starts = np.flatnonzero(data[: len(text)] == _LINE_FEED)
        is_non_blank = np.ones(len(line_starts), bool)
        for line_index in np.flatnonzero(_BLANK_RECORD_START[data[line_starts + 1]]):
            is_non_blank[line_index] = not _BLANK_RECORD.match(
                text, line_starts[line_index]
            )
        parities = np.searchsorted(quote_offsets, line_starts) % 2
        scan_results = []
        for initial_state in 0, 1:
            in_quotes = (initial_state + n_quotes) % 2
            record_starts = line_starts[is_non_blank & (parities == in_quotes)].tolist()
            first_start, second_start, *_ = *record_starts[:2], len(text), len(text)
            scan_results.append(
                {
                    "starts_inside": bool(in_quotes),
                    "is_sound": _has_valid_quoting(
                        data,
                        quote_offsets[in_quotes::2],
                        quote_offsets[1 - in_quotes :: 2],
                    ),
                    "records_before": records_before[initial_state],
                    "n_records": len(record_starts),
                    "first_start": first_start,
                    "second_start": second_start,
                    "last_start": max([second_start, *record_starts[-1:]]),
                }
            )
            records_before[initial_state] += len(record_starts)
        n_quotes += len(quote_offsets)
        yield {"text": text, "n_quotes": len(quote_offsets), "readings": scan_results}


def _split_at_line_ends(blocks: Iterable[bytes]) -> Iterator[bytes]:
    buffer = []
    for block in blocks:
        lines, newline, remainder = block.rpartition(b"\n")
        if newline:
            yield b"".join([*buffer, lines, newline])
            buffer = []
        buffer.append(remainder)
    if any(buffer):
        yield b"".join(buffer)


def _has_valid_quoting(
    data: np.ndarray, opening_quotes: np.ndarray, closing_quotes: np.ndarray
) -> bool:
    """Check that quotes open and close at field boundaries.

    An escaped (doubled) quote is treated as a closing quote followed by an opening quote.
    """
    ends_line = (data[closing_quotes + 1] == _RETURN) & (
        data[closing_quotes + 2] == _LINE_FEED
    )
    ends_field = _VALID_QUOTE_NEIGHBOUR[data[closing_quotes + 1]] | ends_line
    return bool(
        _VALID_QUOTE_NEIGHBOUR[data[opening_quotes - 1]].all() and ends_field.all()
    )
