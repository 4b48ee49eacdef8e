"""Find record boundaries in complete lines of CSV, using only the positions of quotes and line feeds."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tamis.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_LINE_FEED, _CARRIAGE_RETURN, _QUOTE = b'\n\r"'


class RecordBounds(NamedTuple):
    """Byte offsets of the records that start in a block of lines, excluding line terminators and empty lines.

    ``is_left_open`` is true if the block ends inside a quoted field.
    """

    starts: np.ndarray
    ends: np.ndarray
    is_left_open: bool


def find_record_bounds(
    lines: bytes, separator: str
) -> tuple[RecordBounds, RecordBounds]:
    """Return the record bounds for two cases: ``lines`` starts at a record boundary, or inside a quoted field.

    An even-length run of quotes does not change the quoting state. An odd-length run closes an open quoted field;
    otherwise it opens one at the start of a field, and is literal text elsewhere. So it toggles the state at the start
    of a field, and resets it to unquoted anywhere else.
    """
    data = np.frombuffer(lines, np.uint8)
    line_feeds = np.flatnonzero(data == _LINE_FEED)
    quotes = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) & 1 == 1]]
    is_toggle = (
        (odd_runs == 0)
        | (data[odd_runs - 1] == ord(separator))
        | (data[odd_runs - 1] == _LINE_FEED)
    )

    n_runs_before = np.searchsorted(odd_runs, line_feeds)
    n_runs_at_last_reset = np.maximum.accumulate(
        np.arange(len(odd_runs) + 1) * ~np.append(True, is_toggle)
    )[n_runs_before]
    is_quoted = (n_runs_before - n_runs_at_last_reset) & 1 == 1

    def compute_bounds(is_quoted: np.ndarray, n_partial_records: int) -> RecordBounds:
        record_breaks = line_feeds[~is_quoted]
        starts = np.append(0, record_breaks + 1)[n_partial_records:]
        ends = np.append(
            record_breaks - (data[record_breaks - 1] == _CARRIAGE_RETURN), len(data)
        )[n_partial_records:]
        return RecordBounds(
            starts[starts < ends],
            ends[starts < ends],
            bool(np.append(n_partial_records, is_quoted)[-1]),
        )

    return compute_bounds(is_quoted, 0), compute_bounds(
        is_quoted ^ (n_runs_at_last_reset == 0), 1
    )
