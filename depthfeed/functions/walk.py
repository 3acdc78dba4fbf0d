"""Where the messages of a feed frame start, computed in Arrow batches.

Messages follow each other with no index: each is a u16 little-endian length
(covering the type byte and the payload) and then that many bytes, so the
offset of message i+1 depends on the length read at message i. This one
sequential step runs in Python over whole Arrow batches; everything before
and after it (framing, classification, field decoding) is Spark expressions.

Kept free of Spark imports: it runs in executors' Python workers.
"""

from __future__ import annotations

import pandas as pd


def frame_offsets(frame: bytes, count: int, start: int) -> list[int]:
    """Offsets of at most ``count`` messages from ``start``.

    The walk stops, keeping what it found, when fewer than 3 bytes remain, a
    length is 0, or a message would run past the end of the frame.
    """
    out = []
    end = len(frame)
    pos = start
    for _ in range(count):
        if end - pos < 3:
            break
        length = frame[pos] | (frame[pos + 1] << 8)
        if length == 0 or pos + 2 + length > end:
            break
        out.append(pos)
        pos += 2 + length
    return out


def starts_batch(frames: pd.Series, counts: pd.Series, start: int) -> pd.Series:
    """frame_offsets over a batch, with what stands at each; a NULL frame or count gives an empty list.

    Each message is one integer: its offset, its length (16 bits) and its type (8 bits).
    """
    out = []
    for frame, count in zip(frames.tolist(), counts.tolist()):
        if frame is None or count is None or count != count or count <= 0:
            out.append([])
        else:
            found = frame_offsets(frame, int(count), start)
            out.append([at << 24 | frame[at + 1] << 16 | frame[at] << 8 | frame[at + 2] for at in found])
    return pd.Series(out, dtype=object)
