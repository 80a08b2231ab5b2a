from unittest import mock

from postlytics import limits


def lowered_limits():
    """Return a context manager that lowers size thresholds so small inputs use the large-table code paths."""
    return mock.patch.multiple(
        limits,
        BROADCAST_ROWS=0,
        ROWS_PER_KEY_SLICE=3,
        HOT_KEY_BUCKETS=5,
        WINDOW_ROWS=2,
        INLINE_WORDS=2,
        WORK_PER_BLOCK=5_000,
        TERMS_PER_TILE=3,
        SETTLED_SEGMENT_BYTES=0,
    )
