"""A key's rows of one micro-batch in arrival order, a bounded frame at a time.

Spark hands a stateful operator the rows of a key in several frames and in no
order.  A busy key may own a large part of the micro-batch, and as Python objects
its rows take several times their size.  So beyond the first frame they are held
as Arrow columns, sorted there, and turned into frames of ``FRAME_ROWS`` rows one
after the other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

FRAME_ROWS = 10_000


def in_order(frames: Iterator[pd.DataFrame], order: Sequence[str] = ("seq",),
             frame_rows: int = FRAME_ROWS) -> Iterator[pd.DataFrame]:
    """The rows of ``frames``, sorted by the columns ``order``."""
    frames = iter(frames)
    first, second = next(frames, None), next(frames, None)
    if second is None:
        if first is not None:
            yield first.sort_values(list(order), kind="stable")
        return
    # A column may hold nothing but nulls in one frame, which leaves its type open there.
    rows = pa.concat_tables([pa.Table.from_pandas(f, preserve_index=False) for f in chain((first, second), frames)],
                            promote_options="permissive").combine_chunks()
    places = pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in order])
    for at in range(0, len(places), frame_rows):
        yield rows.take(places[at:at + frame_rows]).to_pandas()
