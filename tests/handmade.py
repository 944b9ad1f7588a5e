"""Small handmade tables for the tests: feed rows and a folder writer."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc


FEED_SCHEMA = pa.schema([
    ("community", pa.string()), ("created_utc", pa.float64()), ("id", pa.string()),
    ("link_id", pa.string()), ("body", pa.string()), ("score", pa.int64()),
    ("received_at", pa.timestamp("us", tz="UTC")),
])


def ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC)


def feed_rows(bodies, community="globalaffairs", start=1709251200.0, step=60.0):
    """Feed records with the given bodies, one minute apart, each delivered once."""
    return [{"community": community, "created_utc": start + i * step, "id": f"c{i}",
             "link_id": f"t3_{i % 3}", "body": b, "score": i, "received_at": ts(start + i * step + 5)}
            for i, b in enumerate(bodies)]


class Tables:
    """Writes small tables as ``<name>.parquet`` into a folder the jobs can read."""

    def __init__(self, root: str):
        self.root = root
        self.write("stop_words", pd.DataFrame({"word": ["the", "and", "a"], "list_name": "extended"}))
        self.write("lexicon", pd.DataFrame({"word": ["big"], "tag": ["JJ"]}))

    def write(self, name: str, frame, schema=None) -> None:
        table = pa.Table.from_pandas(pd.DataFrame(frame), schema=schema, preserve_index=False)
        pq.write_table(table, f"{self.root}/{name}.parquet")

    def feed(self, rows) -> None:
        self.write("comment_feed", rows, FEED_SCHEMA)
