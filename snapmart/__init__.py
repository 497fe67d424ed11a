"""snapmart: a Spark-native pipeline for periodic snapshots of an asset market.

Recorded paged API responses are landed as JSON envelope files in a date- and
hour-partitioned lake, validated, flattened into typed records and upserted into
a keyed raw history table. A staging view and a daily per-asset mart are built
from that history, data-quality tests run on both, and reporting queries answer
questions such as price history and the latest day's top assets.

Everything is expressed with Spark's DataFrame API so Catalyst plans it and the
work is partitioned across executors.
"""

from snapmart.session import configure_session, scratch_dir

__all__ = ["configure_session", "scratch_dir"]
