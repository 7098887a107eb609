"""Cache of whole-statement answers, so that later requests can reuse a service's stored results.

An answer can be as large as the entire table and would otherwise be rewritten in every micro-batch.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from lakeferry.operators.views import VIEW
from lakeferry.sources.lake import LakeTable
from lakeferry.streaming.service import ServiceStorage

STATEMENTS = "statements"
CACHE_HITS = "recalled"

_SCHEMA = f"{VIEW} string, answer_id long, n_rows long, n_bytes long, basis string"


@dataclass(frozen=True)
class AnswerCache:
    """Cached answers in `home` that are valid for this table snapshot and timestamp.

    Entries persist across restarts. Each is a row with `VIEW`, `answer_id`, `n_rows` and `n_bytes`.
    """

    home: ServiceStorage
    table: LakeTable
    now: datetime | None

    def recall(self, requested_views: DataFrame, batch_id: int) -> DataFrame | None:
        """Look up `requested_views` in the cache. A replayed micro-batch gets its original hits."""
        entries = self.home.appended(STATEMENTS)
        cache_hits = self.home.appended(CACHE_HITS)
        if cache_hits.has(batch_id):
            return cache_hits.read(batch_ids=[batch_id])
        prior_batch_ids = [
            stored_id for stored_id in entries.batch_ids() if stored_id < batch_id
        ]
        if not self.now or not prior_batch_ids or requested_views.isEmpty():
            return None
        valid_df = (
            entries.read(_SCHEMA, prior_batch_ids)
            .where(col("basis") == self._basis)
            .drop("basis")
        )
        hits_df = valid_df.join(requested_views, VIEW, "left_semi").dropDuplicates(
            [VIEW]
        )
        return cache_hits.append(hits_df, batch_id)

    def remember(self, new_entries: DataFrame, batch_id: int) -> None:
        """Cache the answers that a micro-batch has just computed and stored."""
        if self.now and not new_entries.isEmpty():
            fingerprinted_df = new_entries.withColumn("basis", lit(self._basis))
            self.home.appended(STATEMENTS).append(fingerprinted_df, batch_id)

    @cached_property
    def _basis(self) -> str:
        """Fingerprint of the timestamp and table contents; either may change on restart."""
        df = self.table.rows
        time_zone = self.home.spark.conf.get("spark.sql.session.timeZone")
        checksum = df.agg(
            F.sum(xxhash64(self.table.row_json()).cast("decimal(38)"))
        ).first()[0]
        key_parts = (
            self.now.isoformat(),
            time_zone,
            self.table.name,
            df.schema.json(),
            checksum,
        )
        return hashlib.sha256(repr(key_parts).encode()).hexdigest()
