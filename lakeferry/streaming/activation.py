"""Services in which a control stream permanently activates tenants.

Active tenants are stored in a table that is joined with each micro-batch. Using keyed state instead
would shuffle all of a tenant's rows to a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lakeferry.operators import intake
from lakeferry.operators.activation import active_tenants, filter_since_activation
from lakeferry.sinks.batch_tables import MergedTable
from lakeferry.sinks.endpoints import Endpoint
from lakeferry.sinks.posting import post_rows
from lakeferry.sources.lake import LakeTable
from lakeferry.streaming.service import ServiceStorage
from lakeferry.streaming.two_inputs import StreamInput, start_synchronized_streams

ACTIVE_ROWS = "active_rows"
POSTS = "posts"


def active_tenants_table(storage: ServiceStorage) -> MergedTable:
    """Return the table of earliest activation times (`active_since`), one row per `tenant_id`."""
    return storage.merged(
        "active_tenants", lambda df: active_tenants(df, "active_since")
    )


def serve_active_tenants(
    activations: DataFrame, storage: ServiceStorage
) -> StreamingQuery:
    """Merge activations into `active_tenants_table`, regardless of arrival order."""
    return storage.start(
        _select_active_since(activations, "activated_at"),
        active_tenants_table(storage).merge,
    )


def serve_active_rows(
    table: LakeTable, activations: DataFrame, storage: ServiceStorage
) -> StreamingQuery:
    """Append rows loaded since their tenant's activation to `ACTIVE_ROWS` and drop the rest."""

    def append_active_rows(filtered_table: LakeTable, batch_id: int) -> None:
        storage.appended(ACTIVE_ROWS).append(filtered_table.rows, batch_id)

    return _serve_activated_rows(
        table, activations, "activated_at", lambda df: df, append_active_rows, storage
    )


def serve_tenant_feed(
    table: LakeTable, requests: DataFrame, endpoint: Endpoint, storage: ServiceStorage
) -> StreamingQuery:
    """Subscribe a tenant on lookup, then post each subsequently loaded row individually.

    The results of `post_rows` are appended to `POSTS`. Failed posts are not retried.
    """

    def parse_lookups(batch_df: DataFrame) -> DataFrame:
        return intake.lookups(batch_df, table.forms)

    def post_active_rows(filtered_table: LakeTable, batch_id: int) -> None:
        posts = post_rows(
            filtered_table, endpoint, scope=f"{storage.output}#{batch_id}"
        )
        storage.appended(POSTS).append(posts, batch_id)

    control_stream = requests.select("received_at", "body")
    return _serve_activated_rows(
        table, control_stream, "received_at", parse_lookups, post_active_rows, storage
    )


def _select_active_since(activations: DataFrame, time_col: str) -> DataFrame:
    return activations.select("tenant_id", col(time_col).alias("active_since"))


def _serve_activated_rows(
    table: LakeTable,
    control_stream: DataFrame,
    time_col: str,
    extract_tenant_ids: Callable[[DataFrame], DataFrame],
    handler: Callable[[LakeTable, int], object],
    storage: ServiceStorage,
) -> StreamingQuery:
    """Activate tenants from the control stream and pass rows loaded since then to `handler`."""
    activation_table = active_tenants_table(storage)

    def merge_activations(batch_df: DataFrame, batch_id: int) -> None:
        activation_table.merge(
            _select_active_since(extract_tenant_ids(batch_df), time_col), batch_id
        )

    def process_rows(batch_df: DataFrame, batch_id: int) -> None:
        active_rows = filter_since_activation(
            table.with_rows(batch_df), activation_table.read()
        )
        handler(table.with_rows(active_rows.drop("active_since")), batch_id)

    data_input = StreamInput(table.owned_rows(), table.loaded_at, process_rows)
    return start_synchronized_streams(
        StreamInput(control_stream, time_col, merge_activations), data_input, storage
    )
