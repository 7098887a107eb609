from __future__ import annotations

import pytest

from lakeferry.cli import main
from lakeferry.plans import scheduled
from lakeferry.session import configured
from lakeferry.sources.dataset import Dataset
from tests.support import bag

TABLE_ARGS = (
    "--table lake.businesses --table-path {data}/businesses.parquet --output {output}"
)
STREAMING_TABLE_ARGS = TABLE_ARGS.replace(".parquet", ".parq*") + " --catch-up"
SERVICE_ARGS = "--output {output} --catch-up"
ACTIVATIONS_ARGS = "--activations {data}/tenant_activations.parq*"
LOG_ARGS = "--log {data}/delivery_log.parq*"
REQUESTS_ARGS = "--requests {data}/export_requests.parq*"
REPLIES_ARGS = "--replies {data}/endpoint_replies.parquet"


@pytest.fixture
def run(spark, odd_folder, tmp_path):
    return lambda line: main(
        line.format(data=odd_folder, output=tmp_path / "out").split()
    )


@pytest.mark.parametrize(
    ("line", "status", "written"),
    [
        (f"export {TABLE_ARGS} {REQUESTS_ARGS} {REPLIES_ARGS}", 1, "receipts"),
        (
            f"resume {TABLE_ARGS} {REQUESTS_ARGS} {REPLIES_ARGS} --max-runs 1",
            1,
            "payloads",
        ),
        (
            f"serve-export {TABLE_ARGS} {REQUESTS_ARGS} {REPLIES_ARGS} --catch-up --refresh",
            1,
            "receipts/*",
        ),
        (
            f"push-table {TABLE_ARGS} {REPLIES_ARGS} --batch-size 7 --max-attempts 1",
            1,
            "receipts",
        ),
        (f"answer {TABLE_ARGS} {REQUESTS_ARGS} --now 2025-07-01", 0, "answers"),
        (
            f"push-recent {TABLE_ARGS} {REPLIES_ARGS} --now 2025-07-01 --max-attempts 20"
            " --activations {data}/tenant_activations.parquet",
            0,
            "receipts",
        ),
        (
            f"redrive {TABLE_ARGS}"
            " --log {data}/delivery_log.parquet --contents {data}/payload_rows.parquet",
            0,
            "resend",
        ),
        (
            f"serve-answers {TABLE_ARGS} {REQUESTS_ARGS} --trusted --catch-up",
            0,
            "answers/*",
        ),
        (
            f"export-delta {TABLE_ARGS} {REQUESTS_ARGS} {REPLIES_ARGS} --max-attempts 1",
            1,
            "receipts",
        ),
        (f"push-rows {TABLE_ARGS} {REPLIES_ARGS}", 0, "posts"),
        (f"dump {TABLE_ARGS} --batch-size 5", 0, "payloads"),
        (f"quarantine {TABLE_ARGS} {REQUESTS_ARGS}", 0, "dead_letters"),
        (
            f"serve-feed {STREAMING_TABLE_ARGS} {REQUESTS_ARGS} {REPLIES_ARGS}",
            0,
            "posts/*",
        ),
        (
            f"serve-lookups {STREAMING_TABLE_ARGS} {REQUESTS_ARGS}",
            0,
            "lookup_answers/*",
        ),
        (f"serve-batches {STREAMING_TABLE_ARGS} --batch-size 5", 0, "batches/*"),
        (
            f"serve-push {STREAMING_TABLE_ARGS} {REPLIES_ARGS} --flush-ms 0",
            1,
            "receipts/*",
        ),
        (f"follow-table {STREAMING_TABLE_ARGS}", 0, "owned_rows"),
        (
            f"follow-active {STREAMING_TABLE_ARGS} {ACTIVATIONS_ARGS}",
            0,
            "active_rows/*",
        ),
        (f"follow-queue {SERVICE_ARGS} {REQUESTS_ARGS}", 0, "raw_requests"),
        (f"follow-messages {SERVICE_ARGS} {REQUESTS_ARGS}", 0, "first_deliveries/*"),
        (f"keep-index {STREAMING_TABLE_ARGS}", 0, "tenant_index/*"),
        (
            f"keep-current {STREAMING_TABLE_ARGS} --entity-column business_id",
            0,
            "current_rows/*",
        ),
        (f"keep-tenants {SERVICE_ARGS} {ACTIVATIONS_ARGS}", 0, "active_tenants/*"),
        (f"keep-receipts {SERVICE_ARGS} {LOG_ARGS}", 0, "logged_receipts/*"),
        (
            f"watch-requests {TABLE_ARGS} {REQUESTS_ARGS} --catch-up",
            0,
            "hourly_outcomes/*",
        ),
        (f"watch-endpoint {SERVICE_ARGS} {LOG_ARGS}", 0, "endpoint_health/*"),
        ("query recent_changes {data} --output {output}", 0, ""),
    ],
    ids=lambda value: str(value).split(" ")[0],
)
def test_exit_code_reflects_delivery_status(
    spark, run, tmp_path, line, status, written
):
    assert run(line) == status
    assert not spark.read.parquet(f"{tmp_path}/out/{written}").isEmpty()


@pytest.mark.parametrize("markers", ["true", "false"])
def test_catch_up_flushes_all_buffered_rows(spark, run, odd_folder, tmp_path, markers):
    with configured(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": markers}
    ):
        run(f"serve-push {STREAMING_TABLE_ARGS} {REPLIES_ARGS} --max-attempts 1")
    posted_count = (
        spark.read.parquet(f"{tmp_path}/out/receipts/*")
        .groupBy()
        .sum("n_rows")
        .first()[0]
    )
    assert posted_count == Dataset(spark, odd_folder).table().owned_rows().count()


def test_push_stored_posts_dumped_payloads(spark, run, tmp_path):
    assert run(f"dump {TABLE_ARGS}") == 0
    assert (
        run(
            "push-stored --payloads {output}/payloads --output {output} " + REPLIES_ARGS
        )
        == 1
    )
    stored_df, posted_df = (
        spark.read.parquet(f"{tmp_path}/out/{n}") for n in ("payloads", "receipts")
    )
    assert bag(posted_df, *stored_df.columns) == bag(stored_df)


def test_reads_headers_from_file_to_keep_secrets_off_command_line(
    run, tmp_path, monkeypatch
):
    endpoints = []
    monkeypatch.setattr(
        scheduled, "push_rows", lambda _, endpoint, __: endpoints.append(endpoint)
    )
    # Dummy token, not a real credential.
    (tmp_path / "secret").write_text("--header\nAuthorization=Bearer a=b\n")
    assert (
        run(
            f"push-rows {TABLE_ARGS} --endpoint https://receiver.example @{tmp_path}/secret"
        )
        == 0
    )
    assert endpoints[0].headers == {"Authorization": "Bearer a=b"}


def test_endpoint_has_no_default(run, capsys):
    with pytest.raises(SystemExit):
        run(f"export {TABLE_ARGS} {REQUESTS_ARGS}")
    assert "--endpoint" in capsys.readouterr().err


def test_missing_tenant_column_is_config_error(run, caplog):
    assert (
        run(f"export {TABLE_ARGS} {REQUESTS_ARGS} {REPLIES_ARGS} --tenant-column owner")
        == 2
    )
    assert "no column 'owner'" in caplog.text
