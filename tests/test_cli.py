"""The command line refreshes a named target and checks it."""

from __future__ import annotations

from mirrorkit import cli
from mirrorkit.operators.compare import sync_report
from mirrorkit.operators.sinks import Target


def test_refresh_group_then_check(spark, sf001, capsys):
    assert cli.main(["refresh-group", "--source", sf001, "--target", "cli_copy",
                     "--schedule", sf001, "--group", "daily"]) == 0
    assert cli.main(["check", "--source", sf001, "--target", "cli_copy", "--table", "voucher"]) == 0
    out = capsys.readouterr().out
    assert "storefront" in out and "voucher" in out
    target = Target.open(spark, "cli_copy")
    src = spark.read.parquet(f"{sf001}/voucher.parquet")
    assert sync_report(src, target.read("voucher"), "voucher").first()["in_sync"]


def test_refresh_table_in_chunks(spark, sf001):
    assert cli.main(["refresh-table", "--source", sf001, "--target", "cli_chunks",
                     "--table", "shop_order", "--chunk-rows", "2000", "--key", "order_id"]) == 0
    target = Target.open(spark, "cli_chunks")
    src = spark.read.parquet(f"{sf001}/shop_order.parquet")
    assert sync_report(src, target.read("shop_order"), "o").first()["in_sync"]
