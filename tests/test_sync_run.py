"""Tests for multi-source sync runs through the Python API and the CLI."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import values
from tidemark import (
    ParquetStore,
    Source,
    TableId,
    folder_source,
)
from tidemark.cli import REPORTS, main
from tidemark.config import load_deployment
from tidemark.errors import ConfigError
from tidemark.sync.schedule import sync_with_retries

CLIENTS = TableId("shop", "sales", "clients")
NOON = datetime(2025, 3, 1, 12)


def export_table(root: Path, table: str, **columns: list) -> None:
    (root / table).mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), root / table / "rows.parquet")


@pytest.fixture
def exports(tmp_path) -> Path:
    root = tmp_path / "exports"
    export_table(root, "sales/clients", id=[1, 2, 3], updated_at=[NOON] * 3)
    export_table(root, "sales/Scratch", id=[1])
    export_table(root, "setup/options", name=["a", "b"])
    export_table(root, "private/salaries", id=[1])
    return root


@pytest.fixture
def shop(spark, exports) -> Source:
    return folder_source(
        spark, "SHOP", str(exports), ["sales", "setup", "sales", "absent"]
    )


def get_outcomes(result) -> dict[str, int | str]:
    return {a.plan.table.table: a.error or a.rows.loaded for a in result.attempts}


def test_retries_only_the_source_that_failed_planning(
    parquet_store, shop, spark, exports
):
    read_state = parquet_store.ledger.state
    errors = iter([OSError("state offline")])

    def flaky_read_state():
        if error := next(errors, None):
            raise error
        return read_state()

    parquet_store.ledger.state = flaky_read_state
    sources = [shop, folder_source(spark, "hr", str(exports), ["private"])]
    first_run, retry_run = sync_with_retries(parquet_store, sources, pause=timedelta(0))
    (failed_alias,) = retry_run.aliases
    assert first_run.unreachable == {failed_alias: "OSError: state offline"}
    assert (first_run.exit_code, retry_run.exit_code) == (1, 0)
    assert values(parquet_store.ledger.runs(), "status") == [("ok",)] * 4


def test_command_line(spark, exports, tmp_path, monkeypatch, capsys):
    monkeypatch.setenv("EXPORTS", str(exports))
    config = tmp_path / "site.toml"
    config.write_text(f"""
        store.path = "{tmp_path / "central"}"
        sync.fallback_to_full_refresh = false
        [sources.Shop]
        path = "${{EXPORTS}}"
        schemas = ["sales", "setup"]
        keys.sales.clients = ["id"]
    """)

    def run_cli(command: str) -> int:
        return main(["--config", str(config), *command.split()])

    assert (
        run_cli("plan --all") == 0 and "shop_sales_clients" in capsys.readouterr().out
    )
    assert run_cli("sync --source SHOP --schema sales --run-id hourly_1") == 0
    assert (run_cli("sync --all"), run_cli("sync --source depot"), run_cli("sync")) == (
        1,
        2,
        2,
    )
    assert (run_cli("scheduled --pause 0"), run_cli("compact-log")) == (1, 0)
    assert [run_cli(f"report {name}") for name in REPORTS] == [0] * len(REPORTS)
    store = ParquetStore(spark, str(tmp_path / "central"))
    runs = store.ledger.runs().where("run_id = 'hourly_1'")
    modes = values(runs, "source_table", "mode")
    assert modes == [("Scratch", "full_refresh"), ("clients", "incremental")]

    export_table(
        exports,
        "sales/clients",
        id=[2, 3, 4],
        updated_at=[NOON] * 3,
        Town=["b", "c", "d"],
    )
    capsys.readouterr()
    assert run_cli("compare shop sales clients") == 0
    assert {"missing", "extra"} < set(re.findall(r"\w+", capsys.readouterr().out))
    assert (
        run_cli(f"--rows 1 --output {tmp_path / 'wrong'} compare shop sales clients")
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "wrong")), "id") == [(1,), (4,)]
    assert (
        run_cli("repair shop sales clients"),
        run_cli("backfill shop sales clients Town"),
    ) == (0, 0)
    assert (
        run_cli("backfill shop sales clients nope"),
        run_cli("repair shop sales Scratch"),
    ) == (1, 2)
    assert values(store.copy_of(CLIENTS).read(), "id", "town") == [
        (2, "b"),
        (3, "c"),
        (4, "d"),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "no source"),
        ("sources.a.path = 'x'", "schemas of source a must be a list"),
        ("sources.a.schemas = ['s']", "either a url or a path"),
        (
            "sources.a = {path = 'x', schemas = ['s'], fetch = 1}",
            "unknown settings: fetch",
        ),
        (
            "sources.a = {path = '${TIDEMARK_UNSET}', schemas = ['s']}",
            "TIDEMARK_UNSET is not set",
        ),
        (
            "sources.a = {path = 'x', schemas = ['s'], keys.s.t = 'id'}",
            "key of a.s.t must be",
        ),
        ("not toml", "cannot read"),
    ],
)
def test_invalid_config_raises_descriptive_error(spark, tmp_path, text, complaint):
    (tmp_path / "site.toml").write_text(f"store.path = '{tmp_path}'\n{text}")
    with pytest.raises(ConfigError, match=complaint):
        load_deployment(spark, tmp_path / "site.toml")


def test_example_config_loads(spark, tmp_path, monkeypatch):
    # Dummy passwords, not real credentials.
    monkeypatch.setenv("BILLING_PASSWORD", "made-up")
    monkeypatch.setenv("DEPOT_PASSWORD", "made-up")
    example = (Path(__file__).parents[1] / "examples" / "tidemark.toml").read_text()
    (tmp_path / "site.toml").write_text(example.replace("hdfs://", str(tmp_path)))
    deployment = load_deployment(spark, tmp_path / "site.toml")
    live_by_alias = {source.alias: source.live for source in deployment.sources}
    assert live_by_alias == {"billing": True, "depot": True, "partners": False}
    assert "made-up" not in repr(deployment)
