"""Read a deployment from a TOML file. `examples/tidemark.toml` shows every setting.

The file is read at the start of each run, so a change takes effect with the next one. `${NAME}` in
a text is replaced by that environment variable, which keeps passwords out of the file.
"""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tidemark.database import Database
from tidemark.errors import ConfigError
from tidemark.model import TableId
from tidemark.plans.load_plan import PlanRules
from tidemark.sources import Source, database_source, folder_source
from tidemark.store import JdbcStore, ParquetStore, Store
from tidemark.sync.run import RunSettings

_DATABASE_SETTINGS = {"url", "options", "fetch_size", "batch_size", "connections"}
_FOLDER_SETTINGS = {"path", "file_format", "options"}
_RULE_SETTINGS = {"cursor_candidates", "fallback_to_full_refresh", "excluded_tables"}


@dataclass(frozen=True)
class Deployment:
    """The target store, sources and settings for a sync run."""

    store: Store
    sources: Sequence[Source]
    settings: RunSettings


def load_deployment(spark: SparkSession, path: str | Path) -> Deployment:
    try:
        config = _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"cannot read {path}: {error}") from error
    _reject_unknown_settings(config, {"store", "sync", "sources"}, str(path))
    sources = config.get("sources", {})
    if not sources:
        raise ConfigError("no source is configured")
    if len({alias.lower() for alias in sources}) < len(sources):
        raise ConfigError("two sources have aliases that differ only in case")
    return Deployment(
        _build_store(spark, config.get("store", {})),
        [_build_source(spark, alias, section) for alias, section in sources.items()],
        _parse_run_settings(config.get("sync", {}), sources),
    )


def _build_store(spark: SparkSession, section: Mapping[str, Any]) -> Store:
    if _is_database(section, "store"):
        _reject_unknown_settings(section, _DATABASE_SETTINGS, "store")
        return JdbcStore(Database(spark, **section))
    _reject_unknown_settings(section, {"path"}, "store")
    return ParquetStore(spark, section["path"])


def _build_source(
    spark: SparkSession, alias: str, section: Mapping[str, Any]
) -> Source:
    label = f"source {alias}"
    schemas = _validate_name_list(
        section.get("schemas") or None, f"the schemas of {label}"
    )
    conn_config = {
        key: value for key, value in section.items() if key not in ("schemas", "keys")
    }
    if _is_database(conn_config, label):
        _reject_unknown_settings(conn_config, _DATABASE_SETTINGS, label)
        return database_source(alias, Database(spark, **conn_config), schemas)
    _reject_unknown_settings(conn_config, _FOLDER_SETTINGS, label)
    return folder_source(spark, alias, schemas=schemas, **conn_config)


def _parse_run_settings(
    section: Mapping[str, Any], sources: Mapping[str, Any]
) -> RunSettings:
    _reject_unknown_settings(
        section, {*_RULE_SETTINGS, "parallel_tables", "lookback_minutes"}, "sync"
    )
    declared_keys = {
        TableId(alias, schema, table): _validate_name_list(
            key, f"the key of {alias}.{schema}.{table}"
        )
        for alias, source in sources.items()
        for schema, tables in source.get("keys", {}).items()
        for table, key in tables.items()
    }
    rules = {name: value for name, value in section.items() if name in _RULE_SETTINGS}
    for name in rules.keys() & {"cursor_candidates", "excluded_tables"}:
        _validate_name_list(rules[name], name)
    lookback_minutes = section.get("lookback_minutes")
    return RunSettings(
        PlanRules(**rules, declared_keys=declared_keys),
        section.get("parallel_tables", RunSettings.parallel_tables),
        None if lookback_minutes is None else timedelta(minutes=lookback_minutes),
    )


def _validate_name_list(value: Any, setting: str) -> list[str]:
    if not isinstance(value, list) or not all(isinstance(name, str) for name in value):
        raise ConfigError(f"{setting} must be a list of names")
    return value


def _is_database(section: Mapping[str, Any], label: str) -> bool:
    if ("url" in section) == ("path" in section):
        raise ConfigError(f"{label} needs either a url or a path")
    return "url" in section


def _reject_unknown_settings(
    section: Mapping[str, Any], allowed_keys: Collection[str], label: str
) -> None:
    if unknown_keys := sorted(section.keys() - allowed_keys):
        raise ConfigError(f"{label} has unknown settings: {', '.join(unknown_keys)}")


def _expand_env_vars(value: Any) -> Any:
    match value:
        case dict():
            return {key: _expand_env_vars(item) for key, item in value.items()}
        case list():
            return [_expand_env_vars(item) for item in value]
        case str():
            return re.sub(
                r"\$\{(\w+)\}", lambda var_match: _get_env_var(var_match[1]), value
            )
    return value


def _get_env_var(name: str) -> str:
    if name not in os.environ:
        raise ConfigError(f"the environment variable {name} is not set")
    return os.environ[name]
