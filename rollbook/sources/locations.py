"""Open a store from a location string."""

import os
import tomllib
from pathlib import Path
from string import Template

from pyspark.sql import SparkSession

from rollbook.sources.jdbc_store import JdbcStore
from rollbook.sources.parquet_store import ParquetStore
from rollbook.sources.store import Store


def _expand_env_vars(value: object) -> str:
    try:
        return Template(str(value)).substitute(os.environ)
    except KeyError as missing_var:
        raise ValueError(f"environment variable {missing_var} is not set") from None


def open_store(spark: SparkSession, location: str) -> Store:
    """Open a store from a folder, a JDBC URL, or a ``.toml`` file of :class:`JdbcStore` arguments.

    In the file's URL and properties, ``$NAME`` expands to an environment variable, which keeps
    passwords out of both the file and the command line.
    """
    if location.startswith("jdbc:"):
        return JdbcStore(spark, location)
    if not location.endswith(".toml"):
        return ParquetStore(spark, location)
    config = tomllib.loads(Path(location).read_text(encoding="utf-8"))
    url, properties = _expand_env_vars(config.pop("url")), config.pop("properties", {})
    properties = {name: _expand_env_vars(value) for name, value in properties.items()}
    return JdbcStore(spark, url, properties, **config)
