"""Relational targets reached through Spark's JDBC writer."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Connections opened at once against the target database.
DEFAULT_CONNECTIONS = 8
DEFAULT_BATCH_SIZE = 10_000


def replace_rows(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 connections: int = DEFAULT_CONNECTIONS, batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Replace the rows of an existing table, keeping its key and declared types.

    ``truncate`` empties the table instead of dropping it, so its primary key
    and column types survive.  Credentials travel in ``properties`` (user,
    password, driver), never inside the URL.  ``connections`` caps how many
    tasks write at once.
    """
    if any(secret in url.lower() for secret in ("password=", "user=")):
        raise ValueError("pass credentials in properties, not in the JDBC URL")
    (df.coalesce(connections).write
     .option("truncate", "true")
     .option("batchsize", str(batch_size))
     .option("numPartitions", str(connections))
     .jdbc(url, table, mode="overwrite", properties=properties))
