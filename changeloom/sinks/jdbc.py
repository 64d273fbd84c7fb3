"""Relational database sink for captured-history tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JdbcTarget:
    """Where a history table lives; credentials come from settings, never code."""

    url: str
    table: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    batch_size: int = 10000

    def properties(self) -> dict[str, str]:
        props = {"batchsize": str(self.batch_size)}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        return props


def jdbc_append(df: DataFrame, target: JdbcTarget) -> None:
    """Append rows to the table through a database connection per task.

    Each task inserts its partition in batches; nothing is updated or
    removed, so running a job twice holds each row twice.
    """
    df.write.mode("append").jdbc(target.url, target.table, properties=target.properties())


def jdbc_read(spark, target: JdbcTarget):
    return spark.read.jdbc(target.url, target.table, properties=target.properties())
