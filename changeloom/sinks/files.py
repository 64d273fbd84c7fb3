"""File sinks: CSV reports, Parquet tables and bulk-format search documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def csv_sink(df: DataFrame, path: str, single_file: bool = False, overwrite: bool = False) -> None:
    """Write CSV with a header line to ``path``, without a success marker.

    ``path`` must not exist unless ``overwrite`` is set; callers set it only
    for a folder they created themselves in the same run.

    Values keep their leading and trailing spaces (the CSV writer trims them
    unless told not to); an empty string is written quoted so that it reads
    back as an empty string, not as null.

    ``single_file`` writes exactly one data file (one writer task, while the
    rows are still computed in parallel); use it only for reports that are
    small by construction. Otherwise each task
    writes its own file.
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("overwrite" if overwrite else "errorifexists")
        .options(**NO_SUCCESS_MARKER)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table; nothing already there is changed."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def bulk_lines(docs: DataFrame) -> DataFrame:
    """Search documents as bulk-format text: an action line, then the source line."""
    action = F.to_json(F.struct(F.struct(F.col("_index"), F.col("_id")).alias("index")))
    return docs.select("_index", F.concat(action, F.lit("\n"), F.col("_source")).alias("value"))


def write_bulk(docs: DataFrame, path: str) -> None:
    """Write documents as bulk-format text files to a new folder, one sub-folder per index."""
    bulk_lines(docs).write.mode("errorifexists").partitionBy("_index").text(path)
