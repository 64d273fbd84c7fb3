"""Container log files to log events, search documents and broker messages.

Input rows are the lines of container log files: ``host``, ``path``,
``line_no`` (1-based) and ``line`` (without its newline). Two line forms
exist: the JSON form ``{"log": "...\\n", "stream": ..., "time": ...}`` and the
plain form ``<time> <stream> <F|P> <message>``. A line longer than the
runtime's limit is split into several entries: a JSON entry whose ``log``
lacks the trailing newline, or a plain entry tagged ``P``, continues in the
file's next entry of the same stream. One event is one logical line: its pieces
joined, its time and stream those of its first entry, its offset the byte position
of its first entry in the file. Lines of neither form take up bytes and nothing else.

Offsets are running totals per file and event boundaries per file and stream, computed
with ``blocked_prefix`` so that a very long file is not sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions.scan import blocked_prefix
from changeloom.functions.times import rfc3339, utc_day
from changeloom.operators.metrics import label

_JSON_LINE = T.StructType(
    [T.StructField("log", T.StringType()), T.StructField("stream", T.StringType()), T.StructField("time", T.StringType())]
)
_PLAIN = r"^(\S+) (stdout|stderr) ([FP]) (.*)$"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Per entry: time, stream, message piece, whether it continues, and its byte size.

    ``ok`` is false for entries that are neither form (a line cut off
    mid-write, an empty last line); they take up bytes but give no event.
    """
    is_json = F.startswith(F.col("line"), F.lit("{"))
    parsed = lines.select("host", "path", "line_no", "line", F.from_json(F.when(is_json, F.col("line")), _JSON_LINE).alias("_j"))
    plain_ok = (~is_json) & F.col("line").rlike(_PLAIN)
    log = F.col("_j.log")
    json_partial = ~F.endswith(log, F.lit("\n"))
    piece = F.when(
        is_json, F.when(json_partial, log).otherwise(F.expr("substring(_j.log, 1, char_length(_j.log) - 1)"))
    ).when(plain_ok, F.regexp_extract("line", _PLAIN, 4))
    partial = F.when(is_json, json_partial).when(plain_ok, F.regexp_extract("line", _PLAIN, 3) == "P")
    time_text = F.when(is_json, F.col("_j.time")).when(plain_ok, F.regexp_extract("line", _PLAIN, 1))
    stream = F.when(is_json, F.col("_j.stream")).when(plain_ok, F.regexp_extract("line", _PLAIN, 2))
    ts = F.try_to_timestamp(time_text)
    ok = F.coalesce(F.when(is_json, log.isNotNull() & stream.isNotNull()).otherwise(plain_ok) & ts.isNotNull(), F.lit(False))
    return parsed.select(
        "host",
        "path",
        "line_no",
        ts.alias("ts"),
        stream.alias("stream"),
        piece.alias("piece"),
        F.coalesce(partial, F.lit(False)).alias("partial"),
        ok.alias("ok"),
        (F.octet_length("line") + F.lit(1)).cast("long").alias("nbytes"),
    )


def log_events(lines: DataFrame, block: int = 65536) -> DataFrame:
    """Container log events, one per logical line.

    Columns: ``ts``, ``message``, ``stream``, ``log_offset``, ``log_file_path``,
    ``host``, ``line_no`` (of the event's first entry). An event whose last
    entry still continues (the file ends mid-line) is left out.
    """
    placed = blocked_prefix(parse_lines(lines), ["path"], "line_no", sums={"log_offset": "nbytes"}, block=block)
    entries = placed.where("ok").withColumn("_end", F.when(~F.col("partial"), F.col("line_no")))
    scanned = blocked_prefix(entries, ["path", "stream"], "line_no", maxes={"prev_end": "_end", "prev": "line_no"}, block=block)
    alone = ~F.col("partial") & F.col("prev").eqNullSafe(F.col("prev_end"))
    single = scanned.where(alone)
    multi = scanned.where(~alone)
    grouped = multi.groupBy("path", "stream", F.coalesce("prev_end", F.lit(0)).alias("after")).agg(
        F.min_by(F.struct("ts", "log_offset", "host", "line_no"), F.col("line_no")).alias("first"),
        F.array_sort(F.collect_list(F.struct("line_no", "piece"))).alias("pieces"),
        F.max_by(F.col("partial"), F.col("line_no")).alias("open"),
    )
    joined = grouped.where(~F.col("open")).select(
        F.col("first.ts").alias("ts"),
        F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("message"),
        "stream",
        F.col("first.log_offset").alias("log_offset"),
        F.col("path").alias("log_file_path"),
        F.col("first.host").alias("host"),
        F.col("first.line_no").alias("line_no"),
    )
    singles = single.select(
        "ts",
        F.col("piece").alias("message"),
        "stream",
        "log_offset",
        F.col("path").alias("log_file_path"),
        "host",
        "line_no",
    )
    return singles.unionByName(joined)


def event_json(include_input: bool) -> F.Column:
    fields = [
        rfc3339(F.col("ts")).alias("@timestamp"),
        F.col("message"),
        F.col("stream"),
        F.struct(F.col("log_offset").alias("offset"), F.struct(F.col("log_file_path").alias("path")).alias("file")).alias("log"),
    ]
    if include_input:
        fields.append(F.struct(F.lit("container").alias("type")).alias("input"))
    fields.append(F.struct(F.col("host").alias("name")).alias("host"))
    return F.to_json(F.struct(*fields))


def daily_index(ts: F.Column, prefix: str = "container-logs-") -> F.Column:
    """The index of an event's UTC day."""
    return F.concat(F.lit(prefix), utc_day(ts))


def log_documents(events: DataFrame, prefix: str = "container-logs-") -> DataFrame:
    """One search document per event in a daily index; the id is file path + offset."""
    return events.select(
        daily_index(F.col("ts"), prefix).alias("_index"),
        F.concat_ws("+", F.col("log_file_path"), F.col("log_offset").cast("string")).alias("_id"),
        event_json(include_input=True).alias("_source"),
    )


def forward_events(events: DataFrame, topic: str, partitions: int) -> DataFrame:
    """One unkeyed message per event, spread round robin over ``partitions``.

    The round robin is exact over all events: each Spark partition's row
    count is aggregated (one row per partition), an exclusive running total
    over those counts gives each partition its starting position, and a row's
    topic partition is its global position modulo ``partitions``. The input
    is checkpointed first so that positions are stable across recomputation.
    """
    stable = events.checkpoint(eager=True)
    pos = stable.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias("_pos"),
    )
    counts = pos.groupBy("_pid").agg(F.count("*").alias("_n"))
    from pyspark.sql import Window

    starts = counts.select("_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    placed = pos.join(F.broadcast(starts), "_pid")
    part = F.pmod(F.col("_start") + F.col("_pos"), F.lit(partitions)).cast("int")
    return placed.select(
        "log_file_path",
        "log_offset",
        F.lit(topic).alias("topic"),
        part.alias("partition"),
        event_json(include_input=False).alias("value"),
    )


#: Pod and namespace in a log file's name, <pod>_<namespace>_<container>-<id>.log.
_FILE_NAME = r"([^/_]+)_([^/_]+)_[^/]*\.log$"


def before_alerts(fired: DataFrame, events: DataFrame, minutes: int = 15) -> DataFrame:
    """The log events of an alert's pod in the ``minutes`` up to the alert.

    ``fired`` has rule, series, labels and fired_at; alerts without a pod give
    nothing. Events and alerts meet by pod and time slot, so a pod with a
    long log is spread over many tasks.
    """
    slot_s = minutes * 60
    either = lambda a, b: F.when(label(a) != "", label(a)).otherwise(label(b))
    slot = F.floor(F.unix_seconds("fired_at") / slot_s)
    alerts = fired.select("rule", "series", "fired_at", either("__meta_kubernetes_pod_name", "kubernetes_pod_name").alias("pod"),
                          either("__meta_kubernetes_namespace", "namespace").alias("namespace"),
                          F.explode(F.array(slot - 1, slot)).alias("slot")).where("pod != ''")
    logged = events.select("log_file_path", "log_offset", F.col("ts").alias("event_ts"), "stream", "message",
                           F.regexp_extract("log_file_path", _FILE_NAME, 1).alias("pod"),
                           F.regexp_extract("log_file_path", _FILE_NAME, 2).alias("namespace"),
                           F.floor(F.unix_seconds("ts") / slot_s).alias("slot"))
    age = F.unix_micros("fired_at") - F.unix_micros("event_ts")
    near = logged.join(alerts, ["pod", "namespace", "slot"]).where((age >= 0) & (age < slot_s * 1_000_000))
    return near.select("rule", "series", "fired_at", "log_file_path", "log_offset", "event_ts", "stream", "message")
