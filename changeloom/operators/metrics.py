"""Metric samples, relabelling, instant vectors and range functions.

A sample is ``name``, ``labels`` (the label set as text: ``k="v"`` pairs
sorted by key, joined with ``,``, with ``"``, ``\\`` and newline escaped),
``ts`` and ``value``. A series is a name plus its label set. Labels are kept
as that canonical text between steps; a single label is read from the text
with a regular expression, and the set is parsed into a map only where
relabelling rewrites it.

Evaluation happens on a grid of instants ``start + k * step``. The value of
a series at instant ``t`` is its latest sample in ``(t - lookback, t]``.
Rather than a range join, each sample is expanded to the few grid instants
it can serve (``lookback / step`` of them) and the latest one per series and
instant is kept with ``max_by``, a partial aggregate: grouping keys are
(series, instant), so no single series or instant lands in one task, and
the map side collapses a partition's samples before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.scan import blocked_prefix

# A quoted label value: runs of plain characters and escape pairs, written as
# an unrolled loop (no alternation inside a star, which backtracks badly).
_VALUE = r'([^"\\]*(?:\\.[^"\\]*)*)'
LABEL_PAIR = r'([A-Za-z_][A-Za-z0-9_]*)="' + _VALUE + '"'
NAME = "__name__"


# ---------------------------------------------------------------- label text


def unescape(c: Column) -> Column:
    """Label value text to its value (``\\\\``, ``\\"`` and ``\\n`` escapes).

    Values without a backslash (nearly all) are returned as they are.
    """
    hold = "\u0000"
    u = F.replace(c, F.lit("\\\\"), F.lit(hold))
    u = F.replace(u, F.lit('\\"'), F.lit('"'))
    u = F.replace(u, F.lit("\\n"), F.lit("\n"))
    u = F.replace(u, F.lit(hold), F.lit("\\"))
    return F.when(F.contains(c, F.lit("\\")), u).otherwise(c)


def escape(c: Column) -> Column:
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit('"'), F.lit('\\"'))
    return F.replace(c, F.lit("\n"), F.lit("\\n"))


def label(name: str, labels: str = "labels") -> Column:
    """One label's value from label text; ``''`` when the label is missing."""
    pattern = r"(?:^|,)" + name + '="' + _VALUE + '"'
    return unescape(F.regexp_extract(F.col(labels), pattern, 1))


def parse_labels(labels: str = "labels") -> Column:
    """Label text as a ``map<string,string>``."""
    keys = F.regexp_extract_all(F.col(labels), F.lit(LABEL_PAIR), 1)
    values = F.transform(F.regexp_extract_all(F.col(labels), F.lit(LABEL_PAIR), 2), unescape)
    return F.map_from_arrays(keys, values)


def render_labels(m: Column) -> Column:
    """A label map as canonical text: sorted by key, ``k="v"`` joined with ``,``."""
    entries = F.array_sort(F.map_entries(m))
    pairs = F.transform(entries, lambda e: F.concat(e["key"], F.lit('="'), escape(e["value"]), F.lit('"')))
    return F.array_join(pairs, ",")


def series_text(name: str = "name", labels: str = "labels") -> Column:
    """``name{k="v",...}`` with labels sorted by key."""
    return F.concat(F.col(name), F.lit("{"), F.col(labels), F.lit("}"))


# ---------------------------------------------------------------- selection


@dataclass(frozen=True)
class Matcher:
    """A label matcher: ``=``, ``!=``, ``=~`` or ``!~``. Regexes match the whole value."""

    label: str
    op: str
    value: str

    def column(self, labels: str = "labels") -> Column:
        v = label(self.label, labels)
        if self.op == "=":
            return v == F.lit(self.value)
        if self.op == "!=":
            return v != F.lit(self.value)
        anchored = f"^(?:{self.value})$"
        if self.op == "=~":
            return v.rlike(anchored)
        if self.op == "!~":
            return ~v.rlike(anchored)
        raise ValueError(f"unknown matcher {self.op}")


def select(samples: DataFrame, name: str | None = None, matchers: tuple[Matcher, ...] | list[Matcher] = (),
           name_regex: str | None = None) -> DataFrame:
    """Samples of a metric name (pushed down to the scan) that pass every matcher."""
    out = samples
    if name is not None:
        out = out.where(F.col("name") == name)
    if name_regex is not None:
        out = out.where(F.col("name").rlike(f"^(?:{name_regex})$"))
    for m in matchers:
        out = out.where(m.column())
    return out


def threshold(df: DataFrame, op: str, bound: Column | float, value: str = "value") -> DataFrame:
    """Rows whose value passes ``op`` against ``bound``; NaN never passes."""
    return df.where(beyond(F.col(value), op, bound))


def beyond(v: Column, op: str, bound: Column | float) -> Column:
    """Whether a value passes ``op`` against ``bound``; NaN never does."""
    b = bound if isinstance(bound, Column) else F.lit(float(bound))
    return ~F.isnan(v) & {">": v > b, "<": v < b, ">=": v >= b, "<=": v <= b, "==": v == b, "!=": v != b}[op]


# ---------------------------------------------------------------- relabelling


def template(text: str, groups: list[Column]) -> Column:
    """Expand ``$1`` / ``${1}`` references in ``text`` with capture columns."""
    import re

    parts: list[Column] = []
    pos = 0
    for m in re.finditer(r"\$\{(\d+)\}|\$(\d+)", text):
        if m.start() > pos:
            parts.append(F.lit(text[pos:m.start()]))
        g = int(m.group(1) or m.group(2))
        parts.append(groups[g] if g < len(groups) else F.lit(""))
        pos = m.end()
    if pos < len(text):
        parts.append(F.lit(text[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def _label_or_empty(m: Column, key: str, name: Column) -> Column:
    if key == NAME:
        return name
    return F.coalesce(m[key], F.lit(""))


def label_replace(df: DataFrame, sources: list[str], regex: str, target: str, replacement: str,
                  separator: str = ";", labels: str = "lbl") -> DataFrame:
    """Replace rule: join source labels with ``separator``; on a full match set ``target``.

    ``__name__`` stands for the metric name. The map column ``labels`` is
    rewritten; a non-matching row is unchanged.
    """
    m = F.col(labels)
    joined = F.concat_ws(separator, *[_label_or_empty(m, s, F.col("name")) for s in sources])
    anchored = f"^(?:{regex})$"
    import re

    groups = [F.regexp_extract(joined, anchored, i) for i in range(re.compile(regex).groups + 1)]
    value = template(replacement, groups)
    new = F.map_concat(F.map_filter(m, lambda k, v: k != F.lit(target)), F.create_map(F.lit(target), value))
    return df.withColumn(labels, F.when(joined.rlike(anchored), new).otherwise(m))


def label_map(df: DataFrame, regex: str, replacement: str, labels: str = "lbl") -> DataFrame:
    """Labelmap rule: copy each label whose key fully matches to the key built from its capture."""
    anchored = f"^(?:{regex})$"
    import re

    n = re.compile(regex).groups
    m = F.col(labels)

    def new_key(k: Column) -> Column:
        return template(replacement, [F.regexp_extract(k, anchored, i) for i in range(n + 1)])

    copied = F.transform_keys(F.map_filter(m, lambda k, v: k.rlike(anchored)), lambda k, v: new_key(k))
    kept = F.map_filter(m, lambda k, v: ~F.array_contains(F.map_keys(copied), k))
    return df.withColumn(labels, F.map_concat(kept, copied))


def label_copy(df: DataFrame, source: str, target: str, labels: str = "lbl") -> DataFrame:
    """Replace rule with regex ``(.*)`` and ``$1``: set ``target`` to ``source`` ('' if missing)."""
    return label_replace(df, [source], "(.*)", target, "$1", labels=labels)


def label_drop_keys(df: DataFrame, prefix: str = "__", labels: str = "lbl") -> DataFrame:
    """Remove every label whose key starts with ``prefix``."""
    return df.withColumn(labels, F.map_filter(F.col(labels), lambda k, v: ~F.startswith(k, F.lit(prefix))))


def drop_matching(df: DataFrame, sources: list[str], regex: str, separator: str = ";") -> DataFrame:
    """Drop rule on label text: drop rows whose joined source labels fully match."""
    vals = [F.col("name") if s == NAME else label(s) for s in sources]
    joined = F.concat_ws(separator, *vals)
    return df.where(~joined.rlike(f"^(?:{regex})$"))


def once(c: Column) -> Column:
    """``c`` computed once per row, behind a barrier that later filters do not cross.

    A one-element ``explode`` is a generator: Catalyst keeps filters on its
    output above it, where a plain projection would have the whole (costly)
    expression substituted into every filter pushed below it.
    """
    return F.explode(F.array(c))


def with_label_map(df: DataFrame) -> DataFrame:
    """Add ``lbl``, the label map, parsed once per row."""
    return df.select(*[c for c in df.columns if c != "lbl"], once(parse_labels()).alias("lbl"))


def with_label_text(df: DataFrame) -> DataFrame:
    """Replace the map ``lbl`` with canonical label text ``labels``, rendered once per row."""
    keep = [c for c in df.columns if c not in ("lbl", "labels")]
    return df.select(*keep, once(render_labels(F.col("lbl"))).alias("labels"))


# ---------------------------------------------------------------- the grid


@dataclass(frozen=True)
class Grid:
    """Evaluation instants ``start + k * step`` for ``k = first_k .. last``.

    ``end`` is a timestamp column; instants after it are not evaluated. A grid
    over a stream has no end.
    """

    start: datetime
    step_s: int
    end: Column | None
    first_k: int = 0

    @property
    def start_us(self) -> int:
        return int(self.start.replace(tzinfo=self.start.tzinfo or timezone.utc).timestamp() * 1_000_000)

    @property
    def step_us(self) -> int:
        return self.step_s * 1_000_000

    def last_k(self) -> Column:
        return F.floor((F.unix_micros(self.end) - F.lit(self.start_us)) / F.lit(self.step_us)).cast("long")

    def ts(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + k.cast("long") * F.lit(self.step_us))

    def instants(self, spark) -> DataFrame:
        """All grid instants as a DataFrame (``k``, ``eval_ts``)."""
        ks = spark.range(1).select(F.explode(F.sequence(F.lit(self.first_k).cast("long"), self.last_k())).alias("k"))
        return ks.withColumn("eval_ts", self.ts(F.col("k")))

    def covered(self, ts: Column, window_us: int | Column) -> Column:
        """Array of grid indices k whose window ``(t - window, t]`` contains ``ts``."""
        rel = F.unix_micros(ts) - F.lit(self.start_us)
        first = F.greatest(F.ceil(rel / F.lit(self.step_us)).cast("long"), F.lit(self.first_k).cast("long"))
        last = F.floor((rel + window_us - F.lit(1)) / F.lit(self.step_us)).cast("long")
        if self.end is not None:
            last = F.least(last, self.last_k())
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def grid_for(samples: DataFrame, start: datetime | str, step_s: int = 30) -> Grid:
    """A grid from ``start`` up to the latest sample time of ``samples``.

    The end is one aggregate value, computed once and fixed in the plan as a
    literal; a scalar subquery would be planned again at every use of the
    grid in a large rule set.
    """
    if isinstance(start, str):
        start = datetime.fromisoformat(start).replace(tzinfo=timezone.utc)
    end_us = samples.agg(F.max(F.unix_micros("ts")).alias("end")).first()["end"]
    if end_us is None:
        end_us = int(start.timestamp() * 1_000_000) - step_s * 1_000_000
    return Grid(start, step_s, F.timestamp_micros(F.lit(end_us)))


# ---------------------------------------------------------------- instant vectors


def instant(samples: DataFrame, grid: Grid, lookback_s: int = 300, keys: tuple[str, ...] = ("name", "labels"),
            skip_nan: bool = False) -> DataFrame:
    """The latest value of every series at each instant within the lookback.

    A series whose latest sample is NaN (a staleness marker) has no value
    there; with ``skip_nan`` NaN samples are ignored instead. Columns: the
    keys, ``k``, ``eval_ts``, ``value``.
    """
    src = samples.where(~F.isnan("value")) if skip_nan else samples
    expanded = src.select(*keys, "ts", "value", F.explode(grid.covered(F.col("ts"), lookback_s * 1_000_000)).alias("k"))
    latest = expanded.groupBy(*keys, "k").agg(F.max_by("value", "ts").alias("value"))
    return latest.where(~F.isnan("value")).withColumn("eval_ts", grid.ts(F.col("k")))


def with_instants(samples: DataFrame, grid: Grid, window_s: int | Column) -> DataFrame:
    """Each sample once per instant ``t`` with the sample in ``(t - window, t]``: adds ``k`` and ``eval_ts``."""
    ks = grid.covered(F.col("ts"), window_s * 1_000_000)
    return samples.select("name", "labels", "ts", "value", F.explode(ks).alias("k")).withColumn("eval_ts", grid.ts(F.col("k")))


def summarize(expanded: DataFrame, lookback_s: int = 300) -> DataFrame:
    """All that alert conditions ask of a series at an instant, in one partial aggregate.

    ``latest`` is the latest sample within the lookback (NaN ends a series),
    ``latest_number`` the latest one that is not NaN. ``low`` and ``high`` bound
    the numbers in the whole window. Works on ``with_instants`` rows, batch or stream.
    """
    number = ~F.isnan("value")
    near = F.unix_micros("ts") > F.unix_micros("eval_ts") - F.lit(lookback_s * 1_000_000)
    return expanded.groupBy("name", "labels", "k", "eval_ts").agg(
        F.max_by("value", F.when(near, F.col("ts"))).alias("latest"),
        F.max_by("value", F.when(near & number, F.col("ts"))).alias("latest_number"),
        F.min(F.when(number, F.col("value"))).alias("low"),
        F.max(F.when(number, F.col("value"))).alias("high"),
    )


def count_over_time(samples: DataFrame, grid: Grid, range_s: int = 300, keys: tuple[str, ...] = ("name", "labels")) -> DataFrame:
    """Samples per series in ``(t - range, t]``: distinct times, NaN markers excluded."""
    distinct = samples.where(~F.isnan("value")).select(*keys, "ts").distinct()
    expanded = distinct.select(*keys, F.explode(grid.covered(F.col("ts"), range_s * 1_000_000)).alias("k"))
    counted = expanded.groupBy(*keys, "k").agg(F.count("*").alias("value"))
    return counted.withColumn("eval_ts", grid.ts(F.col("k")))


def with_previous(samples: DataFrame, keys: tuple[str, ...] = ("name", "labels"), block_s: int = 3600) -> DataFrame:
    """Each series' samples (distinct times, no NaN) with the time and value of the one before.

    The predecessor is the greatest (time, value) before a sample, a running
    maximum computed with ``blocked_prefix`` over blocks of time, so a series
    that holds a large share of all samples is never sorted by one task.
    """
    distinct = samples.where(~F.isnan("value")).groupBy(*keys, "ts").agg(F.max("value").alias("value"))
    ordered = distinct.withColumn("_t", F.unix_micros("ts") + F.lit(1)).withColumn(
        "_sv", F.struct(F.col("ts").alias("ts"), F.col("value").alias("value"))
    )
    paired = blocked_prefix(ordered, list(keys), "_t", maxes={"_prev": "_sv"}, block=block_s * 1_000_000)
    return paired.select(*keys, "ts", "value", F.col("_prev.ts").alias("prev_ts"), F.col("_prev.value").alias("prev_value"))


def counter_increase(samples: DataFrame, keys: tuple[str, ...] = ("name", "labels"), slot_s: int = 300) -> DataFrame:
    """Growth of each counter series per time slot: keys, slot_start, increase, restarts.

    A value below the previous one means that the process restarted from 0, so
    the whole value is new. An increase belongs to the slot of its later
    sample; a series' first sample adds none.
    """
    steps = with_previous(samples, keys).where(F.col("prev_ts").isNotNull())
    restarted = F.col("value") < F.col("prev_value")
    slot_us = slot_s * 1_000_000
    slot = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(slot_us)) * F.lit(slot_us))
    return steps.groupBy(*keys, slot.alias("slot_start")).agg(
        F.sum(F.when(restarted, F.col("value")).otherwise(F.col("value") - F.col("prev_value"))).alias("increase"),
        F.count_if(restarted).alias("restarts"),
    )


def fill_forecast(samples: DataFrame, window_s: int = 3600) -> DataFrame:
    """When each series of free bytes reaches zero at the rate of its last hour (``window_s``).

    The rate is the slope of the least-squares line through the samples of the
    window that ends at the series' own latest sample. Repeated samples count
    once, values that are not finite not at all; series with one sample in the
    window are left out. ``hours_left`` is null while the volume doesn't fill.
    """
    finite = samples.where(F.abs("value") < F.lit(float("inf"))).dropDuplicates(["name", "labels", "ts"])
    ends = finite.groupBy("name", "labels").agg(F.max("ts").alias("latest_ts"), F.max_by("value", "ts").alias("free_bytes"))
    behind = (F.unix_micros("latest_ts") - F.unix_micros("ts")) / F.lit(1e6)
    recent = finite.join(ends, ["name", "labels"]).where(behind < window_s)
    lines = recent.groupBy("name", "labels", "latest_ts", "free_bytes").agg(
        F.regr_slope("value", -behind / 3600).alias("bytes_per_hour"), F.count("*").alias("n"))
    left = F.when(F.col("bytes_per_hour") <= -1, F.col("free_bytes") / -F.col("bytes_per_hour"))
    return lines.where("n > 1").select(series_text().alias("series"), "latest_ts", "free_bytes", "bytes_per_hour", left.alias("hours_left"))


def value_changes(samples: DataFrame, grid: Grid, range_s: int = 600, keys: tuple[str, ...] = ("name", "labels"),
                  block_s: int = 3600) -> DataFrame:
    """Value changes per series between adjacent samples both inside ``(t - range, t]``.

    Each sample is paired with its predecessor (``with_previous``). A changed pair
    (s_i, s_j) counts at instants t with ``ts_j <= t < ts_i + range``; every
    sample marks its series present at the instants it covers. Both are
    expanded to grid indices and summed.
    """
    paired = with_previous(samples, keys, block_s)
    range_us = range_s * 1_000_000
    presence = paired.select(*keys, F.explode(grid.covered(F.col("ts"), range_us)).alias("k"), F.lit(0).alias("c"))
    changed = paired.where(F.col("prev_ts").isNotNull() & (F.col("prev_value") != F.col("value")))
    rel_j = F.unix_micros("ts") - F.lit(grid.start_us)
    rel_i = F.unix_micros("prev_ts") - F.lit(grid.start_us)
    first = F.greatest(F.ceil(rel_j / F.lit(grid.step_us)).cast("long"), F.lit(0).cast("long"))
    last = F.least(F.floor((rel_i + F.lit(range_us - 1)) / F.lit(grid.step_us)).cast("long"), grid.last_k())
    ks = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    changes = changed.select(*keys, F.explode(ks).alias("k"), F.lit(1).alias("c"))
    summed = presence.unionByName(changes).groupBy(*keys, "k").agg(F.sum("c").cast("long").alias("value"))
    return summed.withColumn("eval_ts", grid.ts(F.col("k")))


# ---------------------------------------------------------------- vector operations


def count_by_instant(vec: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Series per instant (and group); an instant without series has no row."""
    return vec.groupBy("k", "eval_ts", *by).agg(F.count("*").alias("value"))


def sum_by_instant(vec: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return vec.groupBy("k", "eval_ts", *by).agg(F.sum("value").alias("value"))


def absent(present: DataFrame, grid: Grid, spark) -> DataFrame:
    """Grid instants where nothing is present (value 1). The grid is one row per instant."""
    instants = grid.instants(spark)
    return instants.join(present.select("k").distinct(), "k", "left_anti").withColumn("value", F.lit(1.0))


def ratio(a: DataFrame, b: DataFrame, on: tuple[str, ...], scale: float = 100.0) -> DataFrame:
    """``a * scale / b`` for series pairs equal on ``on`` at the same instant; b = 0 gives no row."""
    left = a.select(*on, "k", "eval_ts", F.col("value").alias("_a"))
    right = b.select(*on, "k", F.col("value").alias("_b"))
    joined = left.join(right, [*on, "k"])
    return joined.where(F.col("_b") != 0).select(*on, "k", "eval_ts", (F.col("_a") * F.lit(scale) / F.col("_b")).alias("value"))


def series_or(left: DataFrame, right: DataFrame, on: tuple[str, ...] = ()) -> DataFrame:
    """All of ``left``, plus rows of ``right`` whose (labels, instant) has no match in ``left``."""
    only_right = right.join(left.select(*on, "k"), [*on, "k"], "left_anti")
    return left.withColumn("side", F.lit("left")).unionByName(only_right.withColumn("side", F.lit("right")))


def unix_seconds_of(eval_ts: str = "eval_ts") -> Column:
    return F.unix_micros(F.col(eval_ts)) / F.lit(1_000_000.0)
