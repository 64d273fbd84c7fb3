"""Raw broker and coordination-service attributes to metric names and labels.

An attribute path reads ``domain<k1=v1, k2=v2, ...><>Attribute``. Naming
rules are tried in order; the first whose pattern matches the whole path
gives the metric name (lower-cased, with characters outside
``[a-zA-Z0-9:_]`` replaced by ``_`` and runs of ``_`` collapsed), its type
and its labels, any of which may use the pattern's captures. Paths that no rule matches, and text attributes (NaN values),
are not exported.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.operators.metrics import once, render_labels, template


@dataclass(frozen=True)
class NamingRule:
    pattern: str
    name: str
    type: str
    labels: tuple[tuple[str, str], ...] = field(default=())


# The broker and coordination-service naming rules, in the order they are
# tried: pattern, name template, type and label templates.
NAMING_RULES: tuple[NamingRule, ...] = (
    NamingRule(r"kafka.server<type=(.+), name=(.+), clientId=(.+), topic=(.+), partition=(.*)><>Value",
               "kafka_server_$1_$2", "GAUGE", (("clientId", "$3"), ("topic", "$4"), ("partition", "$5"))),
    NamingRule(r"kafka.server<type=(.+), name=(.+), clientId=(.+), brokerHost=(.+), brokerPort=(.+)><>Value",
               "kafka_server_$1_$2", "GAUGE", (("clientId", "$3"), ("broker", "$4:$5"))),
    NamingRule(r"kafka.server<type=(.+), cipher=(.+), protocol=(.+), listener=(.+), networkProcessor=(.+)><>connections",
               "kafka_server_$1_connections_tls_info", "GAUGE",
               (("cipher", "$2"), ("protocol", "$3"), ("listener", "$4"), ("networkProcessor", "$5"))),
    NamingRule(r"kafka.server<type=(.+), clientSoftwareName=(.+), clientSoftwareVersion=(.+), listener=(.+), networkProcessor=(.+)><>connections",
               "kafka_server_$1_connections_software", "GAUGE",
               (("clientSoftwareName", "$2"), ("clientSoftwareVersion", "$3"), ("listener", "$4"), ("networkProcessor", "$5"))),
    NamingRule(r"kafka.server<type=(.+), listener=(.+), networkProcessor=(.+)><>(.+):",
               "kafka_server_$1_$4", "GAUGE", (("listener", "$2"), ("networkProcessor", "$3"))),
    NamingRule(r"kafka.server<type=(.+), listener=(.+), networkProcessor=(.+)><>(.+)",
               "kafka_server_$1_$4", "GAUGE", (("listener", "$2"), ("networkProcessor", "$3"))),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+)Percent\w*><>MeanRate", "kafka_$1_$2_$3_percent", "GAUGE"),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+)Percent\w*><>Value", "kafka_$1_$2_$3_percent", "GAUGE"),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+)Percent\w*, (.+)=(.+)><>Value", "kafka_$1_$2_$3_percent", "GAUGE",
               (("$4", "$5"),)),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, (.+)=(.+), (.+)=(.+)><>Count", "kafka_$1_$2_$3_total",
               "COUNTER", (("$4", "$5"), ("$6", "$7"))),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, (.+)=(.+)><>Count", "kafka_$1_$2_$3_total", "COUNTER",
               (("$4", "$5"),)),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*><>Count", "kafka_$1_$2_$3_total", "COUNTER"),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+), (.+)=(.+)><>Value", "kafka_$1_$2_$3", "GAUGE",
               (("$4", "$5"), ("$6", "$7"))),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+)><>Value", "kafka_$1_$2_$3", "GAUGE", (("$4", "$5"),)),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+)><>Value", "kafka_$1_$2_$3", "GAUGE"),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+), (.+)=(.+)><>Count", "kafka_$1_$2_$3_count", "COUNTER",
               (("$4", "$5"), ("$6", "$7"))),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.*), (.+)=(.+)><>(\d+)thPercentile", "kafka_$1_$2_$3",
               "GAUGE", (("$4", "$5"), ("$6", "$7"), ("quantile", "0.$8"))),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+)><>Count", "kafka_$1_$2_$3_count", "COUNTER",
               (("$4", "$5"),)),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.*)><>(\d+)thPercentile", "kafka_$1_$2_$3", "GAUGE",
               (("$4", "$5"), ("quantile", "0.$6"))),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+)><>Count", "kafka_$1_$2_$3_count", "COUNTER"),
    NamingRule(r"kafka.(\w+)<type=(.+), name=(.+)><>(\d+)thPercentile", "kafka_$1_$2_$3", "GAUGE",
               (("quantile", "0.$4"),)),
    NamingRule(r"org.apache.ZooKeeperService<name0=ReplicatedServer_id(\d+)><>(\w+)", "zookeeper_$2", "GAUGE"),
    NamingRule(r"org.apache.ZooKeeperService<name0=ReplicatedServer_id(\d+), name1=replica.(\d+)><>(\w+)",
               "zookeeper_$3", "GAUGE", (("replicaId", "$2"),)),
    NamingRule(r"org.apache.ZooKeeperService<name0=ReplicatedServer_id(\d+), name1=replica.(\d+), name2=(\w+)><>(Packets\w+)",
               "zookeeper_$4", "COUNTER", (("replicaId", "$2"), ("memberType", "$3"))),
    NamingRule(r"org.apache.ZooKeeperService<name0=ReplicatedServer_id(\d+), name1=replica.(\d+), name2=(\w+)><>(\w+)",
               "zookeeper_$4", "GAUGE", (("replicaId", "$2"), ("memberType", "$3"))),
    NamingRule(r"org.apache.ZooKeeperService<name0=ReplicatedServer_id(\d+), name1=replica.(\d+), name2=(\w+), name3=(\w+)><>(\w+)",
               "zookeeper_$4_$5", "GAUGE", (("replicaId", "$2"), ("memberType", "$3"))),
)

_PATH = r"^([^<]*)<(.*?)><>(.*)$"


def parse_paths(raw: DataFrame) -> DataFrame:
    """Split paths into domain, ordered ``k=v`` properties and attribute.

    A path that is not ``domain<k=v, ...><>Attribute`` gives nulls.
    """
    props = F.split(F.regexp_extract("path", _PATH, 2), ", ")
    shaped = F.col("path").rlike(_PATH) & F.forall(props, lambda p: F.contains(p, F.lit("=")))
    return raw.select(
        "pod",
        "ts",
        F.when(shaped, F.regexp_extract("path", _PATH, 1)).alias("domain"),
        F.when(shaped, props).alias("properties"),
        F.when(shaped, F.regexp_extract("path", _PATH, 3)).alias("attribute"),
        "value",
    )


def safe_name(c: Column) -> Column:
    """Characters outside ``[a-zA-Z0-9:_]`` become ``_``; runs of ``_`` collapse."""
    return F.regexp_replace(F.regexp_replace(c, r"[^a-zA-Z0-9:_]", "_"), r"_+", "_")


def _by_rule(rules: tuple[NamingRule, ...], column: Callable[[NamingRule], Column]) -> Column:
    """For each row, ``column`` of the rule whose position is in ``rule``."""
    return reduce(lambda c, at: c.when(F.col("rule") == at[0], column(at[1])), enumerate(rules), F.when(F.lit(False), None))


def _labels(rule: NamingRule, groups: list[Column]) -> Column:
    keys = [safe_name(template(k, groups)) for k, _ in rule.labels]
    values = [template(v, groups) for _, v in rule.labels]
    return F.map_from_arrays(F.array(*keys).cast("array<string>"), F.array(*values).cast("array<string>"))


def normalize(raw: DataFrame, rules: tuple[NamingRule, ...] = NAMING_RULES) -> DataFrame:
    """Name, type and labels of each raw attribute sample by the first matching rule.

    Columns: pod, ts, name, type, labels (canonical text, plus ``pod``), value,
    rule (its position). Unmatched paths and NaN values are dropped. A series is
    named once, however many samples it has: its path is tested once per rule at most,
    then only its own rule's captures are read.
    """
    samples = raw.where(~F.isnan("value"))
    named = _named_series(samples.select("pod", "path").distinct(), rules).withColumnRenamed("pod", "of_pod")
    found = samples.join(named, F.col("pod").eqNullSafe(F.col("of_pod")) & (samples["path"] == named["path"]))
    return found.select("pod", "ts", "name", "type", "labels", "value", "rule")


def _named_series(series: DataFrame, rules: tuple[NamingRule, ...]) -> DataFrame:
    """Name, type, labels and rule of each series (pod, path) that a rule matches."""
    path = F.col("path")
    whole = {r: f"^(?:{r.pattern})$" for r in rules}
    first = reduce(lambda c, at: c.when(path.rlike(whole[at[1]]), F.lit(at[0])), enumerate(rules), F.when(F.lit(False), None))
    matched = series.select("pod", "path", once(first).alias("rule"))
    sizes = {r: re.compile(r.pattern).groups + 1 for r in rules}
    captures = _by_rule(rules, lambda r: F.array(*[F.regexp_extract(path, whole[r], i) for i in range(sizes[r])]))
    read = matched.where(F.col("rule").isNotNull()).select("pod", "path", "rule", once(captures).alias("g"))
    groups = [F.get("g", F.lit(i)) for i in range(max(sizes.values()))]
    named = read.select(
        "pod", "path", "rule",
        F.lower(safe_name(_by_rule(rules, lambda r: template(r.name, groups)))).alias("name"),
        _by_rule(rules, lambda r: F.lit(r.type.lower())).alias("type"),
        once(_by_rule(rules, lambda r: _labels(r, groups))).alias("lbl"),
    )
    with_pod = F.map_concat(F.map_filter("lbl", lambda k, v: k != F.lit("pod")), F.create_map(F.lit("pod"), F.col("pod")))
    return named.select("pod", "path", "name", "type", render_labels(with_pod).alias("labels"), "rule")
