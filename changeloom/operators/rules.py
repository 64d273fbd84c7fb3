"""The cluster alert rule set, as conditions over instant vectors.

Each rule is a condition (a function from an evaluation context to hit rows:
``series``, ``labels``, ``k``, ``value``), a hold time, a severity and two
text templates. ``evaluate`` gathers the hits of any number of rules, runs
them through one ``hold`` and renders their texts. Conditions only read what
``metrics.summarize`` says of each series at each instant, so a rule set can
share one table of summaries, made in batch or by a stream.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators import alerts, metrics
from changeloom.operators.metrics import Grid, Matcher, label

LOOKBACK_S = 300
SILENCE_S = 600
OFFSETS = "kafka_topic_partition_current_offset"


def summaries(samples: DataFrame, grid: Grid, lateness_s: int | None = None) -> DataFrame:
    """Summaries of all series at all instants, for a whole rule set.

    End offsets are summarized over ten minutes, other metrics over the lookback.
    A stream needs ``lateness_s``: how long samples may arrive late.
    """
    window = F.when(F.col("name") == OFFSETS, F.lit(SILENCE_S)).otherwise(F.lit(LOOKBACK_S))
    expanded = metrics.with_instants(samples, grid, window)
    if lateness_s is not None:
        expanded = expanded.withWatermark("eval_ts", f"{SILENCE_S + lateness_s} seconds")
    return metrics.summarize(expanded, LOOKBACK_S)


@dataclass
class Context:
    """What conditions evaluate over: the session, the grid, and samples or their ``summaries``.

    A context of samples summarizes only the metrics that its conditions
    read. ``relabel``, when given, is applied to the samples of one metric name
    after the name filter and before label matchers.
    """

    spark: SparkSession
    samples: DataFrame | None
    grid: Grid
    relabel: Callable[[DataFrame], DataFrame] | None = None
    instants: DataFrame | None = None

    def summary(self, name: str, matchers=(), window_s: int = LOOKBACK_S) -> DataFrame:
        if self.instants is not None:
            return metrics.select(self.instants, name, matchers)
        rows = metrics.select(self.samples, name)
        if self.relabel is not None:
            rows = self.relabel(rows)
        rows = metrics.select(rows, None, matchers)
        return metrics.summarize(metrics.with_instants(rows, self.grid, window_s), LOOKBACK_S)

    def vector(self, name: str, matchers=(), skip_nan: bool = True) -> DataFrame:
        """The value of each series at each instant; NaN ends a series unless it is skipped."""
        value = F.col("latest_number" if skip_nan else "latest")
        rows = self.summary(name, matchers).where(value.isNotNull() & ~F.isnan(value))
        return rows.select("name", "labels", "k", "eval_ts", value.alias("value"))


def as_hits(vec: DataFrame, series: F.Column | None = None, labels: F.Column | None = None) -> DataFrame:
    s = series if series is not None else metrics.series_text()
    lab = labels if labels is not None else F.col("labels")
    return vec.select(s.alias("series"), lab.alias("labels"), "k", F.col("value").cast("double").alias("value"))


@dataclass(frozen=True)
class Threshold:
    """Condition: one metric's instant value compared with a fixed bound.

    A NaN sample marks the end of a series: from then on it has no value.
    With ``skip_nan`` such samples are ignored instead.
    """

    metric: str
    op: str
    bound: float
    matchers: tuple = ()
    skip_nan: bool = False

    def __call__(self, ctx: Context) -> DataFrame:
        vec = ctx.vector(self.metric, self.matchers, skip_nan=self.skip_nan)
        return as_hits(metrics.threshold(vec, self.op, self.bound))


def beyond_bounds(rules: list[AlertRule], instants: DataFrame) -> DataFrame:
    """Hits of all rules with a ``Threshold`` condition, in one pass over the summaries of all series."""
    found = []
    for rule in rules:
        c = rule.condition
        value = F.col("latest_number" if c.skip_nan else "latest")
        fits = reduce(Column.__and__, [m.column() for m in c.matchers], F.col("name") == c.metric)
        found.append(F.when(fits & metrics.beyond(value, c.op, c.bound), F.struct(F.lit(rule.name).alias("rule"), value.alias("value"))))
    read = instants.where(F.col("name").isin(sorted({rule.condition.metric for rule in rules})))
    hits = read.select("name", "labels", "k", F.explode(F.array_compact(F.array(*found))).alias("hit"))
    return hits.select("hit.rule", metrics.series_text().alias("series"), "labels", "k", F.col("hit.value").cast("double").alias("value"))


def gauge_above(name: str, bound: float, matchers=()) -> Threshold:
    return Threshold(name, ">", float(bound), tuple(matchers))


def equals(name: str, bound: float, matchers=()) -> Threshold:
    return Threshold(name, "==", float(bound), tuple(matchers), skip_nan=True)


KAFKA_PVC = "data(-[0-9]+)?-(.+)-kafka-[0-9]+"
ZOOKEEPER_PVC = "data-(.+)-zookeeper-[0-9]+"


def kafka_free_space(ctx: Context) -> DataFrame:
    pvc = (Matcher("persistentvolumeclaim", "=~", KAFKA_PVC),)
    avail = ctx.vector("kubelet_volume_stats_available_bytes", pvc)
    cap = ctx.vector("kubelet_volume_stats_capacity_bytes", pvc)
    pct = metrics.ratio(avail, cap, ("labels",), 100.0)
    return as_hits(metrics.threshold(pct, "<", 15.0), F.concat(F.lit("{"), F.col("labels"), F.lit("}")))


def zookeeper_free_space(ctx: Context) -> DataFrame:
    vec = ctx.vector("kubelet_volume_stats_available_bytes", (Matcher("persistentvolumeclaim", "=~", ZOOKEEPER_PVC),))
    return as_hits(metrics.threshold(vec, "<", 5368709120.0))


def controller_sum(ctx: Context) -> DataFrame:
    vec = ctx.vector("kafka_controller_kafkacontroller_activecontrollercount").withColumn(
        "strimzi_io_name", label("strimzi_io_name")
    )
    summed = metrics.sum_by_instant(vec, ("strimzi_io_name",))
    hit = summed.where(F.col("value") != 1)
    lab = F.concat(F.lit('strimzi_io_name="'), metrics.escape(F.col("strimzi_io_name")), F.lit('"'))
    return hit.select(F.concat(F.lit("{"), lab, F.lit("}")).alias("series"), lab.alias("labels"), "k", "value")


def offline_partitions(ctx: Context) -> DataFrame:
    summed = metrics.sum_by_instant(ctx.vector("kafka_controller_kafkacontroller_offlinepartitionscount"))
    return summed.where(F.col("value") > 0).select(F.lit("{}").alias("series"), F.lit("").alias("labels"), "k", "value")


def _container_matchers(container: str, pod: str | None) -> tuple[Matcher, ...]:
    op = "=~" if any(ch in container for ch in ".+*") else "="
    ms = [Matcher("container", op, container)]
    if pod is not None:
        ms.append(Matcher("pod", "=~", pod))
    return tuple(ms)


def container_absent(container: str, pod: str | None) -> Callable[[Context], DataFrame]:
    def cond(ctx: Context) -> DataFrame:
        present = ctx.vector("container_last_seen", _container_matchers(container, pod), skip_nan=False)
        gone = metrics.absent(present, ctx.grid, ctx.spark)
        lab = "" if "+" in container else f'container="{container}"'
        return gone.select(F.lit("{" + lab + "}").alias("series"), F.lit(lab).alias("labels"), "k", "value")

    return cond


def cluster_operator_down(ctx: Context) -> DataFrame:
    ms = (Matcher("container", "=", "strimzi-cluster-operator"),)
    vec = ctx.vector("container_last_seen", ms, skip_nan=False)
    recent = vec.where(F.col("value") > metrics.unix_seconds_of() - F.lit(90.0))
    left = metrics.count_by_instant(recent).where(F.col("value") < 1).select("k", F.col("value").cast("double"))
    right = metrics.absent(vec, ctx.grid, ctx.spark).select("k", "value")
    both = metrics.series_or(left, right)
    return both.select(F.lit("{}").alias("series"), F.lit("").alias("labels"), "k", "value")


def restarted(container: str, pod: str) -> Callable[[Context], DataFrame]:
    def cond(ctx: Context) -> DataFrame:
        return restart_counts(ctx, container, pod).where(F.col("seen") > 2 * F.col("now")).select(
            F.lit("{}").alias("series"), F.lit("").alias("labels"), "k", F.col("seen").cast("double").alias("value")
        )

    return cond


def restart_counts(ctx: Context, container: str, pod: str) -> DataFrame:
    """Per instant: series seen in the last 5 minutes and series present now."""
    named = (Matcher("container", "=", container),)
    seen = ctx.vector("container_last_seen", named).groupBy("k").agg(F.count("*").alias("seen"))
    present = ctx.vector("container_last_seen", (*named, Matcher("pod", "=~", pod)), skip_nan=False)
    now = present.groupBy("k").agg(F.count("*").alias("now"))
    return seen.join(now, "k").where((F.col("seen") >= 1) & (F.col("now") >= 1))


def consumer_lag(ctx: Context, namespace_label: str = "namespace", skip_nan: bool = True) -> DataFrame:
    """Lag per namespace, group, topic and partition: end offset minus committed offset."""
    def keyed(vec: DataFrame, extra: tuple[str, ...]) -> DataFrame:
        cols = {"namespace": label(namespace_label), "topic": label("topic"), "partition": label("partition")}
        for e in extra:
            cols[e] = label(e)
        return vec.select(*[c.alias(n) for n, c in cols.items()], "k", "eval_ts", "value")

    end = keyed(ctx.vector(OFFSETS, skip_nan=skip_nan), ())
    end = end.groupBy("namespace", "topic", "partition", "k").agg(F.max("value").alias("end"))
    committed = keyed(ctx.vector("kafka_consumergroup_current_offset", skip_nan=skip_nan), ("consumergroup",))
    committed = committed.groupBy("namespace", "consumergroup", "topic", "partition", "k", "eval_ts").agg(
        F.max("value").alias("committed")
    )
    joined = committed.join(end, ["namespace", "topic", "partition", "k"])
    return joined.select(
        "namespace", "consumergroup", "topic", "partition", "k", "eval_ts", (F.col("end") - F.col("committed")).alias("lag")
    )


def lag_too_large(ctx: Context) -> DataFrame:
    lag = consumer_lag(ctx).where(F.col("lag") > 1000)
    lab = F.concat_ws(
        ",",
        *[F.concat(F.lit(f'{n}="'), metrics.escape(F.col(n)), F.lit('"')) for n in ("consumergroup", "namespace", "partition", "topic")],
    )
    return lag.select(F.concat(F.lit("kafka_consumergroup_lag{"), lab, F.lit("}")).alias("series"), lab.alias("labels"),
                      "k", F.col("lag").alias("value"))


def no_messages(ctx: Context) -> DataFrame:
    """Topic partitions whose end offset stayed the same for ten minutes."""
    offsets = ctx.summary(OFFSETS, (Matcher("topic", "!=", "__consumer_offsets"),), SILENCE_S)
    return as_hits(offsets.where(F.col("low") == F.col("high")).withColumn("value", F.lit(0.0)))


@dataclass(frozen=True)
class AlertRule:
    name: str
    condition: Callable[[Context], DataFrame]
    hold_s: int
    severity: str
    summary: str
    description: str
    group: str = field(default="kafka")


_BRIDGE = (Matcher("container", "=~", "^.+-bridge"),)

# The rule set: name, condition, hold in seconds, severity, summary and description templates, group.
RULES: tuple[AlertRule, ...] = (
    AlertRule("KafkaRunningOutOfSpace", kafka_free_space, 10, "warning",
              "Broker volume nearly full",
              "Volume {{ $labels.persistentvolumeclaim }} has {{ $value }}% of its space left"),
    AlertRule("UnderReplicatedPartitions", gauge_above("kafka_server_replicamanager_underreplicatedpartitions", 0), 10,
              "warning", "Kafka under replicated partitions",
              "There are {{ $value }} under replicated partitions on {{ $labels.kubernetes_pod_name }}"),
    AlertRule("AbnormalControllerState", controller_sum, 10, "warning", "Cluster without a single controller",
              "{{ $value }} brokers act as controller; it should be one"),
    AlertRule("OfflinePartitions", offline_partitions, 10, "warning", "Partitions without a leader",
              "{{ $value }} partitions can be neither read nor written"),
    AlertRule("UnderMinIsrPartitionCount", gauge_above("kafka_server_replicamanager_underminisrpartitioncount", 0), 10,
              "warning", "Partitions short of in-sync replicas",
              "Broker {{ $labels.kubernetes_pod_name }} leads {{ $value }} partitions that refuse safe writes"),
    AlertRule("OfflineLogDirectoryCount", gauge_above("kafka_log_logmanager_offlinelogdirectorycount", 0), 10, "warning",
              "Broker lost a log directory",
              "{{ $value }} log directories of {{ $labels.kubernetes_pod_name }} cannot be used"),
    AlertRule("ScrapeProblem",
              equals("up", 0, (Matcher("kubernetes_namespace", "!~", "openshift-.+"),
                               Matcher("kubernetes_pod_name", "=~", ".+-kafka-[0-9]+"))), 180, "major",
              "Prometheus unable to scrape metrics from {{ $labels.kubernetes_pod_name }}/{{ $labels.instance }}",
              "No metrics have come from {{ $labels.kubernetes_pod_name }} at {{ $labels.instance }} for three minutes"),
    AlertRule("ClusterOperatorContainerDown", cluster_operator_down, 60, "major", "Cluster operator not running",
              "The cluster operator's container has not been seen for 90 seconds"),
    AlertRule("KafkaBrokerContainersDown", container_absent("kafka", ".+-kafka-[0-9]+"), 180, "major",
              "No broker is running", "Not one broker container has been seen for three minutes"),
    AlertRule("KafkaContainerRestartedInTheLast5Minutes", restarted("kafka", ".+-kafka-[0-9]+"), 300, "warning",
              "Brokers keep restarting", "{{ $value }} broker containers came and went within five minutes"),
    AlertRule("AvgRequestLatency", gauge_above("zookeeper_avgrequestlatency", 10), 10, "warning",
              "Slow coordination service",
              "Requests to {{ $labels.kubernetes_pod_name }} take {{ $value }} ms on average", "zookeeper"),
    AlertRule("OutstandingRequests", gauge_above("zookeeper_outstandingrequests", 10), 10, "warning",
              "Coordination service falls behind",
              "{{ $value }} requests wait at {{ $labels.kubernetes_pod_name }}", "zookeeper"),
    AlertRule("ZookeeperRunningOutOfSpace", zookeeper_free_space, 10, "warning",
              "Coordination volume nearly full",
              "Volume {{ $labels.persistentvolumeclaim }} has {{ $value }} bytes left", "zookeeper"),
    AlertRule("ZookeeperContainerRestartedInTheLast5Minutes", restarted("zookeeper", ".+-zookeeper-[0-9]+"), 300,
              "warning", "Coordination service keeps restarting",
              "{{ $value }} containers came and went within five minutes, as they also do while the service is resized",
              "zookeeper"),
    AlertRule("ZookeeperContainersDown", container_absent("zookeeper", ".+-zookeeper-[0-9]+"), 180, "major",
              "Coordination service not running", "None of its containers has been seen for three minutes", "zookeeper"),
    AlertRule("TopicOperatorContainerDown", container_absent("topic-operator", ".+-entity-operator-.+"), 180, "major",
              "Topic operator not running", "Topic changes wait: its container has been gone for three minutes",
              "entityOperator"),
    AlertRule("UserOperatorContainerDown", container_absent("user-operator", ".+-entity-operator-.+"), 180, "major",
              "User operator not running", "User changes wait: its container has been gone for three minutes",
              "entityOperator"),
    AlertRule("EntityOperatorTlsSidecarContainerDown", container_absent("tls-sidecar", ".+-entity-operator-.+"), 180,
              "major", "Entity operator without its TLS proxy",
              "The proxy container has been gone for three minutes", "entityOperator"),
    AlertRule("ConnectContainersDown", container_absent(".+-connect", ".+-connect-.+"), 180, "major",
              "No connector worker is running", "Not one worker container has been seen for three minutes", "connect"),
    AlertRule("BridgeContainersDown", container_absent(".+-bridge", ".+-bridge-.+"), 180, "major",
              "HTTP bridge not running", "Not one bridge container has been seen for three minutes", "bridge"),
    AlertRule("AvgProducerLatency", gauge_above("strimzi_bridge_kafka_producer_request_latency_avg", 10), 10, "warning",
              "Slow writes through the bridge", "Client {{ $labels.clientId }} waits {{ $value }} ms per write", "bridge"),
    AlertRule("AvgConsumerFetchLatency", gauge_above("strimzi_bridge_kafka_consumer_fetch_latency_avg", 500), 10,
              "warning", "Slow reads through the bridge", "Client {{ $labels.clientId }} waits {{ $value }} ms per fetch",
              "bridge"),
    AlertRule("AvgConsumerCommitLatency", gauge_above("strimzi_bridge_kafka_consumer_commit_latency_avg", 200), 10,
              "warning", "Slow commits through the bridge",
              "Client {{ $labels.clientId }} waits {{ $value }} ms per commit", "bridge"),
    AlertRule("Http4xxErrorRate",
              gauge_above("strimzi_bridge_http_server_requestCount_total", 10,
                          (Matcher("code", "=~", "^4..$"), *_BRIDGE, Matcher("path", "!=", "/favicon.ico"))),
              60, "warning", "Bridge refuses many requests",
              "{{ $value }} requests for {{ $labels.path }} were answered with a client error", "bridge"),
    AlertRule("Http5xxErrorRate",
              gauge_above("strimzi_bridge_http_server_requestCount_total", 10, (Matcher("code", "=~", "^5..$"), *_BRIDGE)),
              60, "warning", "Bridge fails many requests",
              "{{ $value }} requests for {{ $labels.path }} were answered with a server error", "bridge"),
    AlertRule("MirrorMakerContainerDown", container_absent(".+-mirror-maker", ".+-mirror-maker-.+"), 180, "major",
              "Cluster mirroring not running", "Not one mirroring container has been seen for three minutes", "mirrorMaker"),
    AlertRule("UnderReplicatedPartition", gauge_above("kafka_topic_partition_under_replicated_partition", 0), 10,
              "warning", "Topic partition lacks replicas",
              "Partition {{ $labels.partition }} of {{ $labels.topic }} has too few copies in sync", "kafkaExporter"),
    AlertRule("TooLargeConsumerGroupLag", lag_too_large, 10, "warning", "Consumers fall behind",
              "Group {{ $labels.consumergroup }} is {{ $value }} messages behind on partition {{ $labels.partition }} of {{ $labels.topic }}",
              "kafkaExporter"),
    AlertRule("NoMessageForTooLong", no_messages, 10, "warning", "Topic has gone quiet",
              "Partition {{ $labels.partition }} of {{ $labels.topic }} got no message in ten minutes", "kafkaExporter"),
)

RULES_BY_NAME = {r.name: r for r in RULES}

# Every metric name the rule set reads; samples of other names never reach it.
RULE_METRICS = (
    "container_last_seen",
    "kafka_consumergroup_current_offset",
    "kafka_controller_kafkacontroller_activecontrollercount",
    "kafka_controller_kafkacontroller_offlinepartitionscount",
    "kafka_log_logmanager_offlinelogdirectorycount",
    "kafka_server_replicamanager_underminisrpartitioncount",
    "kafka_server_replicamanager_underreplicatedpartitions",
    "kafka_topic_partition_current_offset",
    "kafka_topic_partition_under_replicated_partition",
    "kubelet_volume_stats_available_bytes",
    "kubelet_volume_stats_capacity_bytes",
    "strimzi_bridge_http_server_requestCount_total",
    "strimzi_bridge_kafka_consumer_commit_latency_avg",
    "strimzi_bridge_kafka_consumer_fetch_latency_avg",
    "strimzi_bridge_kafka_producer_request_latency_avg",
    "up",
    "zookeeper_avgrequestlatency",
    "zookeeper_outstandingrequests",
)


def find_hits(rules: tuple[AlertRule, ...], ctx: Context) -> DataFrame:
    """Where the rules' conditions hold: rule, series, labels, k and value."""
    bounded = [r for r in rules if isinstance(r.condition, Threshold)] if ctx.instants is not None else []
    hits = [r.condition(ctx).select(F.lit(r.name).alias("rule"), "series", "labels", "k", "value") for r in rules if r not in bounded]
    if bounded:
        hits.append(beyond_bounds(bounded, ctx.instants))
    return reduce(DataFrame.unionByName, hits)


def by_rule(rules: tuple[AlertRule, ...], column: Callable[[AlertRule], Column]) -> Column:
    """A column that depends on the row's rule."""
    return reduce(lambda c, r: c.when(F.col("rule") == r.name, column(r)), rules, F.when(F.lit(False), None))


def with_texts(rules: tuple[AlertRule, ...], states: DataFrame) -> DataFrame:
    """Alert states with severity and rendered texts."""
    return states.select(
        "rule", "series", "labels", "k", "eval_ts", "state", "active_since", "value",
        by_rule(rules, lambda r: F.lit(r.severity)).alias("severity"),
        by_rule(rules, lambda r: alerts.render(r.summary)).alias("summary"),
        by_rule(rules, lambda r: alerts.render(r.description)).alias("description"),
    )


def evaluate(rules: tuple[AlertRule, ...], ctx: Context) -> DataFrame:
    """Alert states of rules, with severity and rendered texts.

    All hits go through one ``hold``, so the whole set costs one shuffle beyond
    those of the conditions.
    """
    hold_s = by_rule(rules, lambda r: F.lit(r.hold_s))
    return with_texts(rules, alerts.hold(find_hits(rules, ctx), ["rule", "series", "labels"], ctx.grid, hold_s))
