"""Metric preparation and alerting jobs over a folder of tables.

Samples are evaluated on a 30-second grid starting at the first day of the
capture (``GRID_START``) and ending at the latest sample time; instant
values look back five minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators import alerts, jmx, logs, metrics, rules
from changeloom.operators.metrics import Matcher, label
from changeloom.session import fresh_path
from changeloom.sources.files import table

GRID_START = "2026-04-06T00:00:00"
STEP_S = 30
LOOKBACK_S = 300

POD_JOBS = r".*(kafka-resources-metrics/0|bridge-metrics/0)$"
DROP_NAMES = "container_(network_tcp_usage_total|tasks_state|memory_failures_total|network_udp_usage_total)"


def samples(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "metric_samples")


def grid(spark: SparkSession, folder: str) -> metrics.Grid:
    return metrics.grid_for(samples(spark, folder), GRID_START, STEP_S)


def _text_out(df: DataFrame) -> DataFrame:
    return df.select("name", F.col("labels").alias("labels_text"), "ts", "value")


# ------------------------------------------------------------ relabelling


POD_LABEL_COPY = "__meta_kubernetes_pod_label_(strimzi_io_.+)"
# Labels the pod scrape sets from discovery labels: target, source.
POD_LABEL_SET = (
    ("namespace", "__meta_kubernetes_namespace"),
    ("kubernetes_pod_name", "__meta_kubernetes_pod_name"),
    ("node_name", "__meta_kubernetes_pod_node_name"),
    ("node_ip", "__meta_kubernetes_pod_host_ip"),
)


def pod_relabel_map(m: F.Column) -> F.Column:
    """The pod scrape's relabelling of one label map, as a single expression.

    Copies ``strimzi_io_*`` pod labels, sets namespace, pod name, node name
    and node address from discovery labels ('' if missing), and removes every
    ``__`` label. Written flat over the input map, so the expression grows
    linearly with the number of steps.
    """
    anchored = f"^(?:{POD_LABEL_COPY})$"
    copied = F.transform_keys(F.map_filter(m, lambda k, v: k.rlike(anchored)), lambda k, v: F.regexp_extract(k, anchored, 1))
    targets = F.array(*[F.lit(t) for t, _ in POD_LABEL_SET])
    values = F.array(*[F.coalesce(m[src], F.lit("")) for _, src in POD_LABEL_SET])
    set_map = F.map_from_arrays(targets, values)
    copied_keys = F.map_keys(copied)

    def keep(k: F.Column) -> F.Column:
        return ~F.array_contains(targets, k) & ~F.startswith(k, F.lit("__"))

    rest = F.map_filter(m, lambda k, v: keep(k) & ~F.array_contains(copied_keys, k))
    copied_kept = F.map_filter(copied, lambda k, v: keep(k))
    return F.map_concat(rest, copied_kept, set_map)


def pod_relabel_samples(raw: DataFrame) -> DataFrame:
    """The pod scrape's relabelling, applied to samples of the pod scrape jobs.

    Other samples pass unchanged.
    """
    is_pod = metrics.label("job").rlike(POD_JOBS)
    pods = metrics.with_label_map(raw.where(is_pod).select("name", "labels", "ts", "value"))
    pods = pods.select("name", "ts", "value", metrics.once(metrics.render_labels(pod_relabel_map(F.col("lbl")))).alias("labels"))
    return pods.select("name", "labels", "ts", "value").unionByName(raw.where(~is_pod).select("name", "labels", "ts", "value"))


def node_drop_samples(raw: DataFrame) -> DataFrame:
    """The node scrape's drop rules, for samples of job ``kubernetes-cadvisor`` only."""
    subject = label("job") == "kubernetes-cadvisor"
    container = label("container")
    drop = subject & ((container == "POD") | (container == "") | F.col("name").rlike(f"^(?:{DROP_NAMES})$"))
    return raw.where(~drop)


def scraped_samples(raw: DataFrame) -> DataFrame:
    """Samples as the monitoring store holds them: node metric relabelling and drops, pod relabelling."""
    cad = label("job") == "kubernetes-cadvisor"
    nodes = metrics.with_label_map(raw.where(cad))
    nodes = metrics.label_replace(nodes, ["container", "__name__"], "POD;container_(network).*", "container", "$1")
    nodes = metrics.with_label_text(nodes).select("name", "labels", "ts", "value")
    nodes = node_drop_samples(nodes)
    return pod_relabel_samples(nodes.unionByName(raw.where(~cad)))


def label_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The container-network replace rule applied to every sample."""
    df = metrics.with_label_map(samples(spark, folder))
    df = metrics.label_replace(df, ["container", "__name__"], "POD;container_(network).*", "container", "$1")
    return _text_out(metrics.with_label_text(df))


def label_map(spark: SparkSession, folder: str) -> DataFrame:
    """The pod-label copy rule applied to every sample."""
    df = metrics.with_label_map(samples(spark, folder))
    df = metrics.label_map(df, "__meta_kubernetes_pod_label_(strimzi_io_.+)", "$1")
    return _text_out(metrics.with_label_text(df))


def label_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Node-scrape samples left after its drop rules; other jobs pass."""
    return _text_out(node_drop_samples(samples(spark, folder)))


def pod_relabel(spark: SparkSession, folder: str) -> DataFrame:
    """Pod-scrape samples after the pod relabelling; other jobs pass."""
    return _text_out(pod_relabel_samples(samples(spark, folder)))


# ------------------------------------------------------------ raw attributes


def jmx_path_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Raw attribute paths split into domain, properties and attribute."""
    return jmx.parse_paths(table(spark, folder, "jmx_attributes"))


def metric_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Raw attributes named by the 26 ordered naming rules."""
    return jmx.normalize(table(spark, folder, "jmx_attributes"))


# ------------------------------------------------------------ selection and instant values


def _series_out(df: DataFrame) -> DataFrame:
    return df.select(metrics.series_text().alias("series"), "ts", "value")


def series_select(spark: SparkSession, folder: str) -> DataFrame:
    """Broker container last-seen samples outside openshift namespaces."""
    ms = (Matcher("container", "=", "kafka"), Matcher("pod", "=~", ".+-kafka-[0-9]+"), Matcher("namespace", "!~", "openshift-.+"))
    return _series_out(metrics.select(samples(spark, folder), "container_last_seen", ms))


def series_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Under-replicated-partition samples above zero."""
    sel = metrics.select(samples(spark, folder), "kafka_server_replicamanager_underreplicatedpartitions")
    return _series_out(metrics.threshold(sel, ">", 0.0))


def series_instant(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value of every series at each instant (five-minute lookback)."""
    s = samples(spark, folder)
    vec = metrics.instant(s, metrics.grid_for(s, GRID_START, STEP_S), LOOKBACK_S)
    return vec.select(metrics.series_text().alias("series"), "eval_ts", "value")


def series_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Free-disk percentage per broker volume at each instant."""
    s = samples(spark, folder)
    g = metrics.grid_for(s, GRID_START, STEP_S)
    pvc = (Matcher("persistentvolumeclaim", "=~", rules.KAFKA_PVC),)
    avail = metrics.instant(metrics.select(s, "kubelet_volume_stats_available_bytes", pvc), g, LOOKBACK_S)
    cap = metrics.instant(metrics.select(s, "kubelet_volume_stats_capacity_bytes", pvc), g, LOOKBACK_S)
    return metrics.ratio(avail, cap, ("labels",)).select(F.col("labels").alias("labels_text"), "eval_ts", "value")


def series_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Active-controller count per cluster at each instant, after pod relabelling."""
    s = samples(spark, folder)
    g = metrics.grid_for(s, GRID_START, STEP_S)
    sel = pod_relabel_samples(metrics.select(s, "kafka_controller_kafkacontroller_activecontrollercount"))
    vec = metrics.instant(sel, g, LOOKBACK_S).withColumn("strimzi_io_name", label("strimzi_io_name"))
    return metrics.sum_by_instant(vec, ("strimzi_io_name",)).select("strimzi_io_name", "eval_ts", "value")


def _kafka_last_seen(s: DataFrame) -> DataFrame:
    ms = (Matcher("container", "=", "kafka"), Matcher("pod", "=~", ".+-kafka-[0-9]+"))
    return metrics.select(s, "container_last_seen", ms)


def series_count(spark: SparkSession, folder: str) -> DataFrame:
    """Broker container series present at each instant."""
    s = samples(spark, folder)
    vec = metrics.instant(_kafka_last_seen(s), metrics.grid_for(s, GRID_START, STEP_S), LOOKBACK_S)
    return metrics.count_by_instant(vec).select("eval_ts", F.col("value").cast("bigint"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer-group lag per namespace, group, topic and partition at each instant."""
    s = samples(spark, folder)
    ctx = rules.Context(spark, s, metrics.grid_for(s, GRID_START, STEP_S))
    lag = rules.consumer_lag(ctx, namespace_label="__meta_kubernetes_namespace", skip_nan=False)
    return lag.select("namespace", "consumergroup", "topic", "partition", "eval_ts", "lag")


def series_or(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster-operator check: recent-series count below one, or else absent."""
    s = samples(spark, folder)
    g = metrics.grid_for(s, GRID_START, STEP_S)
    ms = (Matcher("container", "=", "strimzi-cluster-operator"),)
    vec = metrics.instant(metrics.select(s, "container_last_seen", ms), g, LOOKBACK_S)
    recent = vec.where(F.col("value") > metrics.unix_seconds_of() - F.lit(90.0))
    left = metrics.count_by_instant(recent).where(F.col("value") < 1).select("k", F.col("value").cast("double"))
    right = metrics.absent(vec, g, spark).select("k", "value")
    return metrics.series_or(left, right).select(g.ts(F.col("k")).alias("eval_ts"), "value", "side")


def count_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Samples per broker container series in the trailing five minutes."""
    s = samples(spark, folder)
    sel = metrics.select(s, "container_last_seen", (Matcher("container", "=", "kafka"),))
    out = metrics.count_over_time(sel, metrics.grid_for(s, GRID_START, STEP_S), 300)
    return out.select(metrics.series_text().alias("series"), "eval_ts", F.col("value").cast("bigint"))


def value_changes(spark: SparkSession, folder: str) -> DataFrame:
    """End-offset changes per topic partition in the trailing ten minutes."""
    s = samples(spark, folder)
    sel = metrics.select(s, "kafka_topic_partition_current_offset", (Matcher("topic", "!=", "__consumer_offsets"),))
    out = metrics.value_changes(sel, metrics.grid_for(s, GRID_START, STEP_S), 600)
    return out.select(metrics.series_text().alias("series"), "eval_ts", "value")


def counter_increase(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic of each counter series in each five minutes, across process restarts."""
    counters = samples(spark, folder).where(F.col("name").endswith("_total"))
    grown = metrics.counter_increase(counters)
    return grown.select(metrics.series_text().alias("series"), "slot_start", "increase", "restarts")


def series_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Instants with no broker container series present."""
    s = samples(spark, folder)
    g = metrics.grid_for(s, GRID_START, STEP_S)
    vec = metrics.instant(_kafka_last_seen(s), g, LOOKBACK_S)
    return metrics.absent(vec, g, spark).select("eval_ts", F.lit("kafka").alias("container"), "value")


def series_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Instants where broker container series seen in five minutes exceed twice those present."""
    s = samples(spark, folder)
    g = metrics.grid_for(s, GRID_START, STEP_S)
    ctx = rules.Context(spark, s, g)
    counts = rules.restart_counts(ctx, "kafka", ".+-kafka-[0-9]+").where(F.col("seen") > 2 * F.col("now"))
    return counts.select(g.ts(F.col("k")).alias("eval_ts"), "seen", "now")


def volume_fill_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """When each storage volume will be full at its present rate."""
    return metrics.fill_forecast(metrics.select(samples(spark, folder), "kubelet_volume_stats_available_bytes"))


# ------------------------------------------------------------ alerts


def _context(spark: SparkSession, folder: str, relabel=None) -> rules.Context:
    s = samples(spark, folder)
    g = metrics.grid_for(s, GRID_START, STEP_S)
    return rules.Context(spark, s, g, relabel)


def summarized(ctx: rules.Context) -> rules.Context:
    """The same context with its series summarized once, written by metric name to the shared folder.

    Every rule of a set then reads only its own metric's summaries.
    """
    path = fresh_path(ctx.spark, "series_summaries")
    rules.summaries(ctx.samples, ctx.grid).write.partitionBy("name").parquet(path)
    return rules.Context(ctx.spark, None, ctx.grid, instants=ctx.spark.read.parquet(path))


def _held(ctx: rules.Context, rule_name: str) -> DataFrame:
    rule = rules.RULES_BY_NAME[rule_name]
    return alerts.hold(rule.condition(ctx), ["series", "labels"], ctx.grid, rule.hold_s)


def alert_hold(spark: SparkSession, folder: str) -> DataFrame:
    """Alert states of the under-replicated-partitions condition (10 s hold)."""
    held = _held(_context(spark, folder), "UnderReplicatedPartitions")
    return held.select("series", "eval_ts", "state", "active_since", "value")


def alert_render(spark: SparkSession, folder: str) -> DataFrame:
    """Under-replicated-partitions alerts with severity and rendered texts, after pod relabelling."""
    ctx = _context(spark, folder, pod_relabel_samples)
    out = rules.evaluate((rules.RULES_BY_NAME["UnderReplicatedPartitions"],), ctx)
    return out.select("series", "eval_ts", "state", "severity", "summary", "description")


def alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    """One notification per instant from the rendered under-replicated-partitions alerts."""
    ctx = _context(spark, folder, pod_relabel_samples)
    return alerts.digest(rules.evaluate((rules.RULES_BY_NAME["UnderReplicatedPartitions"],), ctx))


def alert_rules(spark: SparkSession, folder: str) -> DataFrame:
    """All 29 rules over the scraped samples: states, severity and texts."""
    raw = samples(spark, folder)
    scraped = scraped_samples(raw.where(F.col("name").isin(list(rules.RULE_METRICS))))
    ctx = summarized(rules.Context(spark, scraped, metrics.grid_for(raw, GRID_START, STEP_S)))
    return rules.evaluate(rules.RULES, ctx).drop("labels", "k")


def disk_space_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Broker and coordination-service volume space alerts."""
    ctx = _context(spark, folder)
    parts = []
    for name in ("KafkaRunningOutOfSpace", "ZookeeperRunningOutOfSpace"):
        held = _held(ctx, name)
        parts.append(held.select(F.lit(name).alias("rule"), label("persistentvolumeclaim").alias("persistentvolumeclaim"),
                                 "eval_ts", "state", "value"))
    return parts[0].unionByName(parts[1])


def consumer_lag_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer-group lag above 1,000 held for 10 s."""
    s = samples(spark, folder)
    g = metrics.grid_for(s, GRID_START, STEP_S)
    ctx = rules.Context(spark, s, g)
    lag = rules.consumer_lag(ctx, namespace_label="__meta_kubernetes_namespace", skip_nan=False)
    keys = ["namespace", "consumergroup", "topic", "partition"]
    held = alerts.hold(lag.where(F.col("lag") > 1000).withColumnRenamed("lag", "value"), keys, g, 10)
    desc = F.concat(
        F.lit("Consumer group "), F.col("consumergroup"), F.lit(" lag is too big ("), alerts.value_text(F.col("value")),
        F.lit(") on topic "), F.col("topic"), F.lit("/partition "), F.col("partition"),
    )
    return held.select(*keys, "eval_ts", "state", F.lit("warning").alias("severity"), desc.alias("description"))


def no_message_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Topic partitions whose end offset has not changed for ten minutes."""
    held = _held(_context(spark, folder), "NoMessageForTooLong")
    return held.select("series", label("topic").alias("topic"), label("partition").alias("partition"), "eval_ts", "state")


def container_restart_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Broker and coordination-service container restart alerts (5 min hold)."""
    ctx = _context(spark, folder)
    parts = []
    for name, container, pod in (
        ("KafkaContainerRestartedInTheLast5Minutes", "kafka", ".+-kafka-[0-9]+"),
        ("ZookeeperContainerRestartedInTheLast5Minutes", "zookeeper", ".+-zookeeper-[0-9]+"),
    ):
        counts = rules.restart_counts(ctx, container, pod)
        hits = counts.where(F.col("seen") > 2 * F.col("now")).withColumn("rule", F.lit(name))
        held = alerts.hold(hits.withColumn("value", F.col("seen")), ["rule"], ctx.grid, 300)
        joined = held.join(counts.select("k", "seen", "now"), "k", "left")
        parts.append(joined.select("rule", "eval_ts", "state", "seen", "now"))
    return parts[0].unionByName(parts[1])


_DOWN_RULES = (
    "KafkaBrokerContainersDown",
    "ZookeeperContainersDown",
    "TopicOperatorContainerDown",
    "UserOperatorContainerDown",
    "EntityOperatorTlsSidecarContainerDown",
    "ConnectContainersDown",
    "BridgeContainersDown",
    "MirrorMakerContainerDown",
    "ClusterOperatorContainerDown",
)


def container_down_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Container-family down alerts, one rule per family."""
    seen = samples(spark, folder).where(F.col("name") == "container_last_seen")
    ctx = summarized(rules.Context(spark, seen, grid(spark, folder)))
    return rules.evaluate(tuple(rules.RULES_BY_NAME[n] for n in _DOWN_RULES), ctx).select("rule", "eval_ts", "state")


def controller_state_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Abnormal controller count per cluster, or offline partitions, held for 10 s."""
    ctx = _context(spark, folder, pod_relabel_samples)
    parts = []
    for name in ("AbnormalControllerState", "OfflinePartitions"):
        held = _held(ctx, name)
        parts.append(held.select(F.lit(name).alias("rule"), label("strimzi_io_name").alias("strimzi_io_name"),
                                 "eval_ts", "state", "value"))
    return parts[0].unionByName(parts[1])


def scrape_problem_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Broker pods whose scrape target is down for three minutes."""
    ctx = _context(spark, folder, pod_relabel_samples)
    out = rules.evaluate((rules.RULES_BY_NAME["ScrapeProblem"],), ctx)
    return out.select("series", "eval_ts", "state", "summary")


_GAUGE_RULES = (
    "UnderReplicatedPartitions",
    "UnderMinIsrPartitionCount",
    "OfflineLogDirectoryCount",
    "AvgRequestLatency",
    "OutstandingRequests",
    "AvgProducerLatency",
    "AvgConsumerFetchLatency",
    "AvgConsumerCommitLatency",
    "UnderReplicatedPartition",
    "Http4xxErrorRate",
    "Http5xxErrorRate",
)


def broker_gauge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Gauge alerts of brokers, coordination service and bridge over fixed bounds."""
    out = rules.evaluate(tuple(rules.RULES_BY_NAME[n] for n in _GAUGE_RULES), _context(spark, folder))
    return out.select("rule", "series", "eval_ts", "state", "value")


def alert_log_context(spark: SparkSession, folder: str) -> DataFrame:
    """What each pod with a gauge or scrape alert logged in the 15 minutes before the alert fired."""
    gauges = rules.evaluate(tuple(rules.RULES_BY_NAME[n] for n in _GAUGE_RULES), _context(spark, folder))
    scrapes = rules.evaluate((rules.RULES_BY_NAME["ScrapeProblem"],), _context(spark, folder, pod_relabel_samples))
    return logs.before_alerts(alerts.fired(gauges.unionByName(scrapes)), logs.log_events(table(spark, folder, "log_lines")))
