"""The alert rule set on made-up samples: every kind of condition fires and is resolved."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from changeloom.operators import alerts, metrics, rules
from changeloom.session import fresh_path
from changeloom.streaming import alerts as streamed
from changeloom.streaming import changes
from tests.helpers import T0, sample, samples_df

STEP = 30
START = T0.replace(tzinfo=dt.timezone.utc)
BROKER = {"container": "kafka", "pod": "c-kafka-0"}


def _series(name, labels, value_at, first=0, last=2700):
    return [sample(name, labels, t, float(value_at(t))) for t in range(first, last + 1, STEP)]


def _states(spark, rows, names):
    grid = metrics.Grid(START, STEP, F.timestamp_micros(F.lit(int((START.timestamp() + 2700) * 1e6))))
    samples = samples_df(spark, rows)
    chosen = tuple(rules.RULES_BY_NAME[n] for n in names)
    shared = rules.Context(spark, None, grid, instants=rules.summaries(samples, grid))
    return rules.evaluate(chosen, shared), rules.evaluate(chosen, rules.Context(spark, samples, grid))


def test_each_kind_of_condition_fires_and_is_resolved(spark):
    def early(bad, good):
        return lambda t: bad if t <= 300 else good

    now = START.timestamp()
    volume = {"persistentvolumeclaim": "data-0-c-kafka-0"}
    quiet = {"namespace": "n", "partition": "0", "topic": "quiet"}
    busy = {"namespace": "n", "partition": "0", "topic": "busy"}
    rows = [
        *_series("kubelet_volume_stats_available_bytes", volume, early(10, 90)),
        *_series("kubelet_volume_stats_capacity_bytes", volume, lambda t: 100),
        *_series("kafka_server_replicamanager_underreplicatedpartitions", {"kubernetes_pod_name": "b"}, early(4, 0)),
        *_series("kafka_controller_kafkacontroller_activecontrollercount", {"pod": "a", "strimzi_io_name": "c"}, lambda t: 1),
        *_series("kafka_controller_kafkacontroller_activecontrollercount", {"pod": "b", "strimzi_io_name": "c"}, early(1, 0)),
        *_series("kafka_controller_kafkacontroller_offlinepartitionscount", {"pod": "a"}, early(3, 0)),
        *_series("container_last_seen", BROKER, lambda t: now + t, first=900),
        *_series("container_last_seen", {"container": "strimzi-cluster-operator"}, lambda t: now + t, first=900),
        *_series("container_last_seen", {"container": "kafka", "pod": "old-1"}, lambda t: now + t, first=900, last=1800),
        *_series("container_last_seen", {"container": "kafka", "pod": "old-2"}, lambda t: now + t, first=900, last=1800),
        *_series("kafka_topic_partition_current_offset", quiet, lambda t: 7 if t <= 1200 else t),
        *_series("kafka_topic_partition_current_offset", busy, lambda t: 5000 + t),
        *_series("kafka_consumergroup_current_offset", {**busy, "consumergroup": "g"}, lambda t: t + early(100, 5000)(t)),
    ]
    expected = {  # first instant of each state, as multiples of 30 s
        "KafkaRunningOutOfSpace": (0, 1, 11),
        "UnderReplicatedPartitions": (0, 1, 11),
        "AbnormalControllerState": (0, 1, 11),
        "OfflinePartitions": (0, 1, 11),
        "KafkaBrokerContainersDown": (0, 6, 30),
        "ClusterOperatorContainerDown": (0, 2, 30),
        "KafkaContainerRestartedInTheLast5Minutes": (30, 40, 70),
        "TooLargeConsumerGroupLag": (0, 1, 11),
        "NoMessageForTooLong": (0, 1, 41),
    }
    for states in _states(spark, rows, list(expected)):
        quiet_only = states.where((F.col("rule") != "NoMessageForTooLong") | F.contains("series", F.lit("quiet")))
        first = {(r["rule"], r["state"]): r["k"] for r in quiet_only.groupBy("rule", "state").agg(F.min("k").alias("k")).collect()}
        got = {n: tuple(first.get((n, s)) for s in ("pending", "firing", "resolved")) for n in expected}
        assert got == expected
    text = {r["rule"]: r["description"] for r in states.where("state = 'firing'").collect()}
    assert text["KafkaRunningOutOfSpace"] == "Volume data-0-c-kafka-0 has 10% of its space left"
    assert text["TooLargeConsumerGroupLag"] == "Group g is 4900 messages behind on partition 0 of busy"


def test_digest_lists_firing_alerts_first(spark):
    rows = [("b", "firing", "B", "b is bad"), ("a", "resolved", "A", "a was bad"), ("c", "firing", "C", "c is bad"),
            ("d", "pending", "D", "d may be bad")]
    sent = spark.createDataFrame([(T0, *r) for r in rows],
                                 "eval_ts timestamp, series string, state string, summary string, description string")
    (one,) = alerts.digest(sent).collect()
    assert (one["title"], one["body"], one["alerts"]) == ("B\nC\nA\n", "b is bad\nc is bad\na was bad\n", 3)


def test_sums_by_group_and_instant(spark):
    vec = spark.createDataFrame([("x", 0, T0, 1.0), ("x", 0, T0, 2.0), ("y", 0, T0, 5.0), ("x", 1, T0, 4.0)],
                                "g string, k long, eval_ts timestamp, value double")
    got = {(r["g"], r["k"]): r["value"] for r in metrics.sum_by_instant(vec, ("g",)).collect()}
    assert got == {("x", 0): 3.0, ("y", 0): 5.0, ("x", 1): 4.0}


def test_the_rule_set_is_whole():
    assert len(rules.RULES) == len(rules.RULES_BY_NAME) == 29
    assert {r.severity for r in rules.RULES} == {"warning", "major"}


def test_held_runs_go_on_in_the_next_micro_batch(spark):
    """Following the hits in several runs gives the states of evaluating them at once."""
    last = metrics.Grid(START, STEP, F.timestamp_micros(F.lit(int((START.timestamp() + 9 * STEP) * 1e6))))
    hits = spark.createDataFrame([("s", k, 5.0) for k in (0, 1, 2, 3, 6, 7)] + [("t", k, 1.0) for k in (1, 2, 3, 4, 5)],
                                 "series string, k long, value double")
    rule = rules.AlertRule("r", None, 40, "warning", "s", "d")
    whole = alerts.hold(hits, ["series"], last, 40)
    root, checkpoint = fresh_path(spark, "test-hits"), fresh_path(spark, "test-ck")
    grid, before = metrics.Grid(START, STEP, None), -1
    for batch, cut in enumerate((1, 2, 6, 9)):
        part = hits.where(F.col("k").between(before + 1, cut)).select(
            F.lit("r").alias("rule"), "series", F.lit("").alias("labels"), "k", "value", F.lit(40).alias("hold_s"),
            grid.ts(F.lit(before + 1)).alias("mark"))
        changes.write_batch(part, f"{root}/hits/kind=hit", batch)
        streamed.write_mark(spark, root, batch, grid, cut)
        query = streamed.stream_states(spark, root, checkpoint, START, STEP, (rule,), {"availableNow": True})
        query.awaitTermination()
        assert query.exception() is None
        before = cut
    columns = ["series", "k", "state", "active_since", "value"]
    found = spark.read.parquet(f"{root}/states").select(*columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.select(*columns).collect()))


def test_values_are_written_without_an_exponent(spark):
    values = [1.2345678901234568e-05, 1.5e-19, 1e21, -1.25e16, 3.0, 0.1, float("nan"), None, 123456789012345680.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(alerts.value_text(F.col("v")).alias("t")).collect()
    assert [r.t for r in rows] == ["0.000012345678901234568", "0.00000000000000000015", "1" + "0" * 21, "-12500000000000000", "3",
                                   "0.1", "NaN", "", "123456789012345680"]
