"""Metric operators and alert holds on hand-written samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from changeloom.operators import alerts, jmx, metrics
from changeloom.operators.metrics import Grid, Matcher
from tests.helpers import T0, sample, samples_df


def _grid(end_s: int) -> Grid:
    return Grid(T0.replace(tzinfo=dt.timezone.utc), 30, F.timestamp_micros(F.lit(int((T0.replace(tzinfo=dt.timezone.utc).timestamp() + end_s) * 1e6))))


def test_label_parse_and_render_round_trip(spark):
    text = 'a="x,y",b="say \\"hi\\"",c="back\\\\slash",d="line\\nbreak"'
    df = spark.createDataFrame([(text,)], "labels string")
    row = df.select(metrics.parse_labels().alias("m"), metrics.label("b").alias("b"), metrics.label("zz").alias("zz")).first()
    assert row["m"] == {"a": "x,y", "b": 'say "hi"', "c": "back\\slash", "d": "line\nbreak"}
    assert row["b"] == 'say "hi"' and row["zz"] == ""
    assert df.select(metrics.render_labels(metrics.parse_labels()).alias("t")).first()["t"] == text


def test_matchers_are_anchored(spark):
    rows = [sample("m", {"pod": "x-kafka-0"}, 0, 1.0), sample("m", {"pod": "x-kafka-0-extra"}, 0, 1.0), sample("m", {}, 0, 1.0)]
    df = samples_df(spark, rows)
    assert metrics.select(df, "m", (Matcher("pod", "=~", ".+-kafka-[0-9]+"),)).count() == 1
    assert metrics.select(df, "m", (Matcher("pod", "=", ""),)).count() == 1  # a missing label is ''
    assert metrics.select(df, "m", (Matcher("pod", "!~", "x-.*"),)).count() == 1


def test_instant_window_edges_and_staleness(spark):
    rows = [sample("m", {"a": "1"}, 0, 1.0), sample("m", {"a": "1"}, 30, 2.0), sample("m", {"a": "1"}, 65, float("nan"))]
    vec = metrics.instant(samples_df(spark, rows), _grid(400), 300)
    got = {r["k"]: r["value"] for r in vec.collect()}
    assert got[0] == 1.0 and got[1] == 2.0 and got[2] == 2.0  # sample at exactly t counts
    assert 3 not in got  # the latest sample in the window is a NaN marker
    skip = {r["k"]: r["value"] for r in metrics.instant(samples_df(spark, rows), _grid(400), 300, skip_nan=True).collect()}
    assert skip[3] == 2.0 and 11 not in skip  # (330 - 300, 330] no longer holds the sample at 30


def test_value_changes_pairs_inside_window(spark):
    rows = [sample("o", {}, 0, 1.0), sample("o", {}, 10, 1.0), sample("o", {}, 20, 2.0), sample("o", {}, 20, 2.0)]
    out = {r["k"]: r["value"] for r in metrics.value_changes(samples_df(spark, rows), _grid(900), 600).collect()}
    assert out[0] == 0 and out[1] == 1 and out[20] == 1 and 21 not in out  # (30, 630] holds no sample


def test_absent_without_samples(spark):
    empty = samples_df(spark, [sample("m", {}, 0, 1.0)]).limit(0)
    vec = metrics.instant(empty, _grid(60), 300)
    gone = metrics.absent(vec, _grid(60), spark)
    assert sorted(r["k"] for r in gone.collect()) == [0, 1, 2]


def test_hold_states_with_a_gap(spark):
    hits = spark.createDataFrame([("s", k, 5.0) for k in (0, 1, 2, 4, 6, 7, 8)], "series string, k long, value double")
    out = alerts.hold(hits, ["series"], _grid(300), 40)
    states = {r["k"]: (r["state"], r["value"]) for r in out.collect()}
    assert states[0][0] == "pending" and states[1][0] == "pending" and states[2][0] == "firing"
    assert states[3] == ("resolved", None)
    assert states[4][0] == "pending" and 5 not in states  # a run that never fired is not resolved
    assert states[7][0] == "pending" and states[8][0] == "firing" and states[9] == ("resolved", None)


def test_value_text(spark):
    df = spark.createDataFrame([(3.0,), (12.5,), (None,), (5368709120.0,), (1e-05,), (0.1,)], "v double")
    got = [r["t"] for r in df.select(alerts.value_text(F.col("v")).alias("t")).collect()]
    assert got == ["3", "12.5", "", "5368709120", "0.00001", "0.1"]


def test_render_placeholders(spark):
    df = spark.createDataFrame([(2.0, 'kubernetes_pod_name="p-kafka-1"')], "value double, labels string")
    text = "There are {{ $value }} on {{ $labels.kubernetes_pod_name }}{{ $labels.none }}"
    assert df.select(alerts.render(text).alias("t")).first()["t"] == "There are 2 on p-kafka-1"


def test_naming_rules(spark):
    raw = spark.createDataFrame(
        [
            ("p0", "kafka.server<type=ReplicaManager, name=UnderReplicatedPartitions><>Value", T0, 1.0),
            ("p0", "kafka.network<type=RequestMetrics, name=TotalTimeMs, request=Produce><>99thPercentile", T0, 3.0),
            ("p0", "kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec><>Count", T0, 9.0),
            ("p0", "org.apache.ZooKeeperService<name0=ReplicatedServer_id1, name1=replica.1, name2=Leader><>PacketsSent", T0, 2.0),
            ("p0", "java.lang<type=Memory><>HeapMemoryUsage_used", T0, 5.0),
            ("p0", "kafka.server<type=app-info, id=0><>Version", T0, float("nan")),
        ],
        "pod string, path string, ts timestamp, value double",
    )
    out = {r["name"]: (r["type"], r["labels"]) for r in jmx.normalize(raw).collect()}
    assert out["kafka_server_replicamanager_underreplicatedpartitions"] == ("gauge", 'pod="p0"')
    assert out["kafka_network_requestmetrics_totaltimems"] == ("gauge", 'pod="p0",quantile="0.99",request="Produce"')
    assert out["kafka_server_brokertopicmetrics_bytesin_total"][0] == "counter"
    assert out["zookeeper_packetssent"] == ("counter", 'memberType="Leader",pod="p0",replicaId="1"')
    assert len(out) == 4  # no rule for the memory attribute; the text attribute is NaN


def test_path_parse(spark):
    raw = spark.createDataFrame([("p", "a.b<type=X, name=Y><>Value", T0, 1.0), ("p", "no shape", T0, 1.0)],
                                "pod string, path string, ts timestamp, value double")
    rows = jmx.parse_paths(raw).orderBy("domain").collect()
    assert rows[0]["domain"] is None
    assert (rows[1]["domain"], list(rows[1]["properties"]), rows[1]["attribute"]) == ("a.b", ["type=X", "name=Y"], "Value")


def test_value_changes_block_size_does_not_matter(spark, sf001):
    from changeloom.sources.files import table

    samples = metrics.select(table(spark, sf001, "metric_samples"), "kafka_topic_partition_current_offset")
    grid = metrics.grid_for(samples, "2026-04-06T00:00:00", 30)
    small = metrics.value_changes(samples, grid, 600, block_s=5)
    large = metrics.value_changes(samples, grid, 600, block_s=3600)
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
