"""One made-up attribute path for each naming rule, in the order in which the rules are tried."""

from __future__ import annotations

from changeloom.operators import jmx
from tests.helpers import T0

SERVICE = "org.apache.ZooKeeperService<name0=ReplicatedServer_id1"
CASES = [
    ("kafka.server<type=Lag, name=Now, clientId=c, topic=t, partition=3><>Value", "kafka_server_lag_now", 'clientId="c",partition="3",pod="p",topic="t"'),
    ("kafka.server<type=Lag, name=Now, clientId=c, brokerHost=h, brokerPort=9><>Value", "kafka_server_lag_now", 'broker="h:9",clientId="c",pod="p"'),
    ("kafka.server<type=net, cipher=x, protocol=y, listener=l, networkProcessor=1><>connections", "kafka_server_net_connections_tls_info", 'cipher="x",listener="l",networkProcessor="1",pod="p",protocol="y"'),
    ("kafka.server<type=net, clientSoftwareName=s, clientSoftwareVersion=2, listener=l, networkProcessor=1><>connections", "kafka_server_net_connections_software", 'clientSoftwareName="s",clientSoftwareVersion="2",listener="l",networkProcessor="1",pod="p"'),
    ("kafka.server<type=net, listener=l, networkProcessor=1><>byte-rate:", "kafka_server_net_byte_rate", 'listener="l",networkProcessor="1",pod="p"'),
    ("kafka.server<type=net, listener=l, networkProcessor=1><>byte-rate", "kafka_server_net_byte_rate", 'listener="l",networkProcessor="1",pod="p"'),
    ("kafka.server<type=Pool, name=IdlePercent><>MeanRate", "kafka_server_pool_idle_percent", 'pod="p"'),
    ("kafka.server<type=Pool, name=IdlePercent><>Value", "kafka_server_pool_idle_percent", 'pod="p"'),
    ("kafka.server<type=Pool, name=IdlePercent, unit=1><>Value", "kafka_server_pool_idle_percent", 'pod="p",unit="1"'),
    ("kafka.server<type=Io, name=BytesPerSec, a=1, b=2><>Count", "kafka_server_io_bytes_total", 'a="1",b="2",pod="p"'),
    ("kafka.server<type=Io, name=BytesPerSec, a=1><>Count", "kafka_server_io_bytes_total", 'a="1",pod="p"'),
    ("kafka.server<type=Io, name=BytesPerSec><>Count", "kafka_server_io_bytes_total", 'pod="p"'),
    ("kafka.log<type=Log, name=Size, a=1, b=2><>Value", "kafka_log_log_size", 'a="1",b="2",pod="p"'),
    ("kafka.log<type=Log, name=Size, a=1><>Value", "kafka_log_log_size", 'a="1",pod="p"'),
    ("kafka.log<type=Log, name=Size><>Value", "kafka_log_log_size", 'pod="p"'),
    ("kafka.log<type=Log, name=Flush, a=1, b=2><>Count", "kafka_log_log_flush_count", 'a="1",b="2",pod="p"'),
    ("kafka.log<type=Log, name=Flush, a=1, b=2><>99thPercentile", "kafka_log_log_flush", 'a="1",b="2",pod="p",quantile="0.99"'),
    ("kafka.log<type=Log, name=Flush, a=1><>Count", "kafka_log_log_flush_count", 'a="1",pod="p"'),
    ("kafka.log<type=Log, name=Flush, a=1><>99thPercentile", "kafka_log_log_flush", 'a="1",pod="p",quantile="0.99"'),
    ("kafka.log<type=Log, name=Flush><>Count", "kafka_log_log_flush_count", 'pod="p"'),
    ("kafka.log<type=Log, name=Flush><>99thPercentile", "kafka_log_log_flush", 'pod="p",quantile="0.99"'),
    (SERVICE + "><>QuorumSize", "zookeeper_quorumsize", 'pod="p"'),
    (SERVICE + ", name1=replica.2><>State", "zookeeper_state", 'pod="p",replicaId="2"'),
    (SERVICE + ", name1=replica.2, name2=Leader><>PacketsSent", "zookeeper_packetssent", 'memberType="Leader",pod="p",replicaId="2"'),
    (SERVICE + ", name1=replica.2, name2=Leader><>Latency", "zookeeper_latency", 'memberType="Leader",pod="p",replicaId="2"'),
    (SERVICE + ", name1=replica.2, name2=Leader, name3=Tree><>Nodes", "zookeeper_tree_nodes", 'memberType="Leader",pod="p",replicaId="2"'),
]


def test_each_rule_names_its_path(spark):
    assert len(CASES) == len(jmx.NAMING_RULES)
    raw = spark.createDataFrame([("p", path, T0, float(i)) for i, (path, _, _) in enumerate(CASES)],
                                "pod string, path string, ts timestamp, value double")
    got = {int(r["value"]): (r["rule"], r["name"], r["labels"]) for r in jmx.normalize(raw).collect()}
    assert got == {i: (i, name, labels) for i, (_, name, labels) in enumerate(CASES)}


def test_each_rule_is_tested_once_per_row(spark):
    raw = spark.createDataFrame([("p", "x", T0, 1.0)], "pod string, path string, ts timestamp, value double")
    plan = jmx.normalize(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == len(jmx.NAMING_RULES)
