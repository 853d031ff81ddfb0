"""Connection settings for topics and JDBC tables; secrets come from the
caller (environment, secret store), never from code."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TopicSpec:
    """A message topic: a Kafka topic, or a folder of Parquet files holding
    records in Kafka's column layout (topic, partition, offset, key, value,
    timestamp, timestamp_type), which stands in for a broker in tests and
    backfills.
    """

    topic: str
    kind: str = "files"                     # "kafka" or "files"
    path: str | None = None                 # folder (or one file) for kind="files"
    bootstrap_servers: str | None = None
    security_protocol: str | None = None    # e.g. SASL_SSL
    sasl_mechanism: str | None = None       # e.g. PLAIN
    username: str | None = None
    password: str | None = None
    starting_offsets: str = "earliest"      # or "latest", or an ISO time
    max_offsets_per_trigger: int | None = None
    max_files_per_trigger: int | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def kafka_options(self) -> dict[str, str]:
        """Options of Spark's Kafka source and sink for this topic."""
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers or ""}
        if self.security_protocol:
            opts["kafka.security.protocol"] = self.security_protocol
        if self.sasl_mechanism:
            opts["kafka.sasl.mechanism"] = self.sasl_mechanism
        if self.username is not None:
            opts["kafka.sasl.jaas.config"] = (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f'username="{self.username}" password="{self.password}";')
        opts.update(self.extra)
        return opts


@dataclass(frozen=True)
class JdbcConfig:
    """A JDBC database; partitioning options split a scan across tasks."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver:
            opts["driver"] = self.driver
        opts.update(self.extra)
        return opts
