"""A wide-column keyed store (Cassandra) as the reading table, through its Spark connector.

Writing an existing primary key replaces the row there, so with keys derived from
log coordinates a replayed or retried batch rewrites the same rows.  Connection
settings (``spark.cassandra.connection.host``, port, credentials) come from the
session configuration, never from code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.schemas import TABLE_COLUMNS, TABLE_SCHEMA

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"
CASSANDRA_PROVIDER = "com.datastax.spark.connector.datasource.CassandraCatalog"
HOST_SETTING = "spark.cassandra.connection.host"


def cassandra_available(spark: SparkSession) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(CASSANDRA_PROVIDER)
        return True
    except Exception:
        return False


def require_store(spark: SparkSession) -> None:
    if not cassandra_available(spark):
        raise RuntimeError("The Cassandra connector is not on the classpath.")
    if not spark.conf.get(HOST_SETTING, None):
        raise RuntimeError(f"Set {HOST_SETTING} (and port and credentials) in the session configuration.")


def table_cql(keyspace: str, table: str, replication: int = 3) -> list[str]:
    """CQL that creates the keyspace and the reading table unless they exist (keyed on uuid)."""
    cql_types = {"string": "text", "int": "int"}
    cols = ", ".join(
        f"{f.name} {'uuid' if f.name == 'uuid' else cql_types[f.dataType.simpleString()]}" for f in TABLE_SCHEMA.fields
    )
    return [
        f"CREATE KEYSPACE IF NOT EXISTS {keyspace} WITH replication = "
        f"{{'class': 'SimpleStrategy', 'replication_factor': {replication}}}",
        f"CREATE TABLE IF NOT EXISTS {keyspace}.{table} ({cols}, PRIMARY KEY (uuid))",
    ]


def write_rows(rows: DataFrame, keyspace: str, table: str) -> None:
    """Upsert reading rows by primary key, columns matched by name."""
    require_store(rows.sparkSession)
    rows.select(*TABLE_COLUMNS).write.format(CASSANDRA_FORMAT).options(keyspace=keyspace, table=table) \
        .mode("append").save()


def read_rows(spark: SparkSession, keyspace: str, table: str) -> DataFrame:
    """Every stored row, the twelve columns in table order."""
    require_store(spark)
    return spark.read.format(CASSANDRA_FORMAT).options(keyspace=keyspace, table=table).load().select(*TABLE_COLUMNS)
