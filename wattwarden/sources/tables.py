"""The utility's stored Parquet tables, always read with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattwarden.sources import files
from wattwarden.sources.outputs import resolve_table_path


@dataclass(frozen=True)
class StoredTable:
    """A table's name and schema. It is stored in a data directory as ``<name>.parquet``, a file or a directory."""

    name: str
    schema: str

    @property
    def struct(self) -> StructType:
        """The DDL schema parsed into a ``StructType``."""
        return StructType.fromDDL(self.schema)

    def path_in(self, data_dir: str) -> str:
        """Return the path of this table under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from ``path``, which may be the ``<output>/<table>`` path of a job that updates it."""
        files.require(spark, path, f"{self.name} table")
        output, table = resolve_table_path(spark, path)
        return self.conform(
            output.read(table) if output.has(table) else spark.read.parquet(path), path
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        return spark.range(0).to(self.struct)

    def conform(self, df: DataFrame, path: str) -> DataFrame:
        """Cast ``df``, read from ``path``, to this table's schema. Raise ``ValueError`` if columns are missing."""
        if missing_columns := [
            name for name in self.struct.names if name not in df.columns
        ]:
            # Spark would fill missing columns with nulls, and a job would then silently process nothing.
            raise ValueError(
                f"{path} is no {self.name} table: it lacks {', '.join(missing_columns)}"
            )
        return df.to(self.struct)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data directory."""
        files.require(spark, self.path_in(data_dir), f"{self.name} table")
        return spark.read.schema(self.schema).parquet(self.path_in(data_dir))


# The raw live feed. Rows that share a reading_id are redeliveries, identical in every column.
READINGS = StoredTable(
    "meter_readings",
    "reading_id bigint, meter_id string, current_load string, status string, lat double, lng double, "
    "ts timestamp, received_at timestamp",
)
METERS = StoredTable(
    "meters",
    "meter_id string, current_load double, units double, bill_est bigint, status string, area string, "
    "city string, lat double, lng double, ts timestamp",
)
LOGS = StoredTable(
    "meter_logs",
    "log_id bigint, meter_id string, load_value double, status string, title string, description string, "
    "is_critical boolean, ts timestamp, ml_confidence int",
)
ALERTS = StoredTable(
    "alerts",
    "alert_id bigint, meter_id string, status string, alert_type string, title string, description string, "
    "is_read boolean, address string, location_text string, lat double, lng double, ts timestamp",
)
FAULTS = StoredTable(
    "faults",
    "fault_id bigint, meter_id string, ts timestamp, status string, fault_type string, description string, "
    "resolved_at timestamp, resolved_by string, consumer_ack boolean",
)
# User actions in the app. Rows that share an action_id are redeliveries, identical in every column.
ACTIONS = StoredTable(
    "app_actions",
    "action_id bigint, meter_id string, ts timestamp, kind string, alert_id bigint, report_text string",
)
STATEMENTS = StoredTable(
    "usage_history",
    "usage_id bigint, meter_id string, ts timestamp, month_name string, period_label string, units double, "
    "amount bigint, is_paid boolean, theft_risk string, confidence int",
)
REGISTER_READS = StoredTable(
    "register_reads", "meter_id string, ts timestamp, register_kwh double"
)
USERS = StoredTable(
    "app_users", "uid string, user_role string, meter_id string, admin_id string"
)
ZONES = StoredTable(
    "city_zones",
    "city string, id_prefix string, area string, lat_min double, lat_max double, lng_min double, "
    "lng_max double",
)
GRID_METRICS = StoredTable(
    "grid_metrics", "doc_id string, total_revenue double, last_month_eff int"
)
