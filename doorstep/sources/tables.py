"""Input table definitions. Schemas are declared, never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from doorstep.sources import hadoop
from doorstep.sources.scratch import make_scratch_path

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
# All source data uses one time zone, so timestamps are timezone-naive and unaffected by the session time zone.
TIME = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet`` inside a data directory."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        return bool(hadoop.find(spark, data_dir, f"{self.name}.parquet"))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 1_000
    ) -> DataFrame:
        """Read the table as a file stream with at most ``files_per_batch`` files per micro-batch."""
        # The file stream source rejects a path to a single file but accepts a glob that matches it.
        pattern = f"{hadoop.escape_glob(data_dir)}/{{{self.name}.parquet}}"
        return (
            spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(pattern)
        )

    def backlog(
        self, spark: SparkSession, data_dir: str, num_batches: int = 3
    ) -> DataFrame:
        """Stream existing data in about ``num_batches`` micro-batches, so an interrupted backfill keeps its progress.

        Micro-batches read whole files, so a single-file table is first snapshotted into several smaller files.
        """
        df = self.read(spark, data_dir)
        if len(df.inputFiles()) == 1:
            data_dir = make_scratch_path(spark, "backlog")
            rows_per_file = df.count() // num_batches + 1
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                f"{data_dir}/{self.name}.parquet"
            )
        return self.stream(
            spark,
            data_dir,
            max(1, len(self.read(spark, data_dir).inputFiles()) // num_batches),
        )


def _table(name: str, /, **columns: DataType) -> Table:
    return Table(
        name,
        StructType(
            [StructField(column, data_type) for column, data_type in columns.items()]
        ),
    )


ORDERS = _table(
    "placed_orders",
    order_id=TEXT,
    user_id=TEXT,
    order_date=TIME,
    city_tier=TEXT,
    pincode=INT,
    order_value_inr=BIGINT,
    cart_value=BIGINT,
    discount_amount=BIGINT,
    shipping_fee=BIGINT,
    item_category=TEXT,
    payment_method=TEXT,
    time_of_day=TEXT,
    device_os=TEXT,
    app_version=TEXT,
    seller_type=TEXT,
    warehouse_zone=TEXT,
    delivery_distance_km=DOUBLE,
    delivery_attempts=INT,
    user_tenure_days=INT,
    historical_orders=BIGINT,
    historical_rto_count=BIGINT,
    historical_rto_rate=DOUBLE,
    customer_lifetime_value=BIGINT,
    previous_cod_orders=BIGINT,
    previous_cod_rtos=BIGINT,
    is_first_order=BOOLEAN,
    new_vs_returning_user=TEXT,
    rto_status=BOOLEAN,
)

EXPORT_LINES = _table("order_csv_lines", line_id=BIGINT, file_name=TEXT, raw_line=TEXT)

SCORES = _table(
    "order_scores",
    order_id=TEXT,
    model_version=TEXT,
    live_score=DOUBLE,
    shadow_probability=DOUBLE,
)

PROFILES = _table(
    "shopper_profiles",
    user_id=TEXT,
    user_tenure_days=INT,
    historical_orders=BIGINT,
    historical_rto_count=BIGINT,
    customer_lifetime_value=BIGINT,
    previous_cod_orders=BIGINT,
    previous_cod_rtos=BIGINT,
)

REQUESTS = _table(
    "checkout_requests",
    order_session_id=TEXT,
    user_id=TEXT,
    device_id=TEXT,
    requested_at=TIME,
    city_tier=TEXT,
    item_category=TEXT,
    order_value_inr=BIGINT,
    default_payment_method=TEXT,
    app_version=TEXT,
)

EVENTS = _table(
    "checkout_events",
    event_id=BIGINT,
    event_name=TEXT,
    event_time=TIME,
    received_at=TIME,
    order_session_id=TEXT,
    user_id=TEXT,
    risk_score=DOUBLE,
    risk_band=TEXT,
    experiment_variant=TEXT,
    payload=TEXT,
)

TICKETS = _table(
    "support_tickets",
    ticket_id=BIGINT,
    user_id=TEXT,
    opened_at=TIME,
    topic=TEXT,
    message_text=TEXT,
)

REVIEWED_MESSAGES = _table(
    "reviewed_messages",
    message_id=BIGINT,
    channel=TEXT,
    message_text=TEXT,
    compares_fees=BOOLEAN,
)

SIGNALS = _table(
    "app_signals",
    signal_id=BIGINT,
    user_id=TEXT,
    signal_time=TIME,
    signal_type=TEXT,
    rating_value=INT,
)

BAND_CALENDAR = _table(
    "band_calendar",
    period_id=BIGINT,
    period_name=TEXT,
    valid_from=TIME,
    valid_to=TIME,
    low_max=DOUBLE,
    medium_max=DOUBLE,
    high_max=DOUBLE,
)

RETURN_REASONS = _table("return_reasons", rto_reason_code=TEXT, cause=TEXT)

ALL_TABLES = (
    ORDERS,
    EXPORT_LINES,
    SCORES,
    PROFILES,
    REQUESTS,
    EVENTS,
    TICKETS,
    REVIEWED_MESSAGES,
    SIGNALS,
    BAND_CALENDAR,
    RETURN_REASONS,
)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table found in ``data_dir`` as a temporary view of the same name for SQL queries."""
    for table in ALL_TABLES:
        if table.exists(spark, data_dir):
            table.read(spark, data_dir).createOrReplaceTempView(table.name)
