"""The star schema as Parquet folders, published all or nothing.

Layout under a warehouse root:

    dim_location/version=<v>/  dim_property_type/version=<v>/
    dim_listing/url_bucket=<n>/version=<v>/
    fact_price_history/observed_month=yyyy-MM/version=<v>/
    _drops/first_id=<n>/attempt=<v>/  the clean rows of one load
    _loads/                 one row per drop: loaded or failed, why, and the
                            versions that make up the warehouse since then

A load never touches published files.  It writes new versions: of the two small
dimensions, of the listing buckets that its URLs fall into, and of the fact months
that its dates lie in.  Then it appends one row to the load log, and only that makes
them current.  A crash at any moment before leaves the warehouse as it was.  Older
versions stay readable for queries that are still running; delete them when none
is.  One loader at a time may write to a warehouse."""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.operators.warehouse import fact_month, next_free_id
from estatelens.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES

FACT = "fact_price_history"
# The month of facts without a date, which only a damaged warehouse has.
NO_MONTH = "none"

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("clean_rows", T.LongType()),
        T.StructField("processed", T.LongType()),
        T.StructField("run_ts", T.TimestampType()),
    ]
)
# The clean rows of a load as written.
CLEAN_ROWS_SCHEMA = (
    "batch_id int, source_listing_id string, source_url string, title string, city string, district string, "
    "property_type string, listing_date date, price_egp decimal(14,2), area_sqm decimal(10,2), "
    "price_per_sqm decimal(14,2), bedrooms int, bathrooms int, row_no long"
)
# The same with the two parts of their folder's name.
LOADED_ROWS_SCHEMA = f"{CLEAN_ROWS_SCHEMA}, first_id long, attempt string"
# What a log row adds about the warehouse: its place in the log, the current version
# of each table or part of one, the next id that is free, and the number of buckets.
_STATE_FIELDS = [
    T.StructField("position", T.LongType()),
    T.StructField("versions", T.MapType(T.StringType(), T.StringType())),
    T.StructField("next_id", T.LongType()),
    T.StructField("listing_buckets", T.IntegerType()),
]
# The folder of the clean rows that were loaded, for taking a drop back out.
_LOG_FILE_SCHEMA = T.StructType(LOAD_LOG_SCHEMA.fields + [T.StructField("clean", T.StringType())] + _STATE_FIELDS)


def _versions_of(parts: dict[str, list[str]], version: str) -> dict[str, str]:
    return dict.fromkeys([*parts, *[f"{table}/{name}" for table, names in parts.items() for name in names]], version)


class WarehouseStore:
    """Reads and publishes the four warehouse tables under `root`.

    `listing_buckets` counts for a new warehouse only; an existing one keeps its
    own number.  Choose it so that a bucket is a few hundred megabytes."""

    def __init__(self, spark: SparkSession, root: str, listing_buckets: int = 4):
        self.spark = spark
        self.root = root.rstrip("/")
        # The log is read once per store object and then kept up to date.
        self._position = 0
        self._versions: dict[str, str] | None = None
        self._next_id = 1
        self._buckets = listing_buckets
        self._done: set[int] = set()

    def _state(self) -> dict[str, str]:
        """The current version by table name, and by table/part for the parts
        of the listings and facts."""
        if self._versions is None:
            # An empty entry makes sure that the log of a new warehouse exists.
            self.spark.createDataFrame([], _LOG_FILE_SCHEMA).write.mode("append").parquet(f"{self.root}/_loads")
            self._versions = {}
            log = self._log()
            self._done = {r[0] for r in log.where("batch_id IS NOT NULL").select("batch_id").distinct().collect()}
            last = log.agg(F.max_by(F.struct(*[f.name for f in _STATE_FIELDS]), "position")).first()[0]
            if last is not None:
                self._position, self._versions, self._next_id, self._buckets = last
        return self._versions

    @property
    def next_id(self) -> int:
        """An id that no table uses yet, nor any larger one."""
        self._state()
        return self._next_id

    def exists(self, table: str) -> bool:
        return table in self._state()

    def listing_bucket(self) -> Column:
        """The bucket of a listing, from the column source_url."""
        self._state()
        return F.pmod(F.xxhash64("source_url"), F.lit(self._buckets)).cast("string")

    def _part(self, table: str) -> tuple[str, Column] | None:
        """The folder name and value of the part that a row belongs to."""
        if table == "dim_listing":
            return "url_bucket", self.listing_bucket()
        if table == FACT:
            return "observed_month", F.coalesce(fact_month(), F.lit(NO_MONTH))
        return None

    def _folders(self, table: str, parts: list[str] | None = None) -> list[str]:
        versions, part, base = self._state(), self._part(table), f"{self.root}/{table}"
        if part is None:
            return [f"{base}/version={versions[table]}"]
        keys = sorted(key for key in versions if key.startswith(f"{table}/"))
        found = [
            f"{base}/{part[0]}={key.split('/')[1]}/version={versions[key]}"
            for key in keys
            if parts is None or key.split("/")[1] in parts
        ]
        return found or [f"{base}/empty"]

    def read(self, table: str, parts: list[str] | None = None) -> DataFrame:
        """The current rows of a table.  Of the facts only those of some months
        (yyyy-MM), and of the listings those of some buckets, if `parts` names
        them; no other folder is then read."""
        return self.spark.read.schema(WAREHOUSE_SCHEMAS[table]).parquet(*self._folders(table, parts))

    def read_version(self, version: str, parts: dict[str, list[str]]) -> dict[str, DataFrame]:
        """Tables as written by `write_version`, whether published or not."""
        found = {}
        for table, names in parts.items():
            part, base = self._part(table), f"{self.root}/{table}"
            inner = [f"{part[0]}={name}/" for name in names] if part else [""]
            folders = [f"{base}/{folder}version={version}" for folder in inner] or [f"{base}/empty"]
            found[table] = self.spark.read.schema(WAREHOUSE_SCHEMAS[table]).parquet(*folders)
        return found

    def written_columns(self, table: str) -> T.StructType:
        """The columns that the table's files have."""
        return self.spark.read.parquet(*self._folders(table)).schema

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in WAREHOUSE_TABLES}

    def write_version(self, tables: dict[str, DataFrame]) -> tuple[str, dict[str, list[str]]]:
        """Write new versions of tables, without making them current.  Returns
        the version and the parts written of each table."""
        version = uuid.uuid4().hex
        # The tables are independent, so their write jobs run concurrently.
        with ThreadPoolExecutor(max_workers=len(tables) or 1) as pool:
            parts = pool.map(lambda t: self._write(t, tables[t], version), tables)
            return version, dict(zip(tables, parts))

    def _write(self, table: str, rows: DataFrame, version: str) -> list[str]:
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in WAREHOUSE_SCHEMAS[table].fields])
        part, base = self._part(table), f"{self.root}/{table}"
        if part is None:
            rows.write.parquet(f"{base}/version={version}")
            return []
        # Rows of a part are brought together, so that it has few files; a part
        # that is too large for one task is split again.
        rows = rows.withColumns({part[0]: part[1], "version": F.lit(version)})
        rows.hint("rebalance", part[0]).write.mode("append").partitionBy(part[0], "version").parquet(base)
        # A part without rows has no folder, so the folders tell the parts.
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{part[0]}=*/version={version}")
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(f.getPath().getParent().getName().split("=", 1)[1] for f in files.globStatus(pattern))

    def publish(
        self, version: str, parts: dict[str, list[str]], next_id: int, *log_rows: dict,
        rewritten: dict[str, list[str]] | None = None,
    ) -> None:
        """Make a written version current, by one write to the load log.  `parts`
        names the written tables and, of the listings and facts, their parts;
        `rewritten` names all parts that it replaces, if some may be empty now."""
        emptied = _versions_of(rewritten or {}, version)
        kept = {key: v for key, v in self._state().items() if key not in emptied}
        self.record(*log_rows, versions=kept | _versions_of(parts, version), next_id=next_id)

    def create_missing(self) -> list[str]:
        """Create each absent table empty, with its fixed schema; existing
        tables keep their rows.  Returns the tables created."""
        absent = [t for t in WAREHOUSE_TABLES if not self.exists(t)]
        if absent:
            self.initialize_from({t: self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[t]) for t in absent})
        return absent

    def initialize_from(
        self,
        tables: dict[str, DataFrame],
        status: str = "created",
        check: Callable[[dict[str, DataFrame]], None] | None = None,
    ) -> None:
        """Take over whole tables, e.g. a snapshot, in place of the current ones.
        `check` sees them as written and can still raise an error."""
        version, parts = self.write_version(tables)
        for table in tables:
            if self._part(table):
                empty = self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[table])
                empty.write.mode("ignore").parquet(f"{self.root}/{table}/empty")
        written = self.read_version(version, parts)
        if check:
            check(written)
        kept = {key: v for key, v in self._state().items() if key.split("/")[0] not in tables}
        next_id = max(self.next_id, next_free_id(written))
        self.record({"status": status}, versions=kept | _versions_of(parts, version), next_id=next_id)

    # ---- load log -------------------------------------------------------
    def record(self, *rows: dict, versions: dict[str, str] | None = None, next_id: int | None = None) -> None:
        """Append rows to the load log, all or none; without `versions`, the
        warehouse stays as it is."""
        state = {
            "run_ts": datetime.datetime.now(datetime.timezone.utc),
            "versions": self._state() if versions is None else versions,
            "next_id": next_id or self.next_id,
            "position": self._position + 1,
            "listing_buckets": self._buckets,
        }
        lines = [tuple((state | row).get(f.name) for f in _LOG_FILE_SCHEMA) for row in rows]
        # One slice: Spark starts a Python step for each.
        df = self.spark.createDataFrame(self.spark.sparkContext.parallelize(lines, 1), _LOG_FILE_SCHEMA)
        df.write.mode("append").parquet(f"{self.root}/_loads")
        self._position, self._versions, self._next_id = state["position"], state["versions"], state["next_id"]
        self._done |= {row["batch_id"] for row in rows if row.get("batch_id") is not None}

    def entries(self) -> list[Row]:
        """The load log in order: position, status, batch_id, and the folder of
        the clean rows that a load took in (`clean`)."""
        self._state()
        return self._log().select("position", "status", "batch_id", "clean").orderBy("position", "batch_id").collect()

    def before(self, position: int) -> WarehouseStore:
        """The warehouse as it was before an entry of the log, for reading."""
        self._state()
        earlier = WarehouseStore(self.spark, self.root)
        state = self._log().where(F.col("position") < position).agg(
            F.max_by(F.struct(*[f.name for f in _STATE_FIELDS]), "position")
        ).first()[0]
        earlier._position, earlier._versions, earlier._next_id, earlier._buckets = state
        return earlier

    def after(self, version: str, parts: dict[str, list[str]]) -> WarehouseStore:
        """The warehouse as it will be once a written version is published, for
        merging the next load."""
        later = WarehouseStore(self.spark, self.root)
        later._versions = self._state() | _versions_of(parts, version)
        later._position, later._next_id, later._buckets = self._position, self._next_id, self._buckets
        return later

    def clean_rows(self, folders: list[str]) -> DataFrame:
        """The clean rows of loads.  new_id numbers them in the order in which they
        count, over all loads; attempt is the last part of the load's folder name."""
        rows = self.spark.read.option("basePath", f"{self.root}/_drops").schema(LOADED_ROWS_SCHEMA).parquet(*folders)
        return rows.withColumn("new_id", F.col("first_id") + F.col("row_no"))

    def _log(self) -> DataFrame:
        return self.spark.read.schema(_LOG_FILE_SCHEMA).parquet(f"{self.root}/_loads")

    def load_log(self) -> DataFrame:
        """One row for every load of a drop."""
        self._state()
        return self._log().where("batch_id IS NOT NULL").select(*LOAD_LOG_SCHEMA.names)

    def done_batches(self) -> set[int]:
        """Drops already loaded or rejected (a restart skips them)."""
        self._state()
        return set(self._done)
