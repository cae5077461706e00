"""Loading drops into the warehouse: one drop, the daily run, and a replay
of every drop in order.

Each load validates the drop eagerly, merges it (`operators.warehouse`),
writes new versions of the tables, checks them, and only then publishes.  The load log under
the warehouse root records every drop, so a restarted replay resumes after
the last recorded drop, and reloading a drop is harmless (it only moves
`updated_at`).
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from estatelens.operators.extract import cards, extract_listings
from estatelens.operators.normalize import (
    DropValidationError,
    normalize_listing_drops,
    require_columns,
    url_missing,
)
from estatelens.operators.repair import repair_tables
from estatelens.operators.warehouse import (
    cast_for_storage,
    check_constraints,
    fact_month,
    merge_rows,
    new_violations,
    oversized,
    with_listing_ids,
)
from estatelens.schemas import RAW_LISTING_COLUMNS
from estatelens.session import work_folder
from estatelens.sources.csv import read_clean_listing_csv
from estatelens.sources.warehouse import CLEAN_ROWS_SCHEMA, FACT, WarehouseStore


class QualityGateError(RuntimeError):
    """Raised when a load processed no listing."""


class LoadRefusedError(QualityGateError):
    """Raised when rows can't be loaded; the warehouse is then as before."""

    def __init__(self, reason: str, rows: int = 0):
        super().__init__(reason)
        self.rows = rows


def run_timestamp(batch_id: int, at: str = "03:15:00") -> str:
    """The run time of a drop: its day at `at` UTC (with an explicit
    offset, so it means the same instant in any session time zone)."""
    d = str(batch_id)
    return f"{d[:4]}-{d[4:6]}-{d[6:]} {at}+00:00"


@dataclass
class LoadResult:
    batch_id: int
    status: str
    reason: str | None
    raw_rows: int
    clean_rows: int
    processed: int
    changes: str | None = None
    clean: str | None = None  # the folder of the clean rows that were loaded

    def fact_changes(self, spark: SparkSession) -> DataFrame:
        """Fact rows the load inserted or updated (none for a failed load)."""
        if self.changes is None:
            return spark.createDataFrame([], FACT_CHANGES_SCHEMA)
        return spark.read.parquet(f"{self.changes}/facts")

    def listing_changes(self, spark: SparkSession) -> DataFrame:
        """Listings the load inserted or matched (none for a failed load)."""
        if self.changes is None:
            return spark.createDataFrame(
                [], "listing_id bigint, inserted boolean, dims_changed boolean"
            )
        return spark.read.parquet(f"{self.changes}/listings")


FACT_CHANGES_SCHEMA = (
    "price_history_id bigint, listing_id bigint, observed_date date, "
    "price_egp decimal(14,2), price_per_sqm decimal(14,2), action string"
)


def _check_drop(raw_drop: DataFrame) -> tuple[int, int]:
    """Row count and missing-URL count of a drop, in one job."""
    require_columns(raw_drop)
    row = raw_drop.agg(F.count(F.lit(1)), F.count_if(url_missing())).first()
    return int(row[0]), int(row[1])


def _is_overflow(exc: PySparkException) -> bool:
    """Whether a job failed because of the drop's own values; all other errors
    may pass on the next try, so they aren't recorded against the drop."""
    return any(sign in str(exc) for sign in ("OUT_OF_RANGE", "OVERFLOW"))


def load_drop(
    store: WarehouseStore,
    raw_drop: DataFrame,
    batch_id: int,
    run_ts: str | None = None,
    raise_on_failure: bool = True,
    keep_changes: bool = False,
) -> LoadResult:
    """Validate, merge, write, check and publish one drop.

    With `keep_changes`, the touched fact rows and listings are kept beside the
    drop's clean rows (see LoadResult.fact_changes)."""
    run_ts = run_ts or run_timestamp(batch_id)
    raw_rows = 0

    def failed(reason: str, clean_rows: int = 0, exc: Exception | None = None) -> LoadResult:
        result = LoadResult(batch_id, "failed", reason, raw_rows, clean_rows, 0)
        store.record(_log_row(result, run_ts))
        if raise_on_failure and exc is not None:
            raise exc
        return result

    try:
        raw_rows, missing_urls = _check_drop(raw_drop)
    except DropValidationError as exc:
        return failed(str(exc), exc=exc)
    if missing_urls:
        exc = DropValidationError(f"drop {batch_id}: {missing_urls} rows without a URL")
        return failed(str(exc), exc=exc)
    clean = normalize_listing_drops(raw_drop, validate=False)
    try:
        loaded = _load_rows(store, clean, run_ts, keep_changes=keep_changes)
    except LoadRefusedError as exc:
        return failed(str(exc), exc.rows, exc)
    result = LoadResult(
        batch_id, "loaded", None, raw_rows, loaded.rows, loaded.rows,
        f"{loaded.folder}-changes" if keep_changes else None, loaded.folder,
    )
    store.publish(loaded.version, loaded.parts, loaded.next_id, _log_row(result, run_ts))
    return result


@dataclass
class _WrittenLoad:
    """A merge that is written and checked, but not yet current."""

    version: str
    parts: dict[str, list[str]]
    next_id: int
    rows: int
    folder: str  # of the clean rows


def _load_rows(
    store: WarehouseStore, clean: DataFrame, run_ts: str, repeated: bool = False, keep_changes: bool = False
) -> _WrittenLoad:
    """Merge clean rows and write new versions of what they touch.  Raises
    LoadRefusedError, with the warehouse as it was, when nothing is left to load
    or the result would break a rule that held before.

    With `repeated`, a URL may have several rows; they count in the order of the
    column row_no."""
    first_id = store.next_id
    folder = f"{store.root}/_drops/first_id={first_id}/attempt={uuid.uuid4().hex}"
    stored = cast_for_storage(clean, *(["row_no"] if repeated else []))
    if not repeated:
        stored = stored.withColumn("row_no", F.monotonically_increasing_id())
    try:
        # Written once and read back, so that the row numbers stay as they are.
        stored.write.parquet(folder)
    except PySparkException as exc:
        if not _is_overflow(exc):
            raise
        raise LoadRefusedError("a value is too large for its column") from exc
    written = store.spark.read.schema(CLEAN_ROWS_SCHEMA).parquet(folder)
    touched = written.agg(*_touched(store)).first()
    return _merge_written(store, folder, first_id, touched, run_ts, repeated, keep_changes)


def _touched(store: WarehouseStore) -> list[Column]:
    """What a load needs to know about its written clean rows, as aggregates."""
    required = ("source_url", "title", "city", "district", "property_type", "listing_date", "price_egp")
    incomplete = F.greatest(*[F.col(c).isNull() for c in required])
    return [
        F.collect_set(fact_month("listing_date")).alias("months"),
        F.collect_set(store.listing_bucket()).alias("buckets"),
        F.count("*").alias("n_rows"),
        F.min("row_no").alias("low"),
        F.max("row_no").alias("top"),
        F.count_if(incomplete).alias("incomplete"),
    ]


def _merge_written(
    store: WarehouseStore, folder: str, first_id: int, touched: Row, run_ts: str,
    repeated: bool = False, keep_changes: bool = False,
) -> _WrittenLoad:
    """Merge the clean rows written to `folder` and check the result."""
    loaded, check = _write_merge(store, folder, first_id, touched, run_ts, repeated, keep_changes)
    check()
    return loaded


def _write_merge(
    store: WarehouseStore, folder: str, first_id: int, touched: Row, run_ts: str,
    repeated: bool = False, keep_changes: bool = False,
) -> tuple[_WrittenLoad, Callable[[], None]]:
    """Merge the clean rows written to `folder`, of which `touched` tells the
    aggregates of `_touched`.  A row's new id is first_id + row_no.  The returned
    function checks what was written; without that it must not be published."""
    if not touched.n_rows:
        raise LoadRefusedError("nothing to load")
    if touched.incomplete:
        raise LoadRefusedError(f"{touched.incomplete} rows lack a required value", touched.n_rows)
    loaded_at = F.lit(run_ts).cast("timestamp")
    written = store.spark.read.schema(CLEAN_ROWS_SCHEMA).parquet(folder)
    # The load's time and first id become columns here, so that the merge's code
    # is the same for every drop and Spark compiles it once.
    rows = written.withColumns({"new_id": F.lit(first_id) + F.col("row_no"), "loaded_at": loaded_at})
    if repeated:
        rows = rows.join(rows.groupBy("source_url").agg(F.min("new_id").alias("url_id")), "source_url")
    else:
        rows = rows.withColumn("url_id", F.col("new_id"))
    rows = with_listing_ids(rows, store.read("dim_listing", touched.buckets)).persist()
    parts = {"dim_location": [], "dim_property_type": [], "dim_listing": touched.buckets, FACT: touched.months}
    try:
        merged = merge_rows({t: store.read(t, names) for t, names in parts.items()}, rows, repeated)
        version, parts = store.write_version(merged.tables)
        if keep_changes:
            merged.fact_changes.write.parquet(f"{folder}-changes/facts")
            merged.listing_changes.write.parquet(f"{folder}-changes/listings")
    finally:
        rows.unpersist()
    written = store.read_version(version, parts)
    return _WrittenLoad(version, parts, first_id + touched.top + 1, touched.n_rows, folder), lambda: (
        refuse_new_violations(written, first_id + touched.low, loaded_at, touched.n_rows)
    )


def refuse_new_violations(written: dict[str, DataFrame], first_id: int, loaded_at: Column, n_rows: int = 0) -> None:
    """Raise LoadRefusedError if written tables break a rule that held before."""
    broken = new_violations(written, first_id, loaded_at).collect()
    if broken:
        rules = ", ".join(f"{r.table_name} {r.check_name} ({r.violations})" for r in broken)
        raise LoadRefusedError(f"the load would break rules: {rules}", n_rows)


def load_clean_csv(store: WarehouseStore, path: str, run_ts: str, multi_line: bool = True) -> int:
    """Load headered CSV files of clean listings (see `load_clean_listings`),
    files by name and rows as they stand in them."""
    return load_clean_listings(store, read_clean_listing_csv(store.spark, path, multi_line, "row_no"), run_ts)


def load_clean_listings(store: WarehouseStore, clean: DataFrame, run_ts: str) -> int:
    """Load clean listings as one batch, such as a backfill or an export from
    elsewhere, and return the number of rows processed.

    clean has the clean listing columns and row_no: unique numbers from 0 that
    give the order of the rows.  Nothing is cleaned or left out; where a URL is
    repeated, the result is as if its rows had been loaded one after another.
    All tables change or, when the load is refused, none."""
    store.create_missing()
    loaded = _load_rows(store, clean, run_ts, repeated=True)
    entry = {
        "status": "loaded", "processed": loaded.rows, "clean": loaded.folder,
        "run_ts": datetime.datetime.fromisoformat(run_ts),
    }
    store.publish(loaded.version, loaded.parts, loaded.next_id, entry)
    return loaded.rows


def repair_warehouse(store: WarehouseStore) -> DataFrame:
    """Bring a warehouse that breaks its unique and foreign-key rules back in
    line (see `operators.repair`).  Returns the observations that could not be
    kept, each with the reason; they are stored beside the warehouse.

    The repaired tables become current together, and only if they break no rule
    at all.  Repairing them again changes nothing."""
    repaired = repair_tables(store.tables(), store.next_id)
    quarantine = f"{store.root}/_quarantine/{uuid.uuid4().hex}"
    repaired.quarantined.write.parquet(quarantine)

    def check(tables: dict[str, DataFrame]) -> None:
        broken = check_constraints(tables).where("violations > 0").collect()
        if broken:
            rules = ", ".join(f"{r.table_name} {r.check_name} ({r.violations})" for r in broken)
            raise LoadRefusedError(f"the repaired tables still break rules: {rules}")

    store.initialize_from(repaired.tables, "repaired", check)
    return store.spark.read.schema(repaired.quarantined.schema).parquet(quarantine)


def _log_row(result: LoadResult, run_ts: str) -> dict:
    return {
        "batch_id": result.batch_id,
        "status": result.status,
        "reason": result.reason,
        "raw_rows": result.raw_rows,
        "clean_rows": result.clean_rows,
        "processed": result.processed,
        "clean": result.clean,
        "run_ts": datetime.datetime.fromisoformat(run_ts),
    }


def run_daily(
    store: WarehouseStore, raw_drop: DataFrame, batch_id: int, raise_on_failure: bool = True
) -> LoadResult:
    """The daily run: create absent tables, land the raw drop beside the
    warehouse, and load what was landed.  Raises when the drop is rejected or no
    listing was loaded, or returns that outcome; the tables are then as before."""
    store.create_missing()
    present = [c for c in RAW_LISTING_COLUMNS if c in raw_drop.columns]
    landed = f"{store.root}/_raw/{batch_id}-{uuid.uuid4().hex}"
    raw = raw_drop.select("ingest_seq", *[F.col(c).cast("string").alias(c) for c in present])
    raw.write.parquet(landed)
    drop = store.spark.read.schema(raw.schema).parquet(landed).withColumn("batch_id", F.lit(batch_id).cast("int"))
    return load_drop(store, drop, batch_id, raise_on_failure=raise_on_failure)


def load_fetched_pages(store: WarehouseStore, pages: DataFrame) -> list[LoadResult]:
    """From fetched result pages to the warehouse: the listings shown on each
    day (in UTC) are one daily run, in the order of days.

    A day that fails or has no clean listing changes nothing and is recorded with
    the reason; the next one goes on.  Repeating the latest day changes only
    audit times."""
    store.create_missing()
    found = extract_listings(pages, cards(pages))
    order = F.struct("start_idx", "page_number", "card_idx").alias("ingest_seq")
    day = F.date_format("listing_date", "yyyyMMdd").cast("int").alias("batch_id")
    extracted = work_folder(store.spark, "extracted")
    raw = found.select(order, *[F.col(c).cast("string").alias(c) for c in RAW_LISTING_COLUMNS], day)
    raw.write.partitionBy("batch_id").parquet(extracted)
    rows = store.spark.read.schema(raw.schema).parquet(extracted)
    days = sorted(r[0] for r in rows.select("batch_id").distinct().collect())

    def land(batch_id: int) -> str:
        landed = f"{store.root}/_raw/{batch_id}-{uuid.uuid4().hex}"
        rows.where(F.col("batch_id") == batch_id).write.parquet(landed)
        return landed

    # The days are independent until they are merged, so they land concurrently.
    with ThreadPoolExecutor(max_workers=8) as pool:
        landed = list(pool.map(land, days))
    return _load_in_order(store, store.spark.read.schema(raw.schema).parquet(*landed), days) if days else []


def replay_drops(
    store: WarehouseStore, raw: DataFrame, batch_ids: list[int] | None = None
) -> list[LoadResult]:
    """Load every drop in ascending batch order, one at a time, skipping
    drops the load log already holds (a restart resumes) and going on past
    drops that fail validation."""
    if batch_ids is None:
        batch_ids = sorted(r[0] for r in raw.select("batch_id").distinct().collect())
    done = store.done_batches()
    pending = [batch_id for batch_id in batch_ids if batch_id not in done]
    return _load_in_order(store, raw.where(F.col("batch_id").isin(pending)), pending)


def _load_in_order(store: WarehouseStore, raw: DataFrame, batch_ids: list[int]) -> list[LoadResult]:
    """Load the drops of `raw` one after another, each with its own new version of
    the tables.  Only the merges depend on each other, so all drops are validated,
    cleaned and written beside the warehouse before the first one is merged.  While a
    merged drop is checked, the next one is already merged on top of it; if the check
    refuses the drop, the next one is merged again without it."""
    if not batch_ids:
        return []
    try:
        require_columns(raw)
    except DropValidationError:
        drops = [(b, raw.where(F.col("batch_id") == b)) for b in batch_ids]
        return [load_drop(store, drop, b, raise_on_failure=False) for b, drop in drops]
    checked, clean = _clean_drops(store, raw, batch_ids)
    first_id, attempt = store.next_id, uuid.uuid4().hex
    good = [r.batch_id for r in checked if r.status == "loaded"]
    touched = {}
    if good:
        # Every drop gets a folder of its own, and ids above those of earlier drops.
        names = {"first_id": F.lit(first_id), "attempt": F.concat(F.lit(f"{attempt}-"), F.col("batch_id"))}
        ordered = cast_for_storage(_in_load_order(clean, good), "row_no").withColumns(names)
        ordered.write.mode("append").partitionBy(*names).parquet(f"{store.root}/_drops")
        folders = {b: f"{store.root}/_drops/first_id={first_id}/attempt={attempt}-{b}" for b in good}
        written = store.spark.read.schema(CLEAN_ROWS_SCHEMA).parquet(*folders.values())
        touched = {r.batch_id: r for r in written.groupBy("batch_id").agg(*_touched(store)).collect()}
    in_check = None  # the last merged drop, its written load and the check

    def settle() -> bool:
        """Publish the drop that is being checked, or record why it is refused."""
        nonlocal in_check
        if in_check is None:
            return True
        result, loaded, check = in_check
        in_check = None
        try:
            check.result()
        except LoadRefusedError as exc:
            refuse(result, exc)
            return False
        result.clean = loaded.folder
        store.publish(loaded.version, loaded.parts, loaded.next_id, _log_row(result, run_timestamp(result.batch_id)))
        return True

    def refuse(result: LoadResult, exc: LoadRefusedError) -> None:
        result.status, result.reason, result.clean_rows, result.processed = "failed", str(exc), exc.rows, 0
        store.record(_log_row(result, run_timestamp(result.batch_id)))

    def merge(current: WarehouseStore, batch_id: int) -> tuple[_WrittenLoad, Callable[[], None]]:
        return _write_merge(current, folders[batch_id], first_id, touched[batch_id], run_timestamp(batch_id))

    with ThreadPoolExecutor(max_workers=1) as pool:
        for result in checked:
            if result.status != "loaded":
                settle()
                result.clean_rows = 0
                store.record(_log_row(result, run_timestamp(result.batch_id)))
                continue
            try:
                loaded, check = merge(store.after(in_check[1].version, in_check[1].parts) if in_check else store, result.batch_id)
                if not settle():
                    loaded, check = merge(store, result.batch_id)
            except LoadRefusedError as exc:
                settle()
                refuse(result, exc)
                continue
            in_check = result, loaded, pool.submit(check)
        settle()
    return checked


def _in_load_order(clean: DataFrame, batch_ids: list[int]) -> DataFrame:
    """Clean rows of some drops, numbered by `row_no` in the order of drops."""
    ordered = clean.where(F.col("batch_id").isin(batch_ids)).orderBy("batch_id", "source_url")
    return ordered.withColumn("row_no", F.monotonically_increasing_id())


def _clean_drops(
    store: WarehouseStore, raw: DataFrame, batch_ids: list[int] | None = None
) -> tuple[list[LoadResult], DataFrame]:
    """Validate and clean all drops of `raw` together.  Returns what is to become of
    each drop, in the order of `batch_ids` or else of their ids, and the clean rows."""
    drops = raw.groupBy("batch_id").agg(F.count("*").alias("raw_rows"), F.count_if(url_missing()).alias("missing")).collect()
    folder = work_folder(store.spark, "backlog")
    rows = normalize_listing_drops(raw)
    rows.write.parquet(folder)
    clean = store.spark.read.schema(rows.schema).parquet(folder)
    sizes = clean.groupBy("batch_id").agg(F.count("*").alias("n"), F.count_if(oversized()).alias("oversized"))
    found = {r.batch_id: r for r in sizes.collect()}
    counts = {r.batch_id: (r.raw_rows, r.missing) for r in drops}
    results = []
    for batch_id in sorted(counts) if batch_ids is None else batch_ids:
        (raw_rows, missing), size, reason = counts.get(batch_id, (0, 0)), found.get(batch_id), None
        if missing:
            reason = f"drop {batch_id}: {missing} rows without a URL"
        elif size is None:
            reason = "nothing to load"
        elif size.oversized:
            reason = "a value is too large for its column"
        n = size.n if size else 0
        status = "failed" if reason else "loaded"
        results.append(LoadResult(batch_id, status, reason, raw_rows, n, 0 if reason else n))
    return results, clean


def load_backlog(store: WarehouseStore, raw: DataFrame) -> list[LoadResult]:
    """Load all drops that the load log doesn't hold yet in one merge, such as
    after a long outage.

    The tables end up as if the drops had been loaded one at a time in batch order
    (see `replay_drops`), but for ids and audit times: the latest drop's run time
    counts for all.  Drops that fail are recorded with the reason and left out."""
    require_columns(raw)
    done = store.done_batches()
    pending = raw.where(~F.col("batch_id").isin(*done)) if done else raw
    results, clean = _clean_drops(store, pending)
    good = [r for r in results if r.status == "loaded"]
    if not good:
        if results:
            store.record(*[_log_row(r, run_timestamp(r.batch_id)) for r in results])
        return results
    ordered = _in_load_order(clean, [r.batch_id for r in good])
    loaded = _load_rows(store, ordered, run_timestamp(good[-1].batch_id), repeated=True)
    for result in good:
        result.clean = loaded.folder
    entries = [_log_row(r, run_timestamp(r.batch_id)) for r in results]
    store.publish(loaded.version, loaded.parts, loaded.next_id, *entries)
    return results


def fact_with_urls(store: WarehouseStore) -> DataFrame:
    """The stored price history with each listing's URL (null for
    observations of unknown listings)."""
    fact = store.read(FACT)
    listing = store.read("dim_listing").select("listing_id", "source_url")
    return fact.join(listing, "listing_id", "left").select(
        "source_url", "observed_date", "price_egp", "price_per_sqm"
    )
