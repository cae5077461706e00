"""Merging clean drops into the star schema, as set-based joins.

A drop's clean rows (one per lower-cased URL) are turned into storage types,
new locations, types and listings get surrogate ids, known listings are
updated in place (overwrite-in-place, "SCD type 1"), and one price
observation per listing and date is inserted or overwritten.  Nothing is
deleted.

The merge is pure DataFrame algebra; `estatelens.sources.warehouse` writes
the result as new versions of the tables, so that a failing drop leaves the
published ones untouched.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.dates import month_start
from estatelens.schemas import FOREIGN_KEYS, PRIMARY_KEYS, UNIQUE_KEYS, WAREHOUSE_SCHEMAS
from estatelens.session import checkpoint_root

def _stored(col: str, dtype: str) -> Column:
    """`col` cast to its stored type; a value that does not fit fails the
    job (ANSI mode raises on its own; the guard also covers sessions that
    turned ANSI off, where the cast would quietly give null)."""
    c = F.col(col)
    cast = c.cast(dtype)
    if dtype == "int":
        overflow = (c >= 2147483648) | (c <= -2147483649)
    else:
        overflow = cast.isNull()
    return F.when(
        c.isNotNull() & overflow,
        F.raise_error(F.concat(F.lit(f"{col} does not fit {dtype}: "), c.cast("string"))),
    ).otherwise(cast).cast(dtype)


def cast_for_storage(clean: DataFrame, *others: str) -> DataFrame:
    """Clean values in their stored types, and `others` as they are: money and area rounded half away
    from zero to 2 places (the ratio from the unrounded price and area),
    room counts truncated toward zero.  Under ANSI mode a value too large for
    its type fails the job instead of becoming null."""
    return clean.select(
        "batch_id",
        "source_listing_id",
        "source_url",
        "title",
        "city",
        "district",
        "property_type",
        "listing_date",
        *[_stored(c, dtype).alias(c) for c, dtype in MONEY_AND_AREA.items()],
        _stored("bedrooms", "int").alias("bedrooms"),
        _stored("bathrooms", "int").alias("bathrooms"),
        *others,
    )


MONEY_AND_AREA = {"price_egp": "decimal(14,2)", "area_sqm": "decimal(10,2)", "price_per_sqm": "decimal(14,2)"}


def oversized() -> Column:
    """Whether some value of a clean row is too large for its stored type."""
    types = MONEY_AND_AREA | {"bedrooms": "int", "bathrooms": "int"}
    return F.exists(
        F.array(*[F.col(c).isNotNull() & F.col(c).try_cast(dtype).isNull() for c, dtype in types.items()]), lambda bad: bad
    )


def storable_drops(clean: DataFrame) -> DataFrame:
    """The clean rows, in stored types, of the drops that a warehouse can take: a
    drop with one oversized value is refused as a whole."""
    refused = clean.where(oversized()).select("batch_id").distinct()
    return cast_for_storage(clean.join(refused, "batch_id", "left_anti"))


def new_locations(clean: DataFrame, dim_location: DataFrame) -> DataFrame:
    """(city, district) pairs the location dimension lacks (exact match)."""
    return (
        clean.select("city", "district")
        .distinct()
        .join(dim_location.select("city", "district"), ["city", "district"], "left_anti")
    )


def new_property_types(clean: DataFrame, dim_property_type: DataFrame) -> DataFrame:
    """Cleaned property types the type dimension lacks (exact match)."""
    return (
        clean.select("property_type")
        .distinct()
        .join(dim_property_type.select("property_type"), "property_type", "left_anti")
    )


def listing_ids_by_url(dim_listing: DataFrame) -> DataFrame:
    """The listing each exact URL resolves to: the smallest id where a URL
    is stored more than once."""
    return dim_listing.groupBy("source_url").agg(F.min("listing_id").alias("listing_id"))


def next_id(df: DataFrame, id_col: str) -> int:
    """One past the largest id (1 for an empty table)."""
    top = df.agg(F.max(id_col)).first()[0]
    return int(top or 0) + 1


def resolve_foreign_keys(
    clean: DataFrame, dim_location: DataFrame, dim_property_type: DataFrame, dim_listing: DataFrame
) -> DataFrame:
    """Clean rows with the ids of the matching location, type and listing
    (smallest id where a natural key repeats); null when nothing matches."""
    locations = dim_location.groupBy("city", "district").agg(F.min("location_id").alias("location_id"))
    types = dim_property_type.groupBy("property_type").agg(
        F.min("property_type_id").alias("property_type_id")
    )
    # Only listing rows whose URL occurs in the input are grouped: the
    # input (a drop) is small next to the dimension, so the semi join is
    # a broadcast and the dimension itself is never shuffled.
    candidates = dim_listing.join(clean.select("source_url").distinct(), "source_url", "left_semi")
    return (
        clean.join(locations, ["city", "district"], "left")
        .join(types, "property_type", "left")
        .join(listing_ids_by_url(candidates), "source_url", "left")
    )


@dataclass
class DropMerge:
    """The warehouse after one drop, before it is published."""

    tables: dict[str, DataFrame]  # of listings and facts only the parts it touches
    fact_changes: DataFrame  # touched fact rows with action insert/update
    listing_changes: DataFrame  # listing_id, inserted, dims_changed


def fact_month(col: str = "observed_date") -> Column:
    """Partition value of the fact table: the observed month as yyyy-MM."""
    return F.date_format(month_start(col), "yyyy-MM")


def next_free_id(tables: dict[str, DataFrame]) -> int:
    """One past the largest id of the given warehouse tables, in one job."""
    ids = [rows.select(F.col(PRIMARY_KEYS[name]).alias("id")) for name, rows in tables.items()]
    return next_id(reduce(DataFrame.unionByName, ids), "id")


def assign_ids_by_kind(keys: DataFrame, starts: dict[str, int]) -> tuple[DataFrame, dict[str, int]]:
    """Number distinct (kind, key) rows densely per kind, from starts[kind]:
    hash partition and sort within partitions (so a retried task numbers its
    rows the same way), checkpoint (so the numbering survives a lost
    executor), count per partition and kind (one small row each), then
    offset every row.  Ids follow no particular key order.  Returns (kind,
    key, id) and the number of new keys per kind."""
    checkpoint_root(keys.sparkSession)
    ranged = (
        keys.repartition("kind", "key")
        .sortWithinPartitions("kind", "key")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .persist()
    )
    # Persisted first, so the checkpoint writes what was just computed
    # instead of computing it a second time.
    numbered = ranged.checkpoint()
    ranged.unpersist()
    stats = numbered.groupBy("_pid", "kind").agg(F.count(F.lit(1)).alias("n"), F.min("_mid").alias("m")).collect()
    counts: dict[str, int] = {}
    entries = []
    for pid, kind, n, first in sorted(stats, key=lambda r: (r[1], r[0])):
        base = starts[kind] + counts.get(kind, 0)
        entries += [F.lit(f"{pid}|{kind}"), F.lit(base - first)]
        counts[kind] = counts.get(kind, 0) + n
    if not entries:
        return numbered.select("kind", "key", F.lit(None).cast("bigint").alias("id")), counts
    shift = F.create_map(*entries)[F.concat_ws("|", F.col("_pid").cast("string"), F.col("kind"))]
    return numbered.select("kind", "key", (F.col("_mid") + shift).cast("bigint").alias("id")), counts


def with_listing_ids(rows: DataFrame, dim_listing: DataFrame) -> DataFrame:
    """A load's rows with the id of their listing: the stored one for a known
    URL, else the row's `url_id`.  `inserted` tells which."""
    # The rows are few next to the dimension, so the semi join is a broadcast
    # and the dimension itself is never shuffled.
    stored = dim_listing.join(rows.select("source_url"), "source_url", "left_semi")
    return (
        rows.join(listing_ids_by_url(stored), "source_url", "left")
        .withColumn("inserted", F.col("listing_id").isNull())
        .withColumn("listing_id", F.coalesce("listing_id", "url_id"))
    )


LISTING_VALUES = ("title", "city", "district", "property_type", "area_sqm", "bedrooms", "bathrooms")


def fold_listings(rows: DataFrame) -> DataFrame:
    """One row for each listing, as if its rows had been loaded by `row_no`: the
    site id and date of the first, the other values of the last (nulls too), and
    the greatest date."""
    first = F.min(F.struct("row_no", "source_listing_id", F.col("listing_date").alias("first_date")))
    last = F.max(F.struct("row_no", *LISTING_VALUES))
    folded = rows.groupBy("listing_id", "source_url", "inserted", "loaded_at").agg(
        first.alias("first"), last.alias("last"), F.max("listing_date").alias("listing_date")
    )
    named = [F.col(f"last.{c}").alias(c) for c in LISTING_VALUES]
    return folded.select(
        "listing_id", "source_url", "inserted", "loaded_at", "first.source_listing_id", "first.first_date",
        "listing_date", *named,
    )


def fold_observations(rows: DataFrame) -> DataFrame:
    """One row for each listing and date, with the values of the last by `row_no`."""
    last = F.max(F.struct("row_no", "price_egp", "price_per_sqm")).alias("last")
    folded = rows.groupBy("listing_id", "listing_date", "loaded_at").agg(last, F.min("new_id").alias("new_id"))
    return folded.select("listing_id", "listing_date", "loaded_at", "new_id", "last.price_egp", "last.price_per_sqm")


def _with_new_members(dim: DataFrame, rows: DataFrame, keys: list[str], id_column: str) -> DataFrame:
    """A dimension with the keys of `rows` that it lacks.  A new member takes
    the smallest new id among its rows."""
    added = (
        rows.join(dim.select(*keys), keys, "left_anti")
        .groupBy(*keys)
        .agg(F.min("new_id").alias(id_column), F.min("loaded_at").alias("created_at"))
    )
    return dim.unionByName(added)


def merge_rows(tables: dict[str, DataFrame], rows: DataFrame, repeated: bool = False) -> DropMerge:
    """Merge the rows of one load into the four tables.

    `rows` are in stored types, each with its listing (see `with_listing_ids`),
    the load's time `loaded_at`, and a `new_id` that no table uses and that stays
    the same when the rows are read again.  A new member of any table takes the id
    of a row that needs it, so the four tables can be written independently.

    A drop has one row per URL.  With `repeated`, URLs may have many, which count
    in the order of `row_no`.  Of the listings and facts, `tables` needs to hold
    only the buckets and months that the rows fall into."""
    listings = fold_listings(rows) if repeated else rows.withColumn("first_date", F.col("listing_date"))
    observations = fold_observations(rows) if repeated else rows
    dim_listing, fact = tables["dim_listing"], tables["fact_price_history"]
    dim_location = _with_new_members(
        tables["dim_location"], rows, ["city", "district"], "location_id"
    )
    dim_type = _with_new_members(
        tables["dim_property_type"], rows, ["property_type"], "property_type_id"
    )
    location_ids = dim_location.groupBy("city", "district").agg(F.min("location_id").alias("location_id"))
    type_ids = dim_type.groupBy("property_type").agg(F.min("property_type_id").alias("property_type_id"))
    resolved = listings.join(location_ids, ["city", "district"]).join(type_ids, "property_type")

    overwritten = ("title", "location_id", "property_type_id", "area_sqm", "bedrooms", "bathrooms")
    incoming = resolved.where(~F.col("inserted")).select(
        "listing_id", F.struct(*overwritten, "listing_date", "loaded_at").alias("new")
    )
    matched = F.col("new").isNotNull()
    changed = {c: F.when(matched, F.col(f"new.{c}")).otherwise(F.col(c)) for c in overwritten}
    changed["last_seen_date"] = F.greatest("last_seen_date", "new.listing_date")
    changed["updated_at"] = F.when(matched, F.col("new.loaded_at")).otherwise(F.col("updated_at"))
    updated = dim_listing.join(incoming, "listing_id", "left").withColumns(changed).drop("new")
    inserted = resolved.where("inserted").withColumns(
        {
            "first_seen_date": F.col("first_date"),
            "last_seen_date": F.col("listing_date"),
            "created_at": F.col("loaded_at"),
            "updated_at": F.col("loaded_at"),
        }
    )

    before = dim_listing.select("listing_id", F.struct("location_id", "property_type_id").alias("before"))
    after = F.struct("location_id", "property_type_id")
    listing_changes = (
        before.join(resolved.select("listing_id", "inserted", after.alias("after")), "listing_id", "right")
        .select("listing_id", "inserted", (~F.col("inserted") & (F.col("before") != F.col("after"))).alias("dims_changed"))
    )

    # One observation per listing and date.  A stored one can only lie in the
    # month of its own date, so looking in the load's months is complete.
    observed = observations.select(
        "listing_id",
        F.col("listing_date").alias("observed_date"),
        F.struct("price_egp", "price_per_sqm").alias("new"),
        F.col("new_id").alias("price_history_id"),
        F.col("loaded_at").alias("created_at"),
    )
    key = ["listing_id", "observed_date"]
    known = fact.join(observed.select(*key, "new"), key, "left")
    repeated = fact.join(observed.select(*key), key, "left_semi").select(*key)
    added = observed.join(repeated, key, "left_anti").select(
        "price_history_id", *key, "new.*", "created_at", F.lit("insert").alias("action")
    )
    hit = F.col("new").isNotNull()
    months = known.select(
        "price_history_id",
        *key,
        *[F.when(hit, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in ("price_egp", "price_per_sqm")],
        "created_at",
        F.when(hit, F.lit("update")).alias("action"),
    ).unionByName(added)
    return DropMerge(
        tables={
            "dim_location": dim_location,
            "dim_property_type": dim_type,
            "dim_listing": updated.unionByName(inserted.select(updated.columns)),
            "fact_price_history": months.drop("action"),
        },
        fact_changes=months.where(F.col("action").isNotNull()).drop("created_at"),
        listing_changes=listing_changes,
    )


def describe_listings(
    dim_listing: DataFrame, dim_location: DataFrame, dim_property_type: DataFrame
) -> DataFrame:
    """One row per distinct listing URL, describing its matched (smallest
    id) row with location and type names (null where the id is unknown)."""
    matched = listing_ids_by_url(dim_listing).join(dim_listing, ["source_url", "listing_id"])
    return (
        matched.join(dim_location.select("location_id", "city", "district"), "location_id", "left")
        .join(
            dim_property_type.select("property_type_id", "property_type"),
            "property_type_id",
            "left",
        )
        .select(
            "source_url",
            "source_listing_id",
            "title",
            "city",
            "district",
            "property_type",
            "area_sqm",
            "bedrooms",
            "bathrooms",
            "first_seen_date",
            "last_seen_date",
        )
    )


def new_violations(written: dict[str, DataFrame], first_id: int, loaded_at: Column) -> DataFrame:
    """The rules that a load's new versions of tables break and the versions
    before didn't: table_name, check_name and violations, without zeros.

    New rows have ids from `first_id` on, and the load never changes the keys of
    others.  So a rule is newly broken only where a new row shares its key, or
    where a row that the load wrote refers to nothing.  All rules are checked in
    one pass, with every key as 128 hash bits."""

    def entry(table: str, check: str, keys: tuple[str, ...], new: Column, target: bool) -> Column:
        hashes = [F.xxhash64(F.lit(seed), *keys).alias(f"key_{seed}") for seed in (1, 2)]
        names = [F.lit(table).alias("table_name"), F.lit(check).alias("check_name")]
        return F.struct(*names, *hashes, new.alias("new"), F.lit(target).alias("target"))

    entries = []
    for table, rows in written.items():
        new = F.col(PRIMARY_KEYS[table]) >= first_id
        of_load = new | (F.col("updated_at") == loaded_at) if "updated_at" in rows.columns else new
        unique = UNIQUE_KEYS[table]
        found = [entry(table, "primary_key", (PRIMARY_KEYS[table],), new, False)]
        found.append(entry(table, "unique:" + ",".join(unique), unique, new, False))
        for child, column, parent, target in FOREIGN_KEYS:
            if table == child:
                found.append(entry(child, f"foreign_key:{column}", (column,), of_load, False))
            if table == parent:
                found.append(entry(child, f"foreign_key:{column}", (target,), F.lit(False), True))
        entries.append(rows.select(F.inline(F.array(*found))))
    keys = reduce(DataFrame.unionByName, entries).groupBy("table_name", "check_name", "key_1", "key_2")
    counts = keys.agg(F.count("*").alias("rows"), F.count_if("new").alias("new"), F.max("target").alias("target"))
    refers = F.col("check_name").startswith("foreign_key")
    broken = (F.col("new") > 0) & F.when(refers, ~F.col("target")).otherwise(F.col("rows") > 1)
    return counts.where(broken).groupBy("table_name", "check_name").agg(F.sum("new").alias("violations"))


CHECK_COLUMNS = ("table_name", "check_name", "violations")


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared rule of the star schema as a violation count:
    not_null:<column>, primary_key, unique:<columns> and foreign_key:<column>,
    one row per table and check, zeros included."""
    parts = []
    for name, schema in WAREHOUSE_SCHEMAS.items():
        df = tables[name]
        exprs = [
            F.count_if(F.col(f.name).isNull()).alias(f"not_null:{f.name}")
            for f in schema.fields
            if not f.nullable
        ]
        pk = PRIMARY_KEYS[name]
        uk = UNIQUE_KEYS[name]
        exprs.append((F.count(F.lit(1)) - F.count_distinct(pk)).alias("primary_key"))
        exprs.append(
            (F.count(F.lit(1)) - F.count_distinct(*uk)).alias("unique:" + ",".join(uk))
        )
        counts = df.agg(*exprs)
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("check_name"), F.col(f"`{c}`").alias("violations"))
                        for c in counts.columns
                    ]
                )
            ).alias("v")
        ).select(F.lit(name).alias("table_name"), "v.check_name", "v.violations")
        parts.append(stacked)
    for child, col, parent, parent_col in FOREIGN_KEYS:
        refs = tables[child].where(F.col(col).isNotNull()).select(col)
        targets = tables[parent].select(F.col(parent_col).alias(col)).distinct()
        orphans = refs.join(targets, col, "left_anti").agg(F.count(F.lit(1)).alias("violations"))
        parts.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.lit(f"foreign_key:{col}").alias("check_name"),
                "violations",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*CHECK_COLUMNS)


def schema_table(spark: SparkSession, tables: dict[str, T.StructType]) -> DataFrame:
    """One row per column of the given warehouse tables, in stored order.
    Parquet columns are always nullable, so `nullable` is the declared rule."""
    rows = []
    for name, table in tables.items():
        rules = WAREHOUSE_SCHEMAS[name]
        for position, field in enumerate(table, start=1):
            rows.append((name, position, field.name, field.dataType.simpleString(), rules[field.name].nullable))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean"
    )
