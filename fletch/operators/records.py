"""Generic flattening of API records: list fields to rows, nested objects to
dotted column names, and a wide table over all endpoints.

Every step works within the record's own row, so nothing is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fletch.sources.payloads import vget

ENTRIES = "array<struct<key:string,value:variant>>"
# Spark plans a table of more columns than this too slowly to be of use.
WIDEST_TABLE = 10_000


def _as_map(v: Column) -> Column:
    return vget(v, "$", "map<string,variant>")


def _as_array(v: Column) -> Column:
    return vget(v, "$", "array<variant>")


def explode_lists(records: DataFrame, keys: list[str]) -> DataFrame:
    """One row per element of each top-level list field of a record (a union
    over fields, not a product). Object elements override the parent's
    fields and name their field in _group; other elements stay under the
    field name; an empty list gives one row with a null field; a record with
    no list field stays one row; a bare scalar record becomes {value: ...}.

    records: keys + record (variant). Output: keys + row_ord, _group, fields
    (map<string, variant>).
    """
    row = lambda group, fields: F.struct(group.cast("string").alias("_group"), fields.cast("map<string,variant>").alias("fields"))
    nothing = F.lit(None)

    def element(parent: Column, field: Column, item: Column) -> Column:
        own = _as_map(item)
        kept = F.map_filter(parent, lambda k, v: ~F.map_contains_key(own, k))
        return F.when(own.isNotNull(), row(field, F.map_concat(kept, own))).otherwise(
            row(nothing, F.map_concat(parent, F.create_map(field, item))))

    def elements(parent: Column, lists: Column) -> Column:
        items = lambda field: F.when(F.size(_as_array(lists[field])) > 0, _as_array(lists[field])) \
            .otherwise(F.array(nothing.cast("variant")))
        return F.flatten(F.transform(F.array_sort(F.map_keys(lists)),
                                     lambda field: F.transform(items(field), lambda item: element(parent, field, item))))

    fields = _as_map(F.col("record"))
    parts = records.select(*keys, "record", fields.alias("all"),
                           F.map_filter(fields, lambda k, v: _as_array(v).isNull()).alias("parent"),
                           F.map_filter(fields, lambda k, v: _as_array(v).isNotNull()).alias("lists"))
    rows = F.when(F.col("all").isNull(), F.array(row(nothing, F.create_map(F.lit("value"), "record")))) \
        .when(F.size("lists") == 0, F.array(row(nothing, F.col("parent")))) \
        .otherwise(elements(F.col("parent"), F.col("lists")))
    return parts.select(*keys, F.posexplode(rows).alias("pos", "r")) \
        .select(*keys, (F.col("pos") + 1).alias("row_ord"), "r._group", "r.fields")


def flat_fields(fields: Column) -> Column:
    """The fields of a row (map<string, variant>) with nested objects opened to
    any depth under dotted names, as a map to JSON text. Lists and empty objects
    stay whole."""
    is_open = lambda e: F.coalesce(F.size(_as_map(e["value"])) > 0, F.lit(False))
    split = lambda entries: F.struct(F.filter(entries, lambda e: ~is_open(e)).cast(ENTRIES).alias("done"),
                                     F.filter(entries, is_open).cast(ENTRIES).alias("open"))
    inner = lambda e: F.transform(F.map_entries(_as_map(e["value"])), lambda c: F.struct(
        F.concat(e["key"], F.lit("."), c["key"]).alias("key"), c["value"].alias("value")))

    def step(state: Column, _) -> Column:
        found = split(F.flatten(F.transform(state["open"], inner)))
        return F.when(F.size(state["open"]) == 0, state).otherwise(
            F.struct(F.concat(state["done"], found["done"]).cast(ENTRIES).alias("done"), found["open"].alias("open")))

    # an object is nested at most as deep as its text has braces; steps without open objects cost nothing
    start = split(F.map_entries(fields))
    depth = F.aggregate(start["open"], F.lit(0), lambda n, e: F.greatest(n, F.regexp_count(F.to_json(e["value"]), F.lit(r"\{"))))
    flat = F.aggregate(F.sequence(F.lit(0), depth), start, step)["done"]
    return F.map_from_entries(F.transform(flat, lambda e: F.struct(e["key"], F.to_json(e["value"]))))


def wide_records(rows: DataFrame, keys: list[str], flat: str) -> DataFrame:
    """One column for every name in the map column `flat`. The names are found by
    one aggregate; they grow with the schema of the payloads, not with the rows."""
    names = sorted(r[0] for r in rows.select(F.explode(F.map_keys(flat))).distinct().limit(WIDEST_TABLE + 1).collect())
    if len(names) > WIDEST_TABLE:
        raise ValueError(f"records have more than {WIDEST_TABLE} different fields; use their long form")
    return rows.select(*keys, *(F.try_element_at(flat, F.lit(n)).alias(n) for n in names))
