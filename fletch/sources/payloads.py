"""Stored API responses: JSON validity, record lists and typed match items.

Bodies are parsed once into Spark's VARIANT type with try_parse_json; the
typed views below are casts of that variant, so no body is parsed twice in
a stage and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys searched, in order, for the record list of an object body.
RECORD_KEYS = ("Items", "items", "Results", "results", "Data", "data")

ATHLETE = "struct<Id:string,FName:string,GName:string,NOC:string>"
MEMBER = "struct<Id:string,FName:string,GName:string>"
COMPETITOR = (f"struct<QualRank:int,Score:int,WinLose:boolean,Bye:boolean,Athlete:{ATHLETE},"
              f"NOC:string,Name:string,Members:array<{MEMBER}>,Arr:string>")
MATCH = (f"struct<Phase:int,Cat:string,TimeStamp:bigint,IsLive:boolean,"
         f"Competitor1:{COMPETITOR},Competitor2:{COMPETITOR}>")
MATCH_ITEM = f"struct<Code:string,Matches:array<{MATCH}>>"
QUALIFICATION_RESULT = f"struct<Rnk:int,Score:int,Gold:int,Xnine:int,Athlete:{ATHLETE}>"

_END = "~end~"


def vget(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def record_list(v: Column) -> Column:
    """The records of a parsed body as array<variant>.

    An array body is its own record list. For an object, the first of
    RECORD_KEYS whose value is an array (even empty) wins; else its only
    array-valued field; else the object itself is one record. Other values
    have no records.
    """
    as_array = vget(v, "$", "array<variant>")
    as_object = vget(v, "$", "map<string,variant>")
    keyed = F.coalesce(*[vget(v, f"$.{k}", "array<variant>") for k in RECORD_KEYS])
    array_fields = F.map_filter(as_object, lambda k, x: vget(x, "$", "array<variant>").isNotNull())
    only_field = F.when(F.size(array_fields) == 1,
                        vget(F.get(F.map_values(array_fields), 0), "$", "array<variant>"))
    return (F.when(as_array.isNotNull(), as_array)
             .when(as_object.isNotNull(), F.coalesce(keyed, only_field, F.array(v))))


def with_parsed(responses: DataFrame) -> DataFrame:
    """Add the parsed body (v) and whether it is one complete JSON value
    (valid); v is null where it is not.

    The parser stops after the first value. Each body is therefore parsed as
    the first element of an array that a marker ends: text after the value
    breaks the array or adds elements. Objects may repeat a key.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{_END}"]')))
    parts = vget(F.col("_parts"), "$", "array<variant>")
    valid = F.coalesce((F.size(parts) == 2) & (vget(F.get(parts, 1), "$", "string") == _END), F.lit(False))
    return (responses.withColumn("_parts", pair).withColumn("valid", valid)
                     .withColumn("v", F.when(F.col("valid"), F.get(parts, 0))).drop("_parts"))


def first_copy_ids(responses: DataFrame) -> DataFrame:
    """response_id of the first stored copy of each (file_name, page_no).

    Reads only the key columns, never the bodies; joining it to rows that
    were already extracted keeps the bodies out of every shuffle.
    """
    return (responses.select("response_id", "file_name", "page_no")
            .groupBy("file_name", "page_no").agg(F.min("response_id").alias("response_id"))
            .select("response_id"))


def keep_first_copies(rows: DataFrame, responses: DataFrame) -> DataFrame:
    return rows.join(first_copy_ids(responses), "response_id", "left_semi")
