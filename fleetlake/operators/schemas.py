"""Registered message schemas: which versions are accepted, and what they hold back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import parse as P
from fleetlake.operators.joins import bounded_broadcast


def _compatible(old: Column, new: Column) -> Column:
    """No field is newly required, and none changes its type."""
    def known(f: Column) -> Column:
        return F.exists(old.fields, lambda o: (o["name"] == f["name"]) & o["required"])

    def changed(f: Column) -> Column:
        return F.exists(old.fields, lambda o: (o["name"] == f["name"]) & (o["type"] != f["type"]))

    return F.forall(new.fields, lambda f: (~f["required"] | known(f)) & ~changed(f))


def accepted_versions(schemas: DataFrame) -> DataFrame:
    """Per tenant an array ``versions`` in rising order: each version with its time
    of registration, the version accepted by then and the fields of that one."""
    one = schemas.dropDuplicates(["tenant_id", "version"])
    listed = one.groupBy("tenant_id").agg(
        F.sort_array(F.collect_list(F.struct("version", "registered_at", "fields"))).alias("all"))
    chain = F.aggregate(F.slice("all", 2, F.size("all")), F.slice("all", 1, 1), lambda taken, v: F.when(
        _compatible(F.element_at(taken, -1), v), F.concat(taken, F.array(v))).otherwise(taken))

    def with_accepted(v: Column) -> Column:
        last = F.element_at(F.filter("chain", lambda a: a["version"] <= v["version"]), -1)
        return F.struct(v["version"].alias("version"), v["registered_at"].alias("registered_at"),
                        last["version"].alias("accepted_version"), last["fields"].alias("fields"))

    return listed.withColumn("chain", chain).select("tenant_id", F.transform("all", with_accepted).alias("versions"))


def _breaks(fields: Column, expected: Column) -> Column:
    """A required field is absent or null, or a listed one is not of its type."""
    def last_value(entries: Column, name: Column) -> Column:
        return F.try_element_at(F.filter(entries, lambda e: e["key"] == name), F.lit(-1))["value"]

    def found(entries: Column, f: Column) -> Column:
        other = F.when(f["name"] == "dev-id", last_value(entries, F.lit("dev_id#")))
        return F.coalesce(last_value(entries, F.concat(f["name"], F.lit("#"))), other)

    def marked(f: Column, value: Column) -> Column:
        return F.struct(f["required"].alias("required"), f["type"].alias("type"),
                        P.json_kind(value).alias("kind"), P.json_raw(value).alias("raw"))

    def wrong(f: Column) -> Column:
        number, string = f["kind"] == "number", f["kind"] == "string"
        exact = f["raw"].try_cast("double")
        fits = (F.when(f["type"] == "text", number | string)
                .when(f["type"] == "integer", (number & (exact == F.floor(exact))) | (string & f["raw"].rlike(P.INTEGER_RE)))
                .otherwise(number | (f["kind"] == "nan") | (string & P.decimal_to_float(f["raw"]).isNotNull())))
        return F.when(f["kind"].isNull() | (f["kind"] == "null"), f["required"]).otherwise(~F.coalesce(fits, F.lit(False)))

    # Each step is a list of its own, so that no value is looked up more than once.
    values = P.let(F.map_entries(fields), lambda entries: F.transform(expected, lambda f: found(entries, f)))
    return F.exists(F.zip_with(expected, values, marked), wrong)


def check_records(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Each record with the version in force when it arrived and ``held_back``:
    its value is no JSON object, or breaks the version accepted by then. Records
    from before the first version are left out. ``records`` has ``tenant_id``."""
    in_force = F.try_element_at(F.filter("versions", lambda v: v["registered_at"] <= F.col("timestamp")), F.lit(-1))
    judged = records.join(bounded_broadcast(versions), "tenant_id").withColumn("_v", in_force).where("_v IS NOT NULL")
    judged = judged.withColumn("_fields", P.json_fields(P.utf8_text(F.col("value"))))
    held = F.col("_fields").isNull() | _breaks(F.col("_fields"), F.col("_v.fields"))
    return judged.select("tenant_id", F.col("_v.version").alias("version"), "topic", "partition", "offset",
                         held.alias("held_back"))
