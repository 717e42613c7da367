"""People who registered more than once under different session ids.

Forms are linked through what they share, a name together with an email
address, a date of birth or a mobile number. No pairs of forms are made: each
shared value hands the least session id seen so far on to its forms, until
nothing changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import jsonbody as jb
from landfall.functions.text import WS_CLASS
from landfall.operators import forms as fo
from landfall.plans.forms import new_forms
from landfall.session import configure, run_folder
from landfall.sources import tables


def shared_values() -> Column:
    """What links a form to others of the same person; values that are missing link none."""
    name = F.lower(F.regexp_replace("name", f"{WS_CLASS}+", " "))
    digits = F.regexp_replace(F.regexp_replace("mobile_number", "[^0-9]", ""), "^44", "0")
    values = {"email": F.lower("email"), "date_of_birth": F.col("date_of_birth"), "mobile_number": F.nullif(digits, F.lit(""))}
    return F.array_compact(F.array(*[F.when(value.isNotNull(), F.struct(F.lit(kind).alias("kind"), name.alias("name"), value.alias("value")))
                                     for kind, value in values.items()]))


def same_person(forms: DataFrame, root: str) -> DataFrame:
    """``session_id, person, forms`` of valid forms (contract fields) whose person has at least two.

    ``person`` is the least session id. Each round is written under ``root``; a
    person's label also takes over its own label's, so long chains need few rounds.
    """
    spark = forms.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    values = written(forms.select("session_id", F.explode(shared_values()).alias("shared")), "values")
    repeated = values.groupBy("shared").agg(F.min("session_id").alias("least"), F.max("session_id").alias("greatest")).filter("least != greatest")
    links = written(values.join(repeated.select("shared"), "shared"), "links")
    people = links.select("session_id", F.col("session_id").alias("person")).distinct()
    moved, turn = True, 0
    while moved:
        least = links.join(people, "session_id").groupBy("shared").agg(F.min("person").alias("person"))
        nearer = written(links.join(least, "shared").groupBy("session_id").agg(F.min("person").alias("person")), f"nearer-{turn}")
        jump = nearer.select(F.col("session_id").alias("person"), F.col("person").alias("further"))
        after = written(nearer.join(jump, "person").select("session_id", F.col("further").alias("person")), f"people-{turn}")
        moved = bool(after.join(people.withColumnRenamed("person", "before"), "session_id").filter("person != before").limit(1).count())
        people, turn = after, turn + 1
    sizes = people.groupBy("person").agg(F.count(F.lit(1)).alias("forms"))
    return people.join(sizes, "person").select("session_id", "person", "forms")


def repeat_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations of people who are held or newly taken in more than once."""
    configure(spark)
    held = tables.held_forms(spark, source_dir).select(
        F.lit(0).cast("long").alias("delivery_id"), F.col("session_id").alias("key"), jb.parse_exactly_one(F.col("raw_payload")).alias("parsed"))
    new = new_forms(spark, source_dir).select("delivery_id", F.col("session_key").alias("key"), "parsed")
    valid = fo.contract_projection(held.unionByName(new), keep=("key",))
    return same_person(valid.drop("session_id").withColumnRenamed("key", "session_id"), run_folder(spark, "people"))
