"""Learner accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions.expressions import strip_lower
from coursecast.operators.components import connected_components


def comparable_address(email: str) -> Column:
    """An e-mail address in lower case, trimmed, with " at " as "@"; NULL if it then isn't one name at one host."""
    address = F.replace(strip_lower(email), F.lit(" at "), F.lit("@"))
    return F.when(address.rlike("(?s)^[^@]+@[^@]+$"), address)


def merge_accounts(spark: SparkSession, learners: DataFrame) -> DataFrame:
    """(``user_id``, ``person_id``, ``accounts``): accounts linked by shared addresses, through any number of others.

    ``person_id`` is the smallest id of the person. Each address links its accounts to the
    smallest of them, so one shared by many accounts makes as many links, not pairs.
    """
    rows = learners.select("user_id", comparable_address("email").alias("address")).distinct()
    owners = rows.where("address IS NOT NULL").groupBy("address").agg(F.min("user_id").alias("least"))
    links = rows.join(owners, "address").where("user_id != least").select("user_id", "least")
    people = connected_components(spark, links)
    ids = rows.select("user_id").distinct()
    found = ids.join(people, F.col("user_id") == F.col("node"), "left").select("user_id", F.coalesce("component", "user_id").alias("person_id"))
    sizes = found.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return found.join(sizes, "person_id").select("user_id", "person_id", "accounts")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

MERGE_ACCOUNTS_SQL = r"""
WITH RECURSIVE rows AS (
    SELECT DISTINCT user_id, replace(lower(regexp_replace(email, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), ' at ', '@') AS address
    FROM learners),
valid AS (SELECT * FROM rows WHERE regexp_full_match(address, '[^@]+@[^@]+')),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM valid a JOIN valid b USING (address)),
reach AS (
    SELECT DISTINCT user_id AS a, user_id AS b FROM learners
    UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
people AS (SELECT a AS user_id, min(b) AS person_id FROM reach GROUP BY a)
SELECT user_id, person_id, count(*) OVER (PARTITION BY person_id) AS accounts FROM people
"""
