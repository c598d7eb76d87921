"""Roster: crew-roster responses fanned out to one greeting per person aboard.

A fetch is usable when its HTTP status is 2xx and its body is a JSON object
holding an integer ``number`` and an array ``people``. Otherwise the fixed
fallback roster replaces both the count and the list. The decision is one
column expression per fetch; the fan-out is ``posexplode``, so every person
becomes a row on the executor that holds the fetch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.payloads import accept_repeated_keys, json_kind, nested_get, parse_payload
from tidemill.sources.tables import read_source

# The fallback roster used when a fetch fails: twelve people, as (craft, name).
FALLBACK_HEAD_COUNT = 12
FALLBACK_PEOPLE = [
    ("ISS", "Oleg Kononenko"),
    ("ISS", "Nikolai Chub"),
    ("ISS", "Tracy Caldwell Dyson"),
    ("ISS", "Matthew Dominick"),
    ("ISS", "Michael Barratt"),
    ("ISS", "Jeanette Epps"),
    ("ISS", "Alexander Grebenkin"),
    ("ISS", "Butch Wilmore"),
    ("ISS", "Sunita Williams"),
    ("Tiangong", "Li Guangsu"),
    ("Tiangong", "Li Cong"),
    ("Tiangong", "Ye Guangfu"),
]

# Greeting appended to every message.
GREETING = "Hello! :)"


def _people_literal(people: Sequence[tuple[str, str]]) -> Column:
    return F.array(
        *[F.struct(F.lit(craft).alias("craft"), F.lit(name).alias("name")) for craft, name in people]
    ).cast("array<struct<craft:string,name:string>>")


def payload_or_default(
    fetches: DataFrame,
    fallback_count: int = FALLBACK_HEAD_COUNT,
    fallback_people: Sequence[tuple[str, str]] = tuple(FALLBACK_PEOPLE),
) -> DataFrame:
    """Per fetch: ``fetch_id, head_count, people, used_default``.

    ``people`` is an array of ``(craft, name)``; an element that is not an
    object gives NULL values.
    """
    accept_repeated_keys(fetches.sparkSession)
    doc = parse_payload("body")
    usable = (
        F.col("http_status").between(200, 299)
        & (json_kind(doc) == "object")
        & (json_kind(doc, "$.number") == "integer")
        & (json_kind(doc, "$.people") == "array")
    )
    usable = F.coalesce(usable, F.lit(False))
    listed = F.transform(
        nested_get(doc, "$.people", "array<variant>"),
        lambda e: F.struct(
            nested_get(e, "$.craft", "string").alias("craft"),
            nested_get(e, "$.name", "string").alias("name"),
        ),
    )
    return fetches.select(
        "fetch_id",
        F.when(usable, nested_get(doc, "$.number", "bigint"))
        .otherwise(F.lit(fallback_count).cast("bigint"))
        .alias("head_count"),
        F.when(usable, listed).otherwise(_people_literal(fallback_people)).alias("people"),
        (~usable).alias("used_default"),
    )


def roster_decisions(fetches: DataFrame) -> DataFrame:
    """``fetch_id, head_count, n_listed, used_default``."""
    return payload_or_default(fetches).select(
        "fetch_id", "head_count", F.size("people").alias("n_listed"), "used_default"
    )


def format_message(name: Column, craft: Column, greeting: str = GREETING) -> Column:
    """``<name> is currently in space flying on the <craft>! <greeting>``; NULL if a part is NULL."""
    return F.concat(name, F.lit(" is currently in space flying on the "), craft, F.lit(f"! {greeting}"))


def roster_messages(fetches: DataFrame) -> DataFrame:
    """One row per listed person: position from 0, craft, name, head count,
    the fallback flag and the greeting message. An empty list gives no rows."""
    decided = payload_or_default(fetches)
    exploded = decided.select(
        "fetch_id", "head_count", "used_default", F.posexplode("people").alias("position", "person")
    )
    return exploded.select(
        "fetch_id",
        F.col("position").cast("int").alias("position"),
        F.col("person.craft").alias("craft"),
        F.col("person.name").alias("name"),
        "head_count",
        "used_default",
        format_message(F.col("person.name"), F.col("person.craft")).alias("message"),
    )


def roster_payload_or_default_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster fetch: the head count, list length and whether the fallback was used."""
    return roster_decisions(read_source(spark, tables_dir, "roster_fetches"))


def roster_messages_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One greeting per person aboard, per roster fetch."""
    return roster_messages(read_source(spark, tables_dir, "roster_fetches"))


_FALLBACK_SQL_LIST = ", ".join(
    "{'craft': '%s', 'name': '%s'}" % (craft, name) for craft, name in FALLBACK_PEOPLE
)

_ROSTER_DECISION_SQL = f"""
WITH j AS (
    SELECT fetch_id, http_status, CASE WHEN json_valid(body) THEN body END AS body FROM roster_fetches),
d AS (
    SELECT fetch_id, body,
           coalesce(http_status BETWEEN 200 AND 299
                    AND json_type(body) = 'OBJECT'
                    AND json_type(body, '$.number') IN ('BIGINT', 'UBIGINT')
                    AND json_type(body, '$.people') = 'ARRAY', false) AS usable
    FROM j),
p AS (
    SELECT fetch_id, usable,
           CASE WHEN usable THEN CAST(json_extract(body, '$.number') AS BIGINT) ELSE 12 END AS head_count,
           CASE WHEN usable THEN
               list_transform(CAST(json_extract(body, '$.people') AS JSON[]),
                   lambda e: {{'craft': CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.craft') END,
                          'name': CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.name') END}})
           ELSE [{_FALLBACK_SQL_LIST}] END AS people
    FROM d)
"""

ROSTER_DECISIONS_SQL = _ROSTER_DECISION_SQL + """
SELECT fetch_id, head_count, CAST(len(people) AS INTEGER) AS n_listed, NOT usable AS used_default FROM p
"""

ROSTER_MESSAGES_SQL = _ROSTER_DECISION_SQL + """
SELECT fetch_id, CAST(pos - 1 AS INTEGER) AS position, people[pos].craft AS craft, people[pos].name AS name,
       head_count, NOT usable AS used_default,
       people[pos].name || ' is currently in space flying on the ' || people[pos].craft || '! Hello! :)' AS message
FROM p, range(1, len(people) + 1) t(pos)
"""
