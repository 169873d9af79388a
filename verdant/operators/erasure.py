"""Taking one person's data out of stored botanists and raw responses, and nothing else."""

from __future__ import annotations

import json
from dataclasses import dataclass
from json.decoder import WHITESPACE, scanstring

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions import json_text
from verdant.operators.graph import botanist_identity_groups, person_keys, text_key
from verdant.operators.landing import BODY, parse_bodies

PERSONAL = ("botanist_name", "botanist_email", "botanist_phone")


@dataclass(frozen=True)
class Person:
    """How one person is spelled in the store: the keys that link rows to them, and all texts to look for."""

    emails: list[str]
    names_with_phones: list[str]
    texts: list[str]

    def is_named_by(self, name: Column, email: Column, phone: Column) -> Column:
        """Whether a name, email and phone belong to this person."""
        by_email, by_phone = person_keys(name, email, phone)
        return (F.coalesce(by_email.isin(self.emails), F.lit(False))
                | F.coalesce(by_phone.isin(self.names_with_phones), F.lit(False)))

    def is_mentioned_in(self, text: Column) -> Column:
        """Whether a text contains any spelling, ignoring case."""
        spellings = F.array(*map(F.lit, self.texts)).cast("array<string>")
        return F.coalesce(F.exists(spellings, lambda spelling: F.contains(F.lower(text), spelling)), F.lit(False))


def find_person(botanist: DataFrame, botanist_id: int) -> Person:
    """The person stored under ``botanist_id``, with all rows that are the same person.

    Only the person's distinct spellings reach the driver. An unknown id, or one already erased, gives a person without any.
    """
    groups = botanist_identity_groups(botanist)
    group = groups.where(F.col("id") == botanist_id).select("group_id")
    rows = botanist.join(groups.join(group, "group_id", "left_semi"), "id", "left_semi")
    email, name_phone = person_keys(*map(F.col, PERSONAL))
    found = rows.agg(F.collect_set(email), F.collect_set(name_phone), *[F.collect_set(text_key(F.col(c))) for c in PERSONAL]).first()
    return Person(sorted(found[0]), sorted(found[1]), sorted({text for texts in found[2:] for text in texts}))


def mark_botanists(botanist: DataFrame, person: Person, botanist_id: int) -> DataFrame:
    """Add ``erased``: 'row' where a row of the person, or the one with ``botanist_id``, holds personal data."""
    theirs = (F.col("id") == botanist_id) | person.is_named_by(*map(F.col, PERSONAL))
    return botanist.withColumn("erased", F.when(theirs & F.coalesce(*PERSONAL).isNotNull(), F.lit("row")))


def erase_botanists(marked: DataFrame) -> DataFrame:
    """Null names, emails and phones in marked rows; the rows and their ids stay."""
    return marked.withColumns({c: F.when(F.col("erased").isNull(), F.col(c)) for c in PERSONAL}).drop("erased")


def responses_of(responses: DataFrame, person: Person) -> DataFrame:
    """``poll_id, endpoint_id, erased`` of the responses that hold the person's data, copies once.

    ``erased`` is 'object' where a JSON object's botanist is the person, and 'body' where any other body mentions them.
    """
    v = F.col("_v")
    texts = {key: json_text(v, f"{BODY}.botanist.{key}") for key in ("name", "email", "phone")}
    mentioned = ~F.col("is_object") & person.is_mentioned_in(F.col("body"))
    read = parse_bodies(responses).select("poll_id", "endpoint_id", "is_object", F.struct(
        *[text.alias(key) for key, text in texts.items()]).alias("botanist"), mentioned.alias("mentioned"))
    named = person.is_named_by(*[F.col(f"botanist.{key}") for key in texts])
    erased = F.when(F.col("is_object") & named, F.lit("object")).when(F.col("mentioned"), F.lit("body"))
    return read.select("poll_id", "endpoint_id", erased.alias("erased")).distinct().where("erased IS NOT NULL")


def without_botanist(body: str) -> str:
    """The text of a JSON object with the value of its key ``botanist`` replaced by null; all other text stays as it is."""
    values = json.JSONDecoder(parse_int=float)
    skip = lambda at: WHITESPACE.match(body, at).end()
    kept, copied, at = [], 0, skip(skip(0) + 1)
    while body[at] == '"':
        key, at = scanstring(body, at + 1)
        start = skip(skip(at) + 1)
        _, end = values.raw_decode(body, start)
        if key == "botanist":
            kept += [body[copied:start], "null"]
            copied = end
        at = skip(end)
        if body[at] == ",":
            at = skip(at + 1)
    return "".join(kept) + body[copied:]


@F.pandas_udf(T.StringType())
def _without_botanist(bodies: pd.Series) -> pd.Series:
    return bodies.map(without_botanist, na_action="ignore")


def erase_responses(responses: DataFrame, found: DataFrame) -> DataFrame:
    """Null the botanist in the objects that ``responses_of`` found, and the whole body in its other responses."""
    theirs = found.select(F.col("poll_id").alias("_poll"), F.col("endpoint_id").alias("_endpoint"), F.col("erased").alias("_erased"))
    same = F.col("poll_id").eqNullSafe(F.col("_poll")) & F.col("endpoint_id").eqNullSafe(F.col("_endpoint"))
    joined = responses.join(theirs, same, "left")
    rewritten = _without_botanist(F.when(F.col("_erased") == "object", F.col("body")))
    return joined.withColumn("body", F.when(F.col("_erased").isNull(), F.col("body")).otherwise(rewritten)).select(responses.columns)
