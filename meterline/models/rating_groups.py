"""Proposing the rating group of a record from what the connection looked like.

The model is a decision list (Yarowsky, "Decision Lists for Lexical Ambiguity Resolution", 1994).
Each context of a record, such as its host, or its access point together with its volumes, gives
a rule: the commonest group seen in that context. A record gets the group of its most reliable
rule. The rules are a table, so neither the hosts nor the groups have to fit into memory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import clock
from meterline.functions.casts import is_missing
from meterline.functions.text import extract_url_host
from meterline.functions.validation import IS_ACCEPTED
from meterline.operators.records import typed_columns
from meterline.storage import Workspace

INPUT_COLUMNS = ("apn", "url", "up_flux", "down_flux", "elapse_duration")

# The empty context matches everything, so there is an answer for values that were never seen.
_CONTEXTS = (
    ("host",),
    ("host", "apn"),
    ("apn", "direction", "volume"),
    ("apn", "direction", "speed"),
    ("apn", "direction"),
    ("apn", "volume"),
    ("direction", "volume"),
    ("apn",),
    (),
)
# A rule is rated as if it had also been wrong this often, which favours well-supported ones.
_PRIOR_MISSES = 2


def _with_features(records: DataFrame) -> DataFrame:
    def magnitude(name: str) -> Column:
        return F.log1p(F.col(name).cast("double"))

    features = F.struct(
        extract_url_host("url").alias("host"),
        F.lower(F.trim("apn")).alias("apn"),
        F.floor((magnitude("up_flux") - magnitude("down_flux")) * 2).alias("direction"),
        F.floor(magnitude("down_flux")).alias("volume"),
        F.floor(magnitude("down_flux") - magnitude("elapse_duration")).alias("speed"),
    )
    return records.withColumn("features", features)


def _explode_contexts() -> Column:
    def context(names: tuple[str, ...]) -> Column:
        values = (F.col(f"features.{name}") for name in names)
        parts = F.struct(F.lit(len(names)).alias("size"), *values)
        return F.to_json(parts, {"ignoreNullFields": "false"})

    return F.explode(F.array(*map(context, _CONTEXTS))).alias("context")


def learn_rules(labelled: DataFrame) -> DataFrame:
    """The rule of every context in typed records that have a ``rating_group``."""
    examples = _with_features(labelled).groupBy("features", "rating_group").count()
    votes = examples.select(_explode_contexts(), "rating_group", "count")
    tallies = votes.groupBy("context", "rating_group").agg(
        F.sum("count").alias("votes")
    )
    return tallies.groupBy("context").agg(
        F.expr("max_by(rating_group, struct(votes, -rating_group))").alias(
            "predicted_group"
        ),
        (F.max("votes") / (F.sum("votes") + _PRIOR_MISSES)).alias("reliability"),
    )


def apply_rules(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Typed records with ``predicted_group``, which is null only if there are no rules."""
    described = _with_features(records)
    asked = described.select("features").distinct()
    matches = asked.select("features", _explode_contexts()).join(rules, "context")
    best = F.expr("max_by(predicted_group, struct(reliability, -predicted_group))")
    answers = matches.groupBy("features").agg(best.alias("predicted_group"))
    # As a stored table the answers are broadcast if small, and else joined with skew handling.
    answers = Workspace(records.sparkSession).keep(answers)
    return described.join(answers, "features", "left").drop("features")


def propose_rating_groups(raw: DataFrame, train_before: datetime) -> DataFrame:
    """Learn from the accepted records that start before a moment, and predict for two roles.

    ``test`` rows are the accepted records from that moment on, whose true group shows how good
    the proposals are. ``repair`` rows are the records that have no rating group.
    """
    records = raw.selectExpr(
        "raw_filename",
        "cdr_id",
        "cdr_sub_id",
        f"{IS_ACCEPTED} AS is_accepted",
        f"{is_missing('rating_group')} AS is_unlabelled",
        *typed_columns("start_date", "rating_group", *INPUT_COLUMNS),
    )
    cutoff = clock.timestamp_literal(train_before)
    rules = learn_rules(records.filter(f"is_accepted AND start_date < {cutoff}"))
    asked = records.filter(f"is_unlabelled OR (is_accepted AND start_date >= {cutoff})")
    return apply_rules(asked, Workspace(raw.sparkSession).keep(rules)).selectExpr(
        "raw_filename",
        "cdr_id",
        "cdr_sub_id",
        "if(is_unlabelled, 'repair', 'test') AS row_role",
        "rating_group AS actual_group",
        "predicted_group",
    )
