"""Fitting the thresholds of detector profiles to operators' verdicts.

The rule table is configuration and is held by the caller's process; the judged
readings stay distributed. Each step tries every threshold of one rule of each
profile at once: readings are counted by value, and running totals over the
sorted values give the score of each threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtrack import contract
from groundtrack.contract import Rule
from groundtrack.operators.anomalies import breaks_any

TUNED_SCHEMA = (
    "profile string, rule_order int, metric string, direction string, threshold double, "
    "tuned_threshold double, f1 double, tuned_f1 double"
)

# Parts into which a field's allowed range is cut for running totals.
RANGES = 1024

_COUNTS = ("flagged", "hits", "added", "added_hits")


@dataclass
class _Profile:
    orders: list[int]
    rules: list[Rule]


def _f1(hits: Column, flagged: Column, incidents: int) -> Column:
    return F.when(flagged + incidents > 0, 2 * hits / (flagged + incidents)).otherwise(0.0)


def profile_scores(judged: DataFrame, profiles: dict[str, list[Rule]], incidents: int) -> dict[str, float]:
    """F1 of each profile's rules on the judged readings."""
    if not profiles:
        return {}
    flags = [breaks_any(rules) for rules in profiles.values()]
    scores = [_f1(F.count_if(flag & F.col("is_incident")), F.count_if(flag), incidents) for flag in flags]
    return dict(zip(profiles, judged.agg(F.array(*scores)).first()[0]))


def _sign(rule: Rule) -> int:
    """Turns '<' rules round, so that a stricter threshold is always the larger one."""
    return 1 if rule.direction == ">" else -1


def _part(rule: Rule, strictness: Column) -> Column:
    low, high = contract.NUMERIC_BOUNDS[rule.metric]
    return F.floor(strictness / F.lit(high - low) * RANGES)


def best_thresholds(judged: DataFrame, profiles: dict[str, list[Rule]], place: int, incidents: int) -> dict[str, float]:
    """For the rule at ``place`` of each profile, the strictest of the thresholds with the highest F1.

    Its present threshold and every judged value of its metric are tried; the other rules stay.
    """
    entries, present = [], []
    for name, rules in profiles.items():
        rule = rules[place]
        value = _sign(rule) * F.col(rule.metric).cast("double")
        others = breaks_any(rules[:place] + rules[place + 1 :])
        entries.append(F.struct(F.lit(name).alias("profile"), _part(rule, value).alias("part"), value.alias("value"), others.alias("other")))
        now = F.lit(_sign(rule) * rule.threshold)
        present.append(F.struct(F.lit(name).alias("profile"), _part(rule, now).alias("part"), now.alias("value")))
    counted = judged.select("is_incident", F.inline(F.array(*entries))).groupBy("profile", "part", "value").agg(
        F.count_if("other").alias("flagged"),
        F.count_if(F.col("other") & F.col("is_incident")).alias("hits"),
        F.count_if(~F.col("other")).alias("added"),
        F.count_if(~F.col("other") & F.col("is_incident")).alias("added_hits"),
    )
    tried = judged.sparkSession.range(1).select(F.inline(F.array(*present)))
    counted = counted.unionByName(tried.select("*", *[F.lit(0).cast("long").alias(c) for c in _COUNTS]))
    counted = counted.groupBy("profile", "part", "value").agg(*[F.sum(c).alias(c) for c in _COUNTS])

    # Readings past a threshold: those of higher parts, and those of its own part with a higher value.
    series = Window.partitionBy("profile")
    higher = series.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.groupBy("profile", "part").agg(*[F.sum(c).alias(c) for c in _COUNTS]).select(
        "profile",
        "part",
        *[F.sum(c).over(series).alias(f"{c}_always") for c in ("flagged", "hits")],
        *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_above") for c in ("added", "added_hits")],
    )
    inside = Window.partitionBy("profile", "part").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    steps = counted.where(F.col("value").isNotNull()).select(
        "profile", "part", "value", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(c) for c in ("added", "added_hits")]
    )
    flagged = F.col("flagged_always") + F.col("added_above") + F.col("added")
    hits = F.col("hits_always") + F.col("added_hits_above") + F.col("added_hits")
    scored = steps.join(parts, ["profile", "part"]).select("profile", "value", _f1(hits, flagged, incidents).alias("f1"))
    best = scored.groupBy("profile").agg(F.max(F.struct("f1", "value")).alias("best"))
    return {r.profile: _sign(profiles[r.profile][place]) * r.best.value + 0.0 for r in best.collect()}


def tune_profiles(judged: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule with the threshold that suits the verdicts best, and its profile's F1 before and after.

    A profile's rules are tuned one after the other, again and again, until a
    whole pass changes none of them. ``judged`` has ``is_incident`` and the
    readings' values and is read once per step, so it should be a written table.
    """
    spark = judged.sparkSession
    profiles: dict[str, _Profile] = {}
    for r in sorted(rules.collect(), key=lambda r: (r.profile, r.rule_order)):
        profile = profiles.setdefault(r.profile, _Profile([], []))
        profile.orders.append(r.rule_order)
        profile.rules.append(Rule(r.metric, r.direction, r.threshold))
    tuned = {name: list(p.rules) for name, p in profiles.items()}
    incidents = judged.agg(F.count_if("is_incident")).first()[0]
    moving = set(tuned)
    while moving:
        changed = set()
        for place in range(max(len(tuned[name]) for name in moving)):
            open_rules = {name: tuned[name] for name in sorted(moving) if place < len(tuned[name])}
            for name, threshold in best_thresholds(judged, open_rules, place, incidents).items():
                if threshold != tuned[name][place].threshold:
                    tuned[name][place] = replace(tuned[name][place], threshold=threshold)
                    changed.add(name)
        moving = changed
    before = profile_scores(judged, {name: p.rules for name, p in profiles.items()}, incidents)
    after = profile_scores(judged, tuned, incidents)
    rows = [
        (name, order, old.metric, old.direction, old.threshold, new.threshold, before[name], after[name])
        for name, p in profiles.items()
        for order, old, new in zip(p.orders, p.rules, tuned[name])
    ]
    return spark.createDataFrame(rows, TUNED_SCHEMA)
