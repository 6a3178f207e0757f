"""Interpretable rules that identify the segments with the highest payment abandonment.

The result is an ordered rule list, learnt by sequential covering: find the rule with the strongest
evidence of elevated abandonment, remove the payers it covers, and repeat. A rule constrains any of
device, gender and whether search was skipped, and may add a date range. Searching so many candidates
introduces selection bias, so a quarter of the payers are held out to validate the list afterwards.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftworks.definitions import SEARCH, Z_95
from liftworks.functions.proportions import ProportionComparison, Sample
from liftworks.functions.rates import percent
from liftworks.functions.rows import is_true, record, total
from liftworks.operators.payments import is_abandoner, is_payer
from liftworks.sources.readers import create_local_df
from liftworks.sources.workspace import checkpoint

_FEATURES = ("device", "gender", "skipped_search")
_RULE_SCHEMA = "rule_no int, rule string, device string, gender string, skipped_search boolean, first_date date, last_date date"
# Thresholds for the date range search, each a fraction of the way from the baseline rate to 100%.
_RATE_THRESHOLDS = (0.1, 0.25, 0.5, 0.75)


@dataclass(frozen=True)
class Rule:
    """Filter conditions on a payer. None matches any value."""

    device: str | None = None
    gender: str | None = None
    skipped_search: bool | None = None
    first_date: date | None = None
    last_date: date | None = None

    def matches(self) -> Column:
        conditions = [
            F.col(feature) == getattr(self, feature)
            for feature in _FEATURES
            if getattr(self, feature) is not None
        ]
        if self.first_date:
            conditions.append(
                F.col("session_date").between(self.first_date, self.last_date)
            )
        return is_true(reduce(and_, conditions, F.lit(True)))

    def __str__(self) -> str:
        parts = [
            f"{name} is {value}"
            for name, value in (("device", self.device), ("gender", self.gender))
            if value
        ]
        if self.skipped_search is not None:
            parts.append(
                "skipped search" if self.skipped_search else "came through search"
            )
        if self.first_date != self.last_date:
            parts.append(f"visited from {self.first_date} to {self.last_date}")
        elif self.first_date:
            parts.append(f"visited on {self.first_date}")
        return " and ".join(parts) or "all other payers"


def learn_abandonment_rules(
    visitors_df: DataFrame,
    max_rules: int = 5,
    min_payers: int = 30,
    holdout_fraction: float = 0.25,
) -> DataFrame:
    """Learn up to `max_rules` rules from `journey.dated_visitors`, and end with 'all other payers'.

    Each payer counts under the first rule that matches. `confirmed` says whether the rule's
    held-out payers abandon significantly more than the held-out payers of all later rules.
    A hash of the id holds out `held_out_share` of the payers: they are counted, but suggest no rule.
    """
    is_held_out = F.xxhash64("user_id") >= (0.5 - holdout_fraction) * 2.0**64
    counts_df = checkpoint(
        visitors_df.filter(is_payer())
        .withColumns({"skipped_search": ~F.col(SEARCH.flag), "held_out": is_held_out})
        .groupBy(*_FEATURES, "session_date", "held_out")
        .agg(
            F.count("*").alias("payers"), F.count_if(is_abandoner()).alias("abandoners")
        )
    )
    rules: list[Rule] = []
    uncovered_df = counts_df.filter(~F.col("held_out"))
    while len(rules) < max_rules and (
        rule := _find_best_rule(uncovered_df, min_payers)
    ):
        rules.append(rule)
        uncovered_df = uncovered_df.filter(~rule.matches())
    return _evaluate_rules(counts_df, [*rules, Rule()])


def _log_likelihood(abandoners: Column, payers: Column) -> Column:
    terms = (
        count * F.log(F.try_divide(count, payers))
        for count in (abandoners, payers - abandoners)
    )
    return sum(F.coalesce(term, F.lit(0.0)) for term in terms)


def _find_best_rule(counts_df: DataFrame, min_payers: int) -> Rule | None:
    """Return the rule with the highest BIC-penalised log-likelihood gain, or None if no gain is positive."""
    total_payers, total_abandoners = counts_df.agg(
        total("payers"), total("abandoners")
    ).first()
    if not 0 < total_abandoners < total_payers:
        return None
    payers = F.col("payers")
    abandoners = F.col("abandoners")
    gain = (
        _log_likelihood(abandoners, payers)
        + _log_likelihood(total_abandoners - abandoners, total_payers - payers)
        - _log_likelihood(F.lit(total_abandoners), F.lit(total_payers))
    )
    fields = list(asdict(Rule()))
    num_conditions = sum(F.col(name).isNotNull().cast("int") for name in fields)
    best_row = (
        _generate_candidate_rules(counts_df, total_abandoners / total_payers)
        .filter(
            (payers >= min_payers)
            & (abandoners > payers * (total_abandoners / total_payers))
        )
        .withColumn(
            "merit", gain - (num_conditions + 1) * F.log(F.lit(total_payers)) / 2
        )
        .orderBy(F.desc("merit"), *fields)
        .first()
    )
    return (
        Rule(*(best_row[name] for name in fields))
        if best_row and best_row["merit"] > 0
        else None
    )


def _generate_candidate_rules(counts_df: DataFrame, baseline_rate: float) -> DataFrame:
    """Count payers and abandoners per feature combination, overall and for its highest-abandonment date ranges.

    This is a maximum subarray search: for a given end date, the range with the most abandoners in
    excess of a threshold starts where the cumulative excess was lowest. A running minimum over
    dates therefore avoids comparing all pairs of dates.
    """
    count_cols = ("payers", "abandoners")
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    expanded_df = counts_df
    for feature in _FEATURES:
        expanded_df = expanded_df.withColumn(
            feature, F.explode(F.array(feature, F.lit(None)))
        )
    daily_df = expanded_df.groupBy(*_FEATURES, "session_date").agg(*sum_exprs)

    cumulative_window = Window.partitionBy(*_FEATURES).orderBy("session_date")
    cumulative_df = daily_df.dropna(subset="session_date").withColumns(
        {f"{n}_so_far": F.sum(n).over(cumulative_window) for n in count_cols}
    )
    prior_totals = {name: F.col(f"{name}_so_far") - F.col(name) for name in count_cols}
    range_starts = []
    for threshold in _RATE_THRESHOLDS:
        excess = prior_totals["abandoners"] - prior_totals["payers"] * (
            baseline_rate + threshold * (1 - baseline_rate)
        )
        range_starts.append(
            F.min(
                record({"excess": excess, "date": F.col("session_date")} | prior_totals)
            ).over(cumulative_window)
        )
    ranges_df = (
        cumulative_df.withColumn("starts", F.array(*range_starts))
        .withColumn("start", F.explode("starts"))
        .select(
            *_FEATURES,
            F.col("start.date").alias("first_date"),
            F.col("session_date").alias("last_date"),
            *(
                (F.col(f"{name}_so_far") - F.col(f"start.{name}")).alias(name)
                for name in count_cols
            ),
        )
    )
    return ranges_df.unionByName(
        daily_df.groupBy(*_FEATURES).agg(*sum_exprs), allowMissingColumns=True
    )


def _evaluate_rules(counts_df: DataFrame, rules: list[Rule]) -> DataFrame:
    numbered_rules = list(enumerate(rules, start=1))
    rule_rows = [
        (number, str(rule), *asdict(rule).values()) for number, rule in numbered_rules
    ]
    rules_df = create_local_df(counts_df.sparkSession, rule_rows, _RULE_SCHEMA)
    rule_no = F.coalesce(
        *(F.when(rule.matches(), number) for number, rule in numbered_rules)
    )
    count_cols = ("payers", "abandoners")
    # An unpartitioned window is safe here because there is only one row per rule.
    later_rules_window = Window.orderBy("rule_no").rowsBetween(
        1, Window.unboundedFollowing
    )
    comparison = ProportionComparison(
        Sample("held_out_payers", "held_out_abandoners"),
        Sample("later_payers", "later_abandoners"),
    )
    return (
        counts_df.groupBy(rule_no.alias("rule_no"))
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            *(
                total(F.when(F.col("held_out"), F.col(name))).alias(f"held_out_{name}")
                for name in count_cols
            ),
        )
        .withColumns(
            {
                f"later_{name}": F.sum(f"held_out_{name}").over(later_rules_window)
                for name in count_cols
            }
        )
        .join(F.broadcast(rules_df), "rule_no")
        .select(
            *rules_df.columns,
            *count_cols,
            percent(F.col("abandoners"), F.col("payers")).alias("abandonment_pct"),
            "held_out_payers",
            (comparison.sample.rate * 100.0).alias("held_out_abandonment_pct"),
            comparison.difference_pp.alias("held_out_gap_pp"),
            is_true(comparison.z_stat > Z_95).alias("confirmed"),
        )
    )
