"""All registered experiments, analysed from one scan of the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.experiments.units import (
    compute_control_ctrs,
    linearized_likes,
    build_unit_table,
)
from feedgauge.functions.actions import ctr
from feedgauge.functions.arithmetic import safe_divide, totals
from feedgauge.functions.probability import normal_two_sided
from feedgauge.period import Period
from feedgauge.primitives.reshape import unpivot_metrics, union_by_name
from feedgauge.primitives.spread import MAX_BROADCAST_ROWS, join_salted
from feedgauge.stats import SIGNIFICANCE_LEVEL
from feedgauge.stats.false_discovery import adjust_small_families
from feedgauge.stats.t_tests import welch_test


def unit_days(feed: DataFrame) -> DataFrame:
    """``likes`` and ``views`` per unit and day: all that any experiment needs of the feed."""
    in_a_group = feed.filter(F.col("exp_group").isNotNull())
    return build_unit_table(in_a_group, split_by=["event_date"]).drop("ctr")


def runs_on(day: Column) -> Column:
    """An experiment's period holds the day. It needs a start, but may lack an end."""
    return day.between(F.col("start_date"), F.coalesce("end_date", day))


class ExperimentRegistry:
    """The register of experiments. ``period`` spans all their days.

    The register is counted when it is opened. Tables with a row per experiment are broadcast while
    it is small, and otherwise joined with each experiment's users split over many tasks.
    """

    def __init__(
        self, experiments: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
    ) -> None:
        self.experiments = experiments
        all_ended = F.count("end_date") == F.count("*")
        size, first, last = experiments.agg(
            F.count("*"), F.min("start_date"), F.when(all_ended, F.max("end_date"))
        ).first()
        self.period = Period(first, last)
        self._is_small = 2 * size <= broadcast_rows

    def arms(self, days: DataFrame) -> DataFrame:
        """``likes``, ``views`` and ``ctr`` per experiment, side (``treated``) and user of
        ``unit_days``."""
        return (
            self._arm_days(days)
            .groupBy("experiment_id", "treated", "user_id")
            .agg(*totals("likes", "views"))
            .withColumn("ctr", ctr())
        )

    def scorecard(self, days: DataFrame) -> DataFrame:
        """Welch's test of four metrics per experiment, adjusted within the experiment."""
        controls = compute_control_ctrs(self._arm_days(days), ["experiment_id"])
        linearized = self._join(self.arms(days), controls, "experiment_id")
        values = unpivot_metrics(
            self._with_every_experiment(
                linearized.withColumn("lin_likes", linearized_likes())
            ),
            ["ctr", "likes", "views", "lin_likes"],
        )
        tests = welch_test(values, ["experiment_id", "metric"]).select(
            "experiment_id", "metric", "n_control", "n_treatment", "t", "p_value"
        )
        return adjust_small_families(tests, ["experiment_id"])

    def sample_ratios(self, days: DataFrame) -> DataFrame:
        """Per experiment: the users of each side and of both, tested against an even split."""
        a = F.col("users_control")
        b = F.col("users_treatment")
        users = (
            self.arms(days)
            .groupBy("experiment_id", "user_id")
            .agg(
                F.bool_or(~F.col("treated")).alias("a"), F.bool_or("treated").alias("b")
            )
        )
        return (
            self._with_every_experiment(users)
            .groupBy("experiment_id")
            .agg(
                F.count_if("a").alias("users_control"),
                F.count_if("b").alias("users_treatment"),
                F.count_if(F.col("a") & F.col("b")).alias("users_in_both"),
            )
            .withColumn("chi_square", safe_divide((a - b) ** 2, a + b))
            .withColumn("p_value", normal_two_sided(F.sqrt("chi_square")))
            .withColumn("mismatch", F.col("p_value") < SIGNIFICANCE_LEVEL)
        )

    def arm_sums(self, days: DataFrame) -> DataFrame:
        """Sums over the users of each experiment and ``arm`` that has rows.

        CTRs are summed as decimals, so that adding and taking away users leaves no rounding error.
        """
        return (
            self.arms(days)
            .groupBy("experiment_id", _arm_name())
            .agg(
                F.count("*").alias("users"),
                *totals("likes", "views"),
                F.count("ctr").alias("viewers"),
                F.sum(F.col("ctr").cast("decimal(38, 20)")).alias("ctr_sum"),
            )
        )

    def overlaps(self, days: DataFrame) -> DataFrame:
        """Per experiment, ``arm`` and ``other_id``: the arm's users who were under the other
        experiment's treatment on a day on which they were in this arm, and the span of those days.
        """
        treating = F.when(F.col("treated"), F.col("experiment_id"))
        that_day = F.collect_set(treating).over(
            Window.partitionBy("user_id", "event_date")
        )
        # Every arm is also paired with its own experiment, which counts all of its users.
        others = F.array_union("others", F.array("experiment_id"))
        arm_users = F.max("shared_users").over(
            Window.partitionBy("experiment_id", "arm")
        )
        return (
            self._arm_days(days)
            .withColumn("others", that_day)
            .withColumn("other_id", F.explode(others))
            .groupBy("experiment_id", _arm_name(), "other_id")
            .agg(
                F.count_distinct("user_id").alias("shared_users"),
                F.min("event_date").alias("first_date"),
                F.max("event_date").alias("last_date"),
            )
            .select(
                "experiment_id",
                "arm",
                "other_id",
                arm_users.alias("arm_users"),
                "shared_users",
                (F.col("shared_users") / arm_users).alias("share"),
                "first_date",
                "last_date",
            )
            .filter(F.col("other_id") != F.col("experiment_id"))
        )

    def _arm_days(self, days: DataFrame) -> DataFrame:
        groups = F.create_map(
            F.lit(False), "control_group", F.lit(True), "treatment_group"
        )
        sides = F.explode(groups).alias("treated", "exp_group")
        roles = self.experiments.select(
            "experiment_id", "start_date", "end_date", sides
        )
        # With a user's days in one task, their copies for overlapping experiments stay there.
        by_user = days.filter(self.period.holds()).repartition("user_id")
        return self._join(by_user, roles, "exp_group").filter(
            runs_on(F.col("event_date"))
        )

    def _join(self, users: DataFrame, per_experiment: DataFrame, key: str) -> DataFrame:
        if self._is_small:
            return users.join(F.broadcast(per_experiment), key)
        return join_salted(users, per_experiment, [key], "user_id")

    def _with_every_experiment(self, rows: DataFrame) -> DataFrame:
        return union_by_name(rows, self.experiments.select("experiment_id"))


def _arm_name() -> Column:
    return F.when(F.col("treated"), "treatment").otherwise("control").alias("arm")
