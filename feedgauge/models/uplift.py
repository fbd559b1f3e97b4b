"""Uplift modeling: estimate a treatment's effect on each user's CTR to decide whom to target."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.experiments.heterogeneity import get_user_exposures
from feedgauge.experiments.units import Pair
from feedgauge.functions.actions import is_like, is_view
from feedgauge.functions.arithmetic import safe_divide
from feedgauge.models.profiles import clip_rate, reliability_weight, build_user_profiles
from feedgauge.models.regression import fit_ridge
from feedgauge.parallel import run_concurrently
from feedgauge.period import Period
from feedgauge.primitives.spread import salt
from feedgauge.sources.scratch import materialize
from feedgauge.stats.t_tests import arm_moments, compare_moments, welch

_NUM_FOLDS = 5


def build_uplift_features(
    feed: DataFrame, exposures: DataFrame, pair: Pair, period: Period
) -> DataFrame:
    """Return traits and pre-test and in-test like and view counts for every feed user seen by the
    end of the test. Only users with views in exactly one ``arm`` have an ``observed_ctr``.
    """
    subset_filters = {"earlier": Period.before(period.first).holds()}
    for arm, group in pair._asdict().items():
        subset_filters[arm] = period.holds() & (F.col("exp_group") == group)
    count_conditions = {
        f"{subset}_{name}": subset_filter & action_filter
        for subset, subset_filter in subset_filters.items()
        for name, action_filter in (("likes", is_like()), ("views", is_view()))
    }
    # Exposures are deduplicated first, so each list holds at most one entry per feature and stays small.
    rollouts = (
        get_user_exposures(exposures, period.last)
        .filter("exposed")
        .groupBy("user_id")
        .agg(F.collect_list(F.concat(F.lit("feature="), "feature")).alias("rollouts"))
    )
    in_control = F.col("control_views") > 0
    in_treatment = F.col("treatment_views") > 0
    in_one_arm = in_control != in_treatment
    arm_ctr = F.coalesce(
        *(safe_divide(f"{arm}_likes", f"{arm}_views") for arm in Pair._fields)
    )
    return materialize(
        build_user_profiles(
            feed.filter(Period(last=period.last).holds()), **count_conditions
        )
        .join(rollouts, "user_id", "left")
        .withColumns(
            {
                "traits": F.coalesce(
                    F.concat("traits", F.sort_array("rollouts")), "traits"
                ),
                "arm": F.when(
                    in_one_arm, F.when(in_control, "control").otherwise("treatment")
                ),
                "observed_ctr": F.when(in_one_arm, arm_ctr),
            }
        )
        .drop("rollouts")
    )


def estimate_uplift(users: DataFrame, learn_from: Column | bool = True) -> DataFrame:
    """Predict control and treatment CTR for every user from ``build_uplift_features``, in any
    group, along with their difference (``effect``) and whether the treatment is ``recommended``.

    Fits one regression per arm on user attributes, pre-test behaviour and exposure to concurrent
    rollouts (the T-learner of Künzel, Sekhon, Bickel and Yu, 2019).
    """
    pretest_weight = reliability_weight(F.col("earlier_views"))
    pretest_ctr = F.coalesce(
        clip_rate(safe_divide("earlier_likes", "earlier_views")), F.lit(0.0)
    )
    # Users' CTRs differ by tenths, so scale by 10 for the ridge penalty to treat CTR like a trait.
    numeric_features = [pretest_weight, pretest_weight * pretest_ctr * 10]

    training_data = users.filter(F.lit(learn_from)).withColumns(
        {
            "label": clip_rate(F.col("observed_ctr")),
            "weight": reliability_weight(
                F.col("control_views") + F.col("treatment_views")
            ),
        }
    )
    arm_dfs = [training_data.filter(F.col("arm") == arm) for arm in Pair._fields]
    predictors = run_concurrently(
        users.sparkSession,
        *(partial(fit_ridge, arm_df, numeric_features) for arm_df in arm_dfs),
    )
    for arm, predict in zip(Pair._fields, predictors):
        users = predict(users, arm)
    control_ctr = clip_rate(F.col("control"))
    treatment_ctr = clip_rate(F.col("treatment"))
    return users.select(
        "user_id",
        "arm",
        "observed_ctr",
        control_ctr.alias("control_ctr"),
        treatment_ctr.alias("treatment_ctr"),
        (treatment_ctr - control_ctr).alias("effect"),
        (treatment_ctr > control_ctr).alias("recommended"),
    )


def evaluate_uplift(users: DataFrame) -> DataFrame:
    """Compare predicted and observed effects on a 20% holdout of users, with a separate Welch's
    t-test for those who are recommended the treatment and those who are not."""
    is_holdout = salt("user_id", salts=_NUM_FOLDS) == 0
    holdout_predictions = estimate_uplift(users, learn_from=~is_holdout).filter(
        is_holdout & F.col("arm").isNotNull()
    )
    moments = (
        holdout_predictions.withColumn("treated", F.col("arm") == "treatment")
        .groupBy("recommended")
        .agg(
            F.avg("effect").alias("predicted_effect"),
            *arm_moments(F.col("observed_ctr")),
        )
    )
    observed_effect = (F.col("mean_treatment") - F.col("mean_control")).alias(
        "observed_effect"
    )
    return compare_moments(moments, welch).select(
        "recommended",
        "n_control",
        "n_treatment",
        "predicted_effect",
        observed_effect,
        "p_value",
    )
