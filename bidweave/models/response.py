"""Click and video completion models, trained on days before a cutoff and scored from the cutoff onward."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat_ws,
    lit,
    when,
    zeroifnull,
)

from bidweave.functions.tags import split_tag_list
from bidweave.models.classifier import score, train_classifier
from bidweave.operators.audiences import filter_user_rows
from bidweave.operators.playback import KEY_AND_BID_HOUR, mark_completed
from bidweave.operators.rollup import aggregate_measures_and_tags
from bidweave.sources.workspace import materialize

CLICK_PENALTY = 0.002
COMPLETION_PENALTY = 0.001
BID_FEATURES = ["device_type", "ad_seconds", "site", "platform"]


def build_click_examples(effects: DataFrame) -> DataFrame:
    """Build one example per user, day and platform with impressions: tag and platform features and a click label."""
    group_keys = ["pyid", "pday", "sub_platform"]
    tokens = array_append(split_tag_list("pytags"), _category_token("sub_platform"))
    return (
        aggregate_measures_and_tags(
            filter_user_rows(effects), group_keys, ["imp", "click"]
        )
        .filter(col("imp") > 0)
        .select(
            *group_keys,
            (zeroifnull("click") > 0).alias("clicked"),
            tokens.alias("tokens"),
        )
    )


def build_completion_examples(conversions: DataFrame, bids: DataFrame) -> DataFrame:
    """Build one example per video bid, with the features known at bid time and a completion label."""
    labelled = mark_completed(
        conversions, bids.select(*KEY_AND_BID_HOUR, "pday", "phour", *BID_FEATURES)
    )
    # An empty uuid, or the all-zero uuid of direct deals, affects the probability that a playback matches the bid.
    labelled = labelled.withColumn(
        "placeholder", when(col("uuid").rlike(r"\A0*\z"), col("uuid"))
    )
    tokens = array(*map(_category_token, [*BID_FEATURES, "placeholder"]))
    return labelled.select("pday", "phour", "uuid", "completed", tokens.alias("tokens"))


def predict_clicks(
    effects: DataFrame, cutoff_day: str, model_folder: str, **training_limits: int
) -> DataFrame:
    """Train and save the click model, then use the saved model to score examples from ``cutoff_day`` onward.

    ``training_limits`` are the feature and iteration limits passed to :func:`train_classifier`.
    """
    return _train_and_score(
        build_click_examples(effects),
        "clicked",
        CLICK_PENALTY,
        cutoff_day,
        model_folder,
        **training_limits,
    )


def predict_completions(
    conversions: DataFrame,
    bids: DataFrame,
    cutoff_day: str,
    model_folder: str,
    **training_limits: int,
) -> DataFrame:
    """Train and save the completion model, then use the saved model to score bids from ``cutoff_day`` onward."""
    examples = build_completion_examples(conversions, bids)
    return _train_and_score(
        examples,
        "completed",
        COMPLETION_PENALTY,
        cutoff_day,
        model_folder,
        **training_limits,
    )


def _train_and_score(
    examples: DataFrame,
    label: str,
    penalty: float,
    cutoff_day: str,
    folder: str,
    **training_limits: int,
) -> DataFrame:
    examples = materialize(examples, "examples")
    train_classifier(
        examples.filter(col("pday") < cutoff_day),
        label,
        folder,
        penalty,
        **training_limits,
    )
    return score(examples.filter(col("pday") >= cutoff_day), folder)


def _category_token(column: str) -> Column:
    """Encode a category as a token. The colon prevents collisions with tag keys, and null gets its own token."""
    return concat_ws("=", lit(f"{column}:"), column)
