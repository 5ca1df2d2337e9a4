"""Spam scoring for pages, trained on moderator verdicts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    when,
    zeroifnull,
)

from foliowatch.analytics.verdicts import derive_page_labels
from foliowatch.functions.clock import time_span
from foliowatch.functions.titles import TITLE_RULES
from foliowatch.models.scoring import train_classifier, with_score
from foliowatch.scratch import materialize

HOLDOUT_PERIOD = timedelta(hours=6)
WORD_BUCKETS = 2**12
REGULARIZATION = 0.05


def add_page_features(pages: DataFrame) -> DataFrame:
    """Add row-level ``features`` from author attributes, title patterns and hashed title words."""
    title = coalesce("page_title", lit(""))
    log_edits = log1p(greatest("user_edit_count", lit(0)))
    feature_exprs = {
        **TITLE_RULES.tests(title),
        "shouts": title.contains("!!"),
        "log_length": log1p(length(title)),
        "log_edits": log_edits,
        "inexperience": when(col("user_edit_count").isNotNull(), 1 / (1 + log_edits)),
        "edits_unknown": col("user_edit_count").isNull(),
        "is_guest": col("user_name").startswith("~"),
        "is_bot": col("user_is_bot"),
    }
    feature_cols = {
        name: zeroifnull(expr.cast("double")) for name, expr in feature_exprs.items()
    }
    words = regexp_extract_all(lower(title), lit(r"\p{L}+"), 0)
    hasher = HashingTF(
        inputCol="words", outputCol="word_flags", numFeatures=WORD_BUCKETS, binary=True
    )
    assembler = VectorAssembler(
        inputCols=[*feature_cols, "word_flags"], outputCol="features"
    )
    featurized = assembler.transform(
        hasher.transform(pages.withColumns({**feature_cols, "words": words}))
    )
    return featurized.select(*pages.columns, "features")


def score_latest_pages(
    pages: DataFrame, reviews: DataFrame, holdout_period: timedelta = HOLDOUT_PERIOD
) -> DataFrame:
    """Train on older reviewed ``pages`` (one row per id) and score those in the latest ``holdout_period``.

    Returns ``page_id``, ``label`` and ``spam_score``. Holdout labels are joined after scoring,
    for evaluation only, so they can't leak into the model.
    """
    timestamped = materialize(pages.filter(col("dt").isNotNull()), "pages")
    is_holdout = col("dt") > time_span(timestamped, "dt")[1] - holdout_period
    labels = derive_page_labels(reviews)
    model = train_classifier(
        add_page_features(timestamped.filter(~is_holdout).join(labels, "page_id")),
        REGULARIZATION,
    )
    scored = with_score(
        model, add_page_features(timestamped.filter(is_holdout)), "spam_score"
    )
    return scored.join(labels, "page_id", "left").select(
        "page_id", "label", "spam_score"
    )
