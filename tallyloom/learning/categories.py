"""Transaction category prediction from descriptions, independent of the classification rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    lit,
    ln,
    lower,
    min_by,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tallyloom.functions.fields import is_uncategorised
from tallyloom.functions.text import fingerprint, fold_lookalikes, extract_words
from tallyloom.operators.joins import NUM_SALTS_COLUMN, LookupTable, SaltedGroups
from tallyloom.schemas import REVIEWED, STATUS
from tallyloom.sources.scratch import materialize

# Additive smoothing: the pseudo-count per word, distributed over the labels by their priors.
_SMOOTHING = 0.1
# Log odds are summed as scaled integers, so that summation order cannot affect tie-breaking.
_LOG_ODDS_SCALE = 1_000_000


def is_labelled() -> Column:
    """Check whether a ledger row is reviewed and has a non-empty, non-placeholder category."""
    return col(STATUS).eqNullSafe(REVIEWED) & ~is_uncategorised(col("category"))


def _explode_features(text: Column) -> Column:
    """Emit one hashed feature per distinct word and one for the word sequence, ignoring digits."""
    words = extract_words(fold_lookalikes(upper(text)))
    word_hashes = array_distinct(transform(words, lambda word: xxhash64(word)))
    return explode(array_append(word_hashes, xxhash64(lit("all words"), words))).alias(
        "feature"
    )


def _scaled_log_odds(odds: Column) -> Column:
    return F.round(ln(odds) * _LOG_ODDS_SCALE).cast("long")


class CategoryModel:
    """Category classifier trained on rows of ``description`` and ``category``.

    A description seen in training gets its most frequent label. Unseen descriptions are classified
    by naive Bayes over their words. Each distinct training description counts once, so that a
    high-volume merchant does not dominate. The model is two tables, and inference is two joins.
    """

    def __init__(self, labelled_df: DataFrame):
        category_counts = labelled_df.groupBy(
            lower("description").alias("text"), "category"
        ).count()
        self._memory = materialize(
            category_counts.groupBy("text").agg(
                min_by("category", struct(-col("count"), "category")).alias("label"),
                (F.max("count") / (F.sum("count") + _SMOOTHING)).alias("confidence"),
            )
        )
        label_counts = self._memory.groupBy("label").agg(count("*").alias("texts"))
        total_count, majority_count, self._commonest = label_counts.agg(
            F.sum("texts"),
            F.max("texts"),
            min_by("label", struct(-col("texts"), "label")),
        ).first()
        self._commonest_share = majority_count / total_count if total_count else None

        prior = col("texts") / (total_count or 1)
        features_df = self._memory.select("label", _explode_features(col("text")))
        feature_counts = features_df.groupBy("feature", "label").count()
        weight = _scaled_log_odds(1 + col("count") / (_SMOOTHING * prior)).alias(
            "weight"
        )
        joined_counts = LookupTable(label_counts, ["label"]).join(
            feature_counts, ["feature"]
        )
        weights_df = joined_counts.select(
            "feature", "label", prior.alias("prior"), weight
        )
        self._weights = LookupTable(weights_df, ["feature"])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and ``confidence``; both are null without training data."""
        lowercased_df = df.withColumn("text", lower("description"))
        text_groups = SaltedGroups(lowercased_df, ["text"], ["txn_id"])
        texts_df = materialize(text_groups.agg().join(self._memory, "text", "left"))
        texts_df = texts_df.withColumn("text_id", fingerprint(col("text")))
        bayes_predictions = self._guess(texts_df.filter(col("label").isNull()))
        confidence = coalesce("confidence", "likelihood", lit(self._commonest_share))
        predictions = texts_df.join(bayes_predictions, "text_id", "left").select(
            "text",
            NUM_SALTS_COLUMN,
            coalesce("label", "guess", lit(self._commonest)).alias(
                "predicted_category"
            ),
            F.round(confidence, 6).alias("confidence"),
        )
        return text_groups.join_back(predictions).drop("text")

    def _guess(self, texts_df: DataFrame) -> DataFrame:
        """Return the naive Bayes prediction for each text with at least one in-vocabulary word."""
        scores_df = (
            self._weights.join(
                texts_df.select("text_id", _explode_features(col("text"))), ["text_id"]
            )
            .groupBy("text_id", "label")
            .agg(F.max("prior").alias("prior"), F.sum("weight").alias("evidence"))
            .withColumn("score", col("evidence") + _scaled_log_odds(col("prior")))
            .withColumn("best", F.max("score").over(Window.partitionBy("text_id")))
        )
        matched_odds = F.sum(exp((col("score") - col("best")) / _LOG_ODDS_SCALE))
        # Labels with no matching feature have no row, but their priors still count when normalizing.
        unmatched_priors = greatest(1 - F.sum("prior"), lit(0.0))
        unmatched_odds = unmatched_priors * exp(-F.max("best") / _LOG_ODDS_SCALE)
        return scores_df.groupBy("text_id").agg(
            F.min(when(col("score") == col("best"), col("label"))).alias("guess"),
            (1 / (matched_odds + unmatched_odds)).alias("likelihood"),
        )
