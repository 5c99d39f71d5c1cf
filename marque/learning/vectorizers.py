"""Vectorizers for the VIN attribute section, registered under the names used in search grids and run logs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.functions.vins import char_ngrams
from marque.operators.features import (
    explode_features,
    with_count_features,
    with_hashed_features,
)
from marque.operators.vocabulary import Vocabulary

# Feature weights are quantized to steps of 1 / _THRESHOLD_GRID_SIZE so exact quantiles need only a small count table.
_THRESHOLD_GRID_SIZE = 10_000


@dataclass(frozen=True)
class Vectorizer:
    """Convert ``text`` to ``features``. Register a vectorizer in ``VECTORIZERS`` to make it available to searches.

    ``weigh`` computes features from the ``grams`` column. If ``fitted`` is set, it takes the training vocabulary as its
    first argument. Other vectorizers need no stored vocabulary, since trees only split on terms seen in training.
    ``in_python`` indicates that ``weigh`` requires a Python worker.

    Trees can split on any count value. Weights, which range from -1 to 1, are binned using ``quantiles`` of the
    training weights. Thresholds are stored in the split conditions, so they are saved with the classifier.
    """

    weigh: Callable[..., DataFrame]
    ngram_range: tuple[int, int] = (2, 2)
    fitted: bool = False
    quantiles: int | None = None
    in_python: bool = False

    def fit(self, train_df: DataFrame) -> Vocabulary | None:
        """Fit a vocabulary per ``split`` on weighted training rows, or return ``None`` if no fitting is required."""
        return (
            Vocabulary.fit(self._with_grams(train_df), ["split"], "weight")
            if self.fitted
            else None
        )

    def with_features(self, df: DataFrame, vocabulary: Vocabulary | None) -> DataFrame:
        """Add a ``features`` column to a DataFrame with ``split`` and ``text`` columns."""
        ngrams_df = self._with_grams(df)
        features_df = (
            self.weigh(vocabulary, ngrams_df) if self.fitted else self.weigh(ngrams_df)
        )
        return features_df.select(*df.columns, "features")

    def borders(
        self, train_df: DataFrame, vocabulary: Vocabulary | None
    ) -> dict[str, list[float]]:
        """Compute bin thresholds per ``split`` from weighted training rows: 0 and a value just below each quantile.

        Count features need no thresholds, so count vectorizers return an empty dict.
        """
        if not self.quantiles:
            return {}
        quantile_levels = [i / self.quantiles for i in range(1, self.quantiles + 1)]
        lower_grid_index = (
            F.ceil(F.abs("value") * _THRESHOLD_GRID_SIZE - 1e-6) - 1
        ).alias("below")
        quantiles_df = (
            explode_features(
                self.with_features(train_df, vocabulary),
                ["split", "weight"],
                "term",
                "value",
            )
            .groupBy("split", lower_grid_index)
            .agg(F.sum("weight").alias("weight"))
            .groupBy("split")
            .agg(F.percentile("below", quantile_levels, F.col("weight")))
        )
        return {
            split: sorted(
                {max(int(n), 0) / _THRESHOLD_GRID_SIZE for n in (0, *grid_indices)}
            )
            for split, grid_indices in quantiles_df.collect()
        }

    def _with_grams(self, df: DataFrame) -> DataFrame:
        return df.withColumn("grams", char_ngrams("text", *self.ngram_range))


VECTORIZERS = {
    "Bigrams": Vectorizer(with_count_features),
    "Ngrams": Vectorizer(with_count_features, ngram_range=(1, 3)),
    "Hash vectorizer": Vectorizer(with_hashed_features, quantiles=32, in_python=True),
    "TF-IDF": Vectorizer(Vocabulary.with_tfidf, fitted=True, quantiles=32),
}
