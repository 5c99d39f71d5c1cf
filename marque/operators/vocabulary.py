"""Fit and apply n-gram vocabularies with feature indices and inverse document frequencies (IDF)."""

from collections.abc import Sequence
from typing import Self

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.functions.arrays import array_literal, l2_normalize
from marque.operators.features import build_feature_array, count_ngrams
from marque.plans.joins import salted_join
from marque.plans.ordering import with_row_index

# Vocabularies with up to this many entries are broadcast and applied without a shuffle. Larger ones are joined.
BROADCAST_ENTRIES = 1 << 16


def compute_ngram_frequencies(
    df: DataFrame, group_cols: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Compute each n-gram's document frequency (``texts``) and total ``occurrences``, weighted by ``weight_col``."""
    weighted = df.withColumn("_weight", F.col(weight_col) if weight_col else F.lit(1))
    return (
        count_ngrams(weighted, [*group_cols, "_weight"])
        .groupBy(*group_cols, "gram")
        .agg(
            F.sum("_weight").alias("texts"),
            F.sum(F.col("_weight") * F.col("occurrences")).alias("occurrences"),
        )
    )


def with_ngram_index(ngrams: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add a 0-based ``gram_index``, sorting by ``group_cols`` and then by n-gram in code point order."""
    indexed = with_row_index(ngrams, [*group_cols, "gram"], "gram_index")
    return indexed.withColumn("gram_index", F.col("gram_index").cast("int"))


def _with_idf(
    frequencies: DataFrame, doc_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute smoothed IDF. ``doc_counts`` has the document count (``texts``) for each of the few training sets."""
    training_set = F.struct(F.lit(0), *group_cols)
    doc_count = doc_counts.agg(
        F.map_from_entries(F.collect_list(F.struct(training_set, "texts")))
    ).scalar()[training_set]
    return frequencies.select(
        *group_cols,
        "gram",
        (F.log((doc_count + 1) / (F.col("texts") + 1)) + 1).alias("idf"),
    )


class Vocabulary:
    """A ``table`` of ``gram`` and ``idf``. Additional columns, such as a fold, identify separate training sets.

    Input DataFrames must have those additional columns and ``grams``. Out-of-vocabulary n-grams are ignored.
    """

    def __init__(self, table: DataFrame):
        self._by = [column for column in table.columns if column not in ("gram", "idf")]
        head = (
            table.withColumn("token", self._token(F.col("gram")))
            .limit(BROADCAST_ENTRIES + 1)
            .toArrow()
        )
        self.is_broadcast = 0 < head.num_rows <= BROADCAST_ENTRIES
        if self.is_broadcast:
            head = head.sort_by(
                [(column, "ascending") for column in (*self._by, "gram")]
            )
            self._counter = CountVectorizerModel.from_vocabulary(
                head["token"].to_pylist(), "_tokens", "_vector"
            )
            self._entries = array_literal(
                head.select(["gram", "idf"]).to_pylist(),
                "struct<gram: string, idf: double>",
            )
            self.table = table.sparkSession.createDataFrame(head.select(table.columns))
            self.size = head.num_rows
        else:
            self._indexed = with_ngram_index(table, self._by)
            self.table, self.size = (
                self._indexed.drop("gram_index"),
                self._indexed.count(),
            )

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        group_cols: Sequence[str] = (),
        weight_col: str | None = None,
    ) -> Self:
        """Fit a vocabulary on the n-grams in ``df``, separately for each ``group_cols`` group."""
        doc_counts = df.groupBy(*group_cols).agg(
            (F.sum(weight_col) if weight_col else F.count("*")).alias("texts")
        )
        return cls(
            _with_idf(
                compute_ngram_frequencies(df, group_cols, weight_col),
                doc_counts,
                group_cols,
            )
        )

    @classmethod
    def fit_out_of_fold(cls, df: DataFrame, n_splits: int) -> Self:
        """Fit a vocabulary for each ``fold`` on all other folds. Counts are computed once per fold and reused."""
        other_folds = F.explode(
            F.array_remove(F.sequence(F.lit(1), F.lit(n_splits)), F.col("fold"))
        ).alias("fold")

        def sum_other_folds(counts: DataFrame, *keys: str) -> DataFrame:
            return (
                counts.select(*keys, "texts", other_folds)
                .groupBy("fold", *keys)
                .agg(F.sum("texts").alias("texts"))
            )

        doc_counts = sum_other_folds(
            df.groupBy("fold").agg(F.count("*").alias("texts"))
        )
        return cls(
            _with_idf(
                sum_other_folds(compute_ngram_frequencies(df, ["fold"]), "gram"),
                doc_counts,
                ["fold"],
            )
        )

    def with_count_vectors(self, df: DataFrame) -> DataFrame:
        """Add a sparse vector as ascending ``indices`` and their ``counts``, and the number of ``unseen`` n-grams."""
        unseen_count = F.aggregate(
            "counts", F.size("grams"), lambda acc, count: acc - count
        )
        return self._match(df).select(
            *df.columns, "indices", "counts", unseen_count.alias("unseen")
        )

    def with_tfidf(self, df: DataFrame) -> DataFrame:
        """Add L2-normalized TF-IDF ``features`` for the in-vocabulary n-grams."""
        weights = F.zip_with("counts", "entries.idf", lambda count, idf: count * idf)
        features = build_feature_array(
            F.col("entries.gram"), l2_normalize(F.col("_weights"))
        )
        return (
            self._match(df)
            .withColumn("_weights", weights)
            .select(*df.columns, features.alias("features"))
        )

    def _token(self, ngram: Column) -> Column:
        """Build a lookup token from an n-gram and its training set. The length prefix prevents collisions."""
        return (
            F.concat_ws(":", F.length(ngram), ngram, *self._by) if self._by else ngram
        )

    def _match(self, df: DataFrame) -> DataFrame:
        """Add the ascending ``indices`` of each row's in-vocabulary n-grams, with their ``counts`` and ``entries``."""
        return (
            self._match_in_place(df) if self.is_broadcast else self._match_by_join(df)
        )

    def _match_in_place(self, df: DataFrame) -> DataFrame:
        tokens = F.transform("grams", self._token) if self._by else F.col("grams")
        vectorized = self._counter.transform(df.withColumn("_tokens", tokens))
        return vectorized.withColumn("_vector", F.unwrap_udt("_vector")).select(
            *df.columns,
            "_vector.indices",
            F.col("_vector.values").cast("array<int>").alias("counts"),
            F.transform("_vector.indices", lambda index: self._entries[index]).alias(
                "entries"
            ),
        )

    def _match_by_join(self, df: DataFrame) -> DataFrame:
        """Look up each distinct document once. Both joins are salted because n-grams and documents can be skewed."""
        doc_keys = [*self._by, "grams"]
        ngram_counts = count_ngrams(df.select(*doc_keys).distinct(), doc_keys)
        entry = F.when(
            F.col("idf").isNotNull(),
            F.struct("gram_index", "gram", "idf", "occurrences"),
        )
        matched = (
            salted_join(
                ngram_counts, self._indexed, [*self._by, "gram"], salt_by=["grams"]
            )
            .groupBy(*doc_keys)
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        )
        return (
            salted_join(df, matched, doc_keys, salt_by=df.columns)
            .withColumn("entries", F.coalesce("entries", F.array()))
            .withColumns(
                {
                    "indices": F.col("entries.gram_index"),
                    "counts": F.col("entries.occurrences"),
                }
            )
        )
