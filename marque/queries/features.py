"""Queries that expose classifier features as tables for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.functions.vins import vehicle_attrs, wmi
from marque.operators.features import (
    explode_features,
    count_ngrams,
    with_ngrams,
    with_hashed_features,
)
from marque.operators.folds import N_SPLITS, round_robin_fold
from marque.operators.vocabulary import (
    Vocabulary,
    compute_ngram_frequencies,
    with_ngram_index,
)
from marque.sources.tables import read_table


def _read_pair_bigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_ngrams(read_table(spark, sf_dir, "training_pairs")).select(
        "pair_id", "grams"
    )


def _build_ngram_counts_sql(source: str, key: str, lengths: str = "2") -> str:
    """Build SQL that counts the n-grams of the given lengths in each row of a table."""
    return rf"""
    SELECT {key}, substr(text, start, n) AS gram, n, CAST(count(*) AS INTEGER) AS occurrences
    FROM (SELECT {key}, regexp_replace(lower(substr(vin, 4, 7)), '[\s\v\x1c-\x1f\x85\pZ]{{2,}}', ' ', 'g') AS text
        FROM {source}), range(1, 8) AS starts(start), unnest([{lengths}]) AS lengths(n)
    WHERE start + n - 1 <= length(text) GROUP BY ALL"""


_BIGRAMS = f"""bigrams AS ({_build_ngram_counts_sql("training_pairs", "pair_id")}),
vocabulary AS (
    SELECT gram, CAST(row_number() OVER (ORDER BY gram) - 1 AS INTEGER) AS gram_index, count(*) AS pairs,
        CAST(sum(occurrences) AS BIGINT) AS occurrences
    FROM bigrams GROUP BY gram)"""


def extract_vin_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each training VIN with its manufacturer prefix (WMI), attribute section and model."""
    feature_cols = wmi("vin").alias("wmi"), vehicle_attrs("vin").alias("vehicle_attrs")
    return read_table(spark, sf_dir, "training_pairs").select(
        "pair_id", "vin", *feature_cols, "model"
    )


EXTRACT_VIN_FEATURES_SQL = """
SELECT pair_id, vin, substr(vin, 1, 3) AS wmi, substr(vin, 4, 7) AS vehicle_attrs, model FROM training_pairs
"""


def bigram_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each bigram in the training VINs with its feature index and frequencies."""
    vocabulary = with_ngram_index(
        compute_ngram_frequencies(_read_pair_bigrams(spark, sf_dir))
    )
    return vocabulary.select(
        "gram", "gram_index", F.col("texts").alias("pairs"), "occurrences"
    )


BIGRAM_VOCABULARY_SQL = f"WITH {_BIGRAMS} SELECT * FROM vocabulary"


def bigram_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each training VIN as a sparse vector of bigram counts."""
    pairs = _read_pair_bigrams(spark, sf_dir)
    vocabulary = Vocabulary.fit(pairs)
    vectors = vocabulary.with_count_vectors(pairs)
    return vectors.select(
        "pair_id", F.lit(vocabulary.size).alias("size"), "indices", "counts"
    )


BIGRAM_COUNTS_SQL = f"""
WITH {_BIGRAMS},
vectors AS (
    SELECT pair_id, list(gram_index ORDER BY gram) AS indices, list(b.occurrences ORDER BY gram) AS counts
    FROM bigrams b JOIN vocabulary USING (gram) GROUP BY pair_id)
SELECT pair_id, (SELECT CAST(count(*) AS INTEGER) FROM vocabulary) AS size, coalesce(indices, []) AS indices,
    coalesce(counts, []) AS counts
FROM training_pairs LEFT JOIN vectors USING (pair_id)
"""


def ngram_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the character n-grams of length 1 to 3 in each training VIN's attribute section."""
    counts = count_ngrams(
        with_ngrams(read_table(spark, sf_dir, "training_pairs"), ngram_range=(1, 3)),
        ["pair_id"],
    )
    return counts.select("pair_id", "gram", F.length("gram").alias("n"), "occurrences")


NGRAM_COUNTS_SQL = _build_ngram_counts_sql("training_pairs", "pair_id", "1, 2, 3")


def hashed_bigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each training VIN's bigrams with signed feature hashing and L2 normalisation."""
    return explode_features(
        with_hashed_features(_read_pair_bigrams(spark, sf_dir)),
        ["pair_id"],
        "bucket",
        "weight",
    )


def tfidf_bigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the bigrams of each training VIN."""
    pairs = _read_pair_bigrams(spark, sf_dir)
    return explode_features(
        Vocabulary.fit(pairs).with_tfidf(pairs), ["pair_id"], "gram", "weight"
    )


TFIDF_BIGRAMS_SQL = f"""
WITH {_BIGRAMS},
weighted AS (
    SELECT pair_id, gram, b.occurrences * (ln((1 + (SELECT count(*) FROM training_pairs)) / (1 + pairs)) + 1) AS raw
    FROM bigrams b JOIN vocabulary USING (gram))
SELECT pair_id, gram, raw / sqrt(sum(raw * raw) OVER (PARTITION BY pair_id)) AS weight FROM weighted
"""


def fold_tfidf_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute bigram TF-IDF weights for each of five folds, fitting only on the other four to avoid leakage."""
    pairs = _read_pair_bigrams(spark, sf_dir).withColumn(
        "fold", round_robin_fold("pair_id")
    )
    tfidf = Vocabulary.fit_out_of_fold(pairs, N_SPLITS).with_tfidf(pairs)
    return explode_features(tfidf, ["pair_id", "fold"], "gram", "weight").select(
        "pair_id", "gram", "fold", "weight"
    )


FOLD_TFIDF_FEATURES_SQL = f"""
WITH {_BIGRAMS},
folds AS (SELECT pair_id, CAST((pair_id % 5 + 5) % 5 + 1 AS INTEGER) AS fold FROM training_pairs),
sized AS (SELECT *, count(*) OVER () - count(*) OVER (PARTITION BY fold) AS other_pairs FROM folds),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY gram) - count(*) OVER (PARTITION BY gram, fold) AS df
    FROM bigrams JOIN sized USING (pair_id)),
weighted AS (SELECT *, occurrences * (ln((1 + other_pairs) / (1 + df)) + 1) AS raw FROM counted WHERE df > 0)
SELECT pair_id, gram, fold, raw / sqrt(sum(raw * raw) OVER (PARTITION BY pair_id)) AS weight FROM weighted
"""


def vectorize_new_vins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vectorize the VINs to be scored using the training vocabulary, and count their out-of-vocabulary bigrams."""
    vins = (
        read_table(spark, sf_dir, "vin_records")
        .select("vin")
        .filter(F.col("vin") != "")
        .distinct()
    )
    return (
        Vocabulary.fit(_read_pair_bigrams(spark, sf_dir))
        .with_count_vectors(with_ngrams(vins))
        .drop("grams")
    )


VECTORIZE_NEW_VINS_SQL = f"""
WITH {_BIGRAMS},
vins AS (SELECT DISTINCT vin FROM vin_records WHERE vin <> ''),
new_bigrams AS ({_build_ngram_counts_sql("vins", "vin")})
SELECT vin, coalesce(list(gram_index ORDER BY gram) FILTER (gram_index IS NOT NULL), []) AS indices,
    coalesce(list(b.occurrences ORDER BY gram) FILTER (gram_index IS NOT NULL), []) AS counts,
    CAST(coalesce(sum(b.occurrences) FILTER (gram_index IS NULL), 0) AS INTEGER) AS unseen
FROM vins LEFT JOIN new_bigrams b USING (vin) LEFT JOIN vocabulary USING (gram) GROUP BY vin
"""
