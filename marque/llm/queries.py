"""Report queries that run each corpus operator on a directory of tables, as functions of ``(spark, sf_dir)``.

Reports return checksums instead of texts and token ids, so runs are cheap to compare. Where all or part of a result
can be expressed in SQL, the query is followed by a DuckDB reference query that the tests compare it against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.llm.exact_dedup import exact_duplicate_groups
from marque.llm.licenses import scan_licenses
from marque.llm.line_dedup import dedup_lines
from marque.llm.near_dedup import SimilarityConfig, near_duplicate_clusters
from marque.llm.packing import pack
from marque.llm.piece_model import PieceModel
from marque.llm.pieces import encode_texts
from marque.llm.quality import fit_quality_model, score_quality
from marque.llm.secret_scan import find_secrets
from marque.llm.sharding import assign_shards
from marque.llm.stages import SEQUENCE_TOKENS, TOKENIZER
from marque.llm.tables import read_table
from marque.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from marque.llm.urls import ALLOW, BLOCK, Rule, classify_urls

SHARDS = 16
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Baseline findings that the reports count separately, regardless of any rules added to the scanners.
BASE_NOTICES = ("mit license", "apache license", "general public license")
BASE_SECRETS = ("assign", "access", "hex")


def _utf8_text() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (two-word shingles, similarity >= 0.8) and whether it is kept."""
    return near_duplicate_clusters(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[n:n + 1], ' ') FOR n IN range(1, greatest(len(words), 2))])
        AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token id checksum and its position in a 2048-token sequence."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    pieces = tokenize_into_pieces(docs, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS)
    checksummed = pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")
    )
    return pack(checksummed, SEQUENCE_TOKENS)


def url_filter_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, with the matching rule or terms."""
    classified = classify_urls(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES
    )
    terms = F.array_join(F.concat("strict_terms", "soft_terms"), ",").alias("terms")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", terms, "soft_weight"
    )


URL_RULE_MATCHES_SQL = """
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY ALL"""


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards whose row counts differ by at most one, co-locating identical texts."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 1).alias("size"),
        F.crc32(_utf8_text()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and a score for how permissive they are."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    scanned = scan_licenses(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


BASE_NOTICES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded),
notices AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER text = 'public' AND lead(word, 2) OVER text = 'license' THEN 'gpl'
        END AS label
    FROM numbered WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN notices USING (doc_id) GROUP BY ALL"""


def quality_filter_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and a model trained on ``labels``."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = score_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


QUALITY_COUNTS_SQL = r"""
WITH parts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
triples AS (
    SELECT doc_id, place, word, lead(word) OVER text AS second, lead(word, 2) OVER text AS third
    FROM numbered WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM triples QUALIFY count(third) OVER (PARTITION BY doc_id, word, second, third) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)"""


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which member is kept."""
    return exact_duplicate_groups(read_table(spark, sf_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents)
SELECT doc_id, first(doc_id) OVER (PARTITION BY squeezed ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY squeezed) AS group_size, doc_id = keep_id AS kept, sha256(squeezed) AS text_sha256
FROM texts"""


def sentencepiece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(
        docs, PieceModel.load(get_tokenizer_path(PIECE_MODEL)), check=True
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", "round_trip"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans as ``kind:start:end``. The secrets themselves are not returned."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return find_secrets(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_SECRETS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_SECRETS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of lines in lower-id documents, and hash the remaining text."""
    deduplicated = dedup_lines(read_table(spark, sf_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(_utf8_text(), 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
