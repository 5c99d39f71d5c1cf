"""Small test corpora. All texts are synthetic, and many are deliberate edge cases."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from marque.sources.tables import create_local_dataframe

# The credentials and license lines in these texts are also synthetic.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "ONE",
    "one two",
    " one \t two\r\n",
    "Ünïcode İstanbul ΟΔΟΣ ẞ K ſ 🚗🚗 日本語のテキスト e\u0301",
    "ünïcode İstanbul ΟΔΟΣ ẞ K ſ 🚗🚗 日本語のテキスト e\u0301",
    "no\u00a0break\u2003em\u0085next\x1cunit \x00 nul\x00 \u0301accent",
    "A line that is long enough\n  a LINE that is long enough\t\r\nshort\nshort\n",
    "short\na line that is long enough\n\nÉÉÉÉÉÉÉÉÉÉ\n123456789",
    "éééééééééé\n123456789\nÉÉÉÉÉÉÉÉÉÉ",
    "a b c a b c a b\n#*$%&|<>\n#*$%&|<>\n \n ",
    "MIT License; the Apache--license, GNU General\nPublic LICENSE. commit license mit licenses émit license",
    "it's <|endoftext|> x<|startoftext|>y <s> <0x41> ▁marked",
    "x" * 20_000,
    "ha " * 5_000,
]


def generate_text(seed, n_words=80, vocab_size=3000):
    """Generate random text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join("abcdefghij"[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def replace_random_words(text, seed, n_replacements):
    """Replace ``n_replacements`` random words and return the text as a single line."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def generate_random_strings(seed, fragments, count, fragment_limit):
    """Generate ``count`` strings, each concatenating fewer than ``fragment_limit`` random fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts):
    """Create a ``(doc_id, text)`` DataFrame with sequential ids starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def collect_by_doc_id(df, *columns):
    """Collect values ordered by ``doc_id``: scalars for one column, tuples for several."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [tuple(row[1:]) if len(columns) > 1 else row[1] for row in sorted_rows]


def write_corpus(base_dir, texts, labels=(), urls=()):
    """Write the three corpus tables. ``labels`` holds ``(doc_id, quality)`` pairs."""
    texts, labels, urls = list(texts), list(labels), list(urls)
    tables = {
        "documents": {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(
                [None if n % 5 == 0 else "en" for n in range(len(texts))], pa.string()
            ),
            "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
        },
        "labels": {
            "doc_id": pa.array([doc_id for doc_id, _ in labels], pa.int64()),
            "quality": pa.array([quality for _, quality in labels], pa.int32()),
        },
        "pages": {
            "page_id": pa.array(range(len(urls)), pa.int64()),
            "url": pa.array(urls, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), f"{base_dir}/{name}.parquet")
    return str(base_dir)
