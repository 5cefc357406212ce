"""Document schema, join key and word definitions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
DOCUMENT_KEY = ["doc", "variant"]
MAX_ID = 2**63 - 1

WHITESPACE_CHARS = " \t\n\v\f\r"
WHITESPACE_CHAR_CLASS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHAR_CLASS}]+"


def select_keyed_documents(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select a composite join key, ``doc_id``, ``text`` and the given columns.

    The key distinguishes different texts that share an id, and is equal for duplicate rows. Its
    first column, ``doc``, sorts documents by id. Null ids get a hash-based surrogate that sorts
    last and keeps their keys spread out, however many there are.
    """
    doc_id = F.col("doc_id").cast("bigint")
    surrogate_id = MAX_ID - F.pmod(F.xxhash64("text"), F.lit(2**48))
    return docs.select(
        F.coalesce(doc_id, surrogate_id).alias("doc"),
        F.hash("text").alias("variant"),
        doc_id.alias("doc_id"),
        "text",
        *columns,
    )


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def words_with_spacing(text: Column | str) -> Column:
    """Extract words with their trailing whitespace so that truncated text keeps its line breaks."""
    return F.regexp_extract_all(
        text, F.lit(f"{WORD_PATTERN}[{WHITESPACE_CHAR_CLASS}]*"), 0
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim, returning an empty string for null."""
    whitespace_pattern = (
        rf"[{WHITESPACE_CHAR_CLASS}](?:[{WHITESPACE_CHAR_CLASS}]+|(?<!\x20))"
    )
    return F.coalesce(
        F.trim(F.regexp_replace(text, whitespace_pattern, " ")), F.lit("")
    )


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often the lambdas in ``body`` reference it.

    Otherwise Spark may re-evaluate it for every array element that a lambda processes.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))
