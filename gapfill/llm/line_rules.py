"""Quality rules on lines that many documents of one host share, and on words.

Menus, footers and licence notes repeat over a host's pages. The rule hashes
every normalised line, counts the distinct texts of the host that hold it,
removes lines above the host's limit, and rejects documents that keep too
little. Everything is a built-in expression, aggregate or join: text never
leaves the JVM and only hashes are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfill.llm.columns import set_aside

WORD_GAP = r"[ \x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
#: Bits of a word's position in a sort key; the rest holds part of the window's hash.
POSITION_BITS = 24


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text: runs without ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words stand in a run of ``window`` words that the text holds at least twice.

    Windows are sorted by hash, so equal ones become neighbours, and the words
    under them are counted once. Texts of up to 16 million words are exact.
    """
    low = (1 << POSITION_BITS) - 1

    def count(h: Column) -> Column:
        def window_hash(i: Column) -> Column:
            return F.xxhash64(*(F.get(h, i + k) for k in range(window)))

        keys = F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (window - 1), F.lit(0))),
            lambda _, i: window_hash(i).bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")),
        )

        def position(key: Column) -> Column:
            return key.bitwiseAND(F.lit(low)).cast("int")

        def same(key: Column, other: Column) -> Column:
            near = key.bitwiseXOR(other).between(0, low)
            return F.coalesce(near & (window_hash(position(key)) == window_hash(position(other))), F.lit(False))

        def covered(keys: Column) -> Column:
            twice = F.filter(keys, lambda key, i: same(key, F.get(keys, i - 1)) | same(key, F.get(keys, i + 1)))
            start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-window).alias("last"))
            return F.aggregate(
                F.sort_array(F.transform(twice, position)),
                start,
                lambda a, p: F.struct((a["n"] + F.least(F.lit(window), p - a["last"])).alias("n"), p.alias("last")),
                lambda a: a["n"],
            )

        return let(F.sort_array(keys), covered)

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def word_statistics(text: Column, words: Column) -> dict[str, Column]:
    """Word, symbol and repetition counts of a text; all 0 for a null or empty one."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


def normalised_lines(text: Column) -> Column:
    """Lines in lower case, trimmed, with every number as 0; blank lines are left out."""
    lines = F.split(F.regexp_replace(F.lower(text), "[0-9]+", "0"), "\n")
    return F.filter(F.transform(lines, lambda x: F.trim(x)), lambda x: x != "")


def remove_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_docs: int = 20,
    max_share: float = 0.01,
    keep_share: float = 0.3,
) -> DataFrame:
    """``docs`` with ``clean_text``, ``n_common_lines``, ``share_left`` and ``depleted``.

    A line is common if more than ``min_docs`` distinct texts of its host hold
    it, and more than ``max_share`` of the host's distinct texts. A document is
    depleted if common lines take up so much that less than ``keep_share`` of
    its characters stay. Copies of one text count once, so copying alone never
    makes its lines common.

    Null and empty texts have no lines and are not depleted. A null host is a
    host of its own. Existing columns stay; ones named like the new ones are
    replaced.
    """
    new = ["clean_text", "n_common_lines", "share_left", "depleted"]
    text = F.col(text_col)
    sized = F.transform(normalised_lines(text), lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("chars")))
    keys = {"_host": F.coalesce(F.col(host_col).cast("string"), F.lit("")), "_text": F.xxhash64(text), "_lines": F.coalesce(sized, F.array())}
    docs, back = set_aside(docs.drop(*new), *keys, "_common")
    docs = docs.withColumns(keys)

    held = docs.select("_host", "_text", F.explode(F.array_distinct("_lines.line")).alias("line")).distinct()
    hosts = docs.select("_host", "_text").distinct().groupBy("_host").agg(F.count("*").alias("texts"))
    counts = held.groupBy("_host", "line").agg(F.count("*").alias("n")).where(F.col("n") > min_docs)
    common = counts.join(hosts, "_host").where(F.col("n") > max_share * F.col("texts")).select("_host", "line")
    by_text = held.join(common, ["_host", "line"]).groupBy("_host", "_text").agg(F.collect_set("line").alias("_common"))

    docs = docs.join(by_text, ["_host", "_text"], "left").withColumn("_common", F.coalesce("_common", F.array().cast("array<long>")))
    total = F.aggregate("_lines", F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    gone = F.filter("_lines", lambda x: F.array_contains(F.col("_common"), x["line"]))
    lost = F.aggregate(gone, F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    clean = F.filter(F.split(text, "\n"), lambda x: ~F.exists(normalised_lines(x), lambda y: F.array_contains(F.col("_common"), F.xxhash64(y))))
    docs = docs.withColumns(
        {
            "clean_text": F.array_join(clean, "\n"),
            "n_common_lines": F.size(gone),
            "share_left": F.when(total > 0, 1 - lost / total).otherwise(1.0),
        }
    )
    return back(docs.withColumn("depleted", F.col("share_left") < keep_share).drop("_host", "_text", "_lines", "_common"))
