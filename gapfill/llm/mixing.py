"""Sample a corpus so that its mix of sources, languages and topics meets targets.

Iterative proportional fitting rakes the token weights of (source, language,
topic) cells until every marginal agrees with its target. Documents are then
drawn with a probability in proportion to their cell's weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from gapfill.llm.scratch import Scratch
from gapfill.llm.textbytes import LOWER, WORD_SPACE, Hasher, chunks, spans, utf8

FEATURES = 256
#: Texts that a language needs for topics of its own, and how many of them, about, the first guess of its topics rests on.
OWN_ROWS, FIRST_ROWS = 200, 1_000
#: Profiles are stored as whole numbers, so that their sums do not depend on the order of the rows.
SCALE = 65_535
#: Documents of a cell that are drawn from together, about.
DRAWN_ROWS = 500


def _word_profiles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of the square roots of hashed word counts, and each text's number of words."""
    data = LOWER[data]
    starts, ends, n = spans(~WORD_SPACE[data], offsets)
    column = (Hasher(data)(starts, ends) % np.uint64(FEATURES)).astype(np.int64)
    at = np.repeat(np.arange(len(n)), n) * FEATURES + column
    counts = np.sqrt(np.bincount(at, minlength=len(n) * FEATURES).reshape(-1, FEATURES))
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9), n


def _profile_batches(batches):
    """The profiles of all texts with words."""
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        for at, to, part, ends in chunks(data, offsets):
            profiles, n = _word_profiles(part, ends)
            profiles = np.rint(profiles[n > 0] * SCALE).astype(np.uint16)
            langs = batch.column(1).slice(at, to - at).filter(pa.array(n > 0))
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in profiles], pa.binary()), langs], ["profile", "lang"])


def _points(profiles: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(profiles.to_pylist()), dtype=np.uint16).reshape(-1, FEATURES)


def _nearest(points: np.ndarray, langs: np.ndarray, centres: dict[str, np.ndarray]) -> np.ndarray:
    """Each point's topic among those of its language; languages without topics of their own share those of ""."""
    topic = np.zeros(len(points), dtype=np.int32)
    for name in set(langs):
        own = langs == name
        topic[own] = (points[own] @ centres.get(name, centres[""]).T).argmax(axis=1)
    return topic


def _topic_sums(centres: dict[str, np.ndarray]):
    """The sum of the profiles nearest to each centre, one row for each centre and task."""

    def run(batches):
        sums = {name: np.zeros((len(c), FEATURES), dtype=np.int64) for name, c in centres.items()}
        for batch in batches:
            points, langs = _points(batch.column(0)), np.array(batch.column(1).to_pylist(), dtype=object)
            topic = _nearest(points.astype(np.float64), langs, centres)
            for name in set(langs):
                for k in np.unique(topic[langs == name]):
                    sums[name][k] += points[(langs == name) & (topic == k)].sum(axis=0, dtype=np.int64)
        rows = [(name, k, total.tolist()) for name, own in sums.items() for k, total in enumerate(own) if total.any()]
        yield pa.RecordBatch.from_pylist([dict(zip(("lang", "topic", "sums"), r)) for r in rows], pa.schema([("lang", pa.string()), ("topic", pa.int32()), ("sums", pa.list_(pa.int64()))]))

    return run


def _fit_topics(texts: DataFrame, topics: int, seed: int, rounds: int = 12, tolerance: float = 1e-3) -> dict[str, np.ndarray]:
    """The centres of each language's topics, by spherical k-means over all texts.

    The first centres come from a few texts of each language. Every round then
    assigns all texts and sums their profiles in Spark; only the sums, one for each
    topic, come to the driver. It ends once no centre moves by more than ``tolerance``.
    """
    profiles = Scratch(texts.sparkSession, "topics").save(texts.mapInArrow(_profile_batches, "profile binary, lang string"), "profiles")
    own = [r.lang for r in profiles.groupBy("lang").count().where(F.col("count") >= OWN_ROWS).collect()]
    profiles = profiles.withColumn("lang", F.when(F.col("lang").isin(own), F.col("lang")).otherwise(""))
    # Equal profiles share a slot, so a text with many copies is taken once.
    slots = profiles.groupBy("lang", F.pmod(F.xxhash64("profile"), F.lit(FIRST_ROWS)).alias("slot")).agg(F.min("profile").alias("profile"))
    first = slots.select("profile", "lang").toArrow().combine_chunks()
    points, langs = _points(first["profile"]) / SCALE, np.array(first["lang"].to_pylist(), dtype=object)
    centres = {name: _cluster(points[langs == name], topics, seed) for name in {"", *langs}}
    for _ in range(rounds):
        sums = profiles.mapInArrow(_topic_sums(centres), "lang string, topic int, sums array<long>")
        sums = sums.select("lang", "topic", F.posexplode("sums").alias("at", "sum")).groupBy("lang", "topic", "at").agg(F.sum("sum").alias("sum")).toArrow()
        moved = {name: np.zeros_like(c) for name, c in centres.items()}
        for name, topic, at, total in zip(*(c.to_pylist() for c in sums.columns)):
            moved[name][topic, at] = total
        for name, new in moved.items():
            new[~new.any(axis=1)] = centres[name][~new.any(axis=1)]  # a centre without texts stays
            new /= np.maximum(np.linalg.norm(new, axis=1, keepdims=True), 1e-9)
        far = max(np.abs(moved[name] - centres[name]).max() for name in centres)
        centres = moved
        if far < tolerance:
            break
    return centres


def with_topics(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", topic_col: str = "topic", tokens_col: str = "n_tokens", topics: int = 8, seed: int = 0
) -> DataFrame:
    """``docs`` with a topic (0 to ``topics`` - 1) of its language and its number of words.

    Topics are clusters of word profiles, fitted on all texts; rare languages
    share theirs. Null and empty texts have no tokens and topic 0. Existing
    columns stay; ones named ``topic_col`` or ``tokens_col`` are replaced.
    """
    docs = docs.drop(topic_col, tokens_col)
    centres = _fit_topics(docs.select(F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang")), topics, seed)
    at, by = (next(k for k, c in enumerate(docs.columns) if c.lower() == name.lower()) for name in (text_col, lang_col))
    schema = StructType([*docs.schema, StructField(topic_col, IntegerType()), StructField(tokens_col, LongType())])

    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(at))
            names = np.array(batch.column(by).cast(pa.string()).fill_null("").to_pylist(), dtype=object)
            for first, to, part, ends in chunks(data, offsets):
                profiles, n = _word_profiles(part, ends)
                columns = [c.slice(first, to - first) for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(_nearest(profiles, names[first:to], centres)), pa.array(n)], schema.names)

    return docs.mapInArrow(run, schema)


def _cluster(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Centres of spherical k-means; fewer points give fewer centres."""
    if not len(points):
        return np.zeros((1, FEATURES))
    points = points[np.lexsort(points.T[::-1])]
    rng = np.random.default_rng(seed)
    centres, far = np.zeros((0, FEATURES)), np.ones(len(points))
    while len(centres) < k and far.max() > 1e-6:  # points far from all earlier centres are the likelier next ones
        centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        far = np.maximum(1 - (points @ centres.T).max(axis=1), 0)
    for _ in range(25):
        near = (points @ centres.T).argmax(axis=1)
        for c in range(len(centres)):
            if (near == c).any():
                centres[c] = points[near == c].sum(axis=0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def rake(cells: DataFrame, targets: dict[str, str], scratch: Scratch, tolerance: float = 0.01, rounds: int = 12) -> DataFrame:
    """``cells`` (columns and ``tokens``) with the ``weight`` that meets all targets.

    ``targets`` names, for each margin's column, the column with the tokens
    that the cell's value should get. It stops once no step changes a weight by
    more than ``tolerance``, or after ``rounds``: targets that empty cells rule
    out are met as well as they can be.
    """
    cells = cells.withColumns({"weight": F.lit(1.0), "_off": F.lit(0.0)})
    for _ in range(rounds):
        cells = cells.withColumn("_off", F.lit(0.0))
        for column, target in targets.items():
            now = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(column))
            cells = cells.withColumn("_step", F.col(target) / F.greatest(now, F.lit(1e-9)))
            cells = cells.withColumns({"weight": F.col("weight") * F.col("_step"), "_off": F.greatest("_off", F.abs(F.col("_step") - 1))})
        cells = scratch.save(cells.drop("_step"), "cells")
        worst = cells.agg(F.max("_off")).first()[0]
        if worst is None or worst < tolerance:
            break
    return cells.drop("_off")


def _with_targets(cells: DataFrame, keys: dict[str, tuple[str, str, float]], all_tokens: float) -> DataFrame:
    """``cells`` with the tokens that each value of each key should get: a part of what the value it belongs to gets."""
    cells = cells.withColumn("_tall", F.lit(all_tokens))
    for key, (parent, target, power) in keys.items():
        above = [] if parent == "_all" else [parent]
        values = cells.groupBy(*above, key).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("_t"))
        share = F.col("_t") / F.sum("_t").over(Window.partitionBy(*above))  # one row for each value
        values = values.select(key, share.alias("_share"))
        cells = cells.join(values, key).withColumn(target, F.col("_t" + parent[1:]) * F.col("_share")).drop("_share")
    return cells.drop("_tall")


def mix(
    docs: DataFrame,
    margins: dict[str, float],
    within: dict[str, str] | None = None,
    id_col: str = "doc_id",
    tokens_col: str = "n_tokens",
    keep_share: float = 0.8,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with their cell's ``weight``, ``probability`` and whether they are ``kept``.

    ``margins`` gives each column's power: a value with share s of the tokens
    gets a target share in proportion to s to that power, so 1 keeps the mix
    and 0 evens it out. ``within`` names the column that another one's values
    belong to (topics to a language); such values share their owner's target.
    Null is a value of its own.

    Up to ``keep_share`` of all tokens are kept, but never so many that a
    document would need a probability above 1: then the targets could not be met.
    Documents of a cell are drawn at even steps in order of length, so that long
    and short ones are kept in proportion. Equal tables give equal draws. Existing
    columns stay; ones named like the new ones are replaced.
    """
    scratch, within = Scratch(docs.sparkSession, "mixing"), within or {}
    docs = docs.drop("weight", "probability", "kept")
    names = {c: f"_m{k}" for k, c in enumerate(margins)}
    cells = {names[c]: F.to_json(F.struct(*(F.col(x).cast("string").alias(f"v{k}") for k, x in enumerate([c, *([within[c]] if c in within else [])])))) for c in margins}
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"), F.col(tokens_col).alias("n"), *(v.alias(k) for k, v in cells.items()))
    tokens = F.sum(F.greatest(F.coalesce(F.col("n"), F.lit(0)), F.lit(1))).cast("double").alias("tokens")
    totals = scratch.save(rows.groupBy(*cells).agg(tokens, F.count("*").alias("rows")), "tokens")
    all_tokens = totals.agg(F.sum("tokens")).first()[0] or 0.0
    # Owners come before what belongs to them.
    order = sorted(margins, key=lambda c: c in within)
    keys = {names[c]: (names[within[c]] if c in within else "_all", f"_t{names[c][1:]}", margins[c]) for c in order}
    weighted = scratch.save(_with_targets(totals, keys, all_tokens), "targets")
    weighted = rake(weighted, {key: target for key, (_, target, _) in keys.items()}, scratch)

    most = weighted.agg(F.max("weight")).first()[0] or 1.0
    weighted = weighted.select(*cells, "weight", "rows", (F.col("weight") * min(keep_share, 1 / most)).alias("probability"))
    rows = rows.join(weighted, list(cells)).withColumn("group", F.pmod("draw", F.ceil(F.col("rows") / DRAWN_ROWS)))
    line = Window.partitionBy(*cells, "group").orderBy("n", "draw")
    start = F.pmod(F.xxhash64(F.lit(seed), *cells, "group"), F.lit(1 << 40)) / float(1 << 40)
    at = F.row_number().over(line) * F.col("probability") + start
    return rows.select("row.*", "weight", "probability", (F.floor(at) > F.floor(at - F.col("probability"))).alias("kept"))
