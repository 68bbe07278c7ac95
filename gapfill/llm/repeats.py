"""Remove long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else, in the same text or another, is removed. Matches never cross texts.

Each window of ``length`` bytes is represented by its smallest 50-byte
substring (by hash), its anchor. Equal windows have equal anchors at the same
place, so only windows around one anchor need to be compared, and one row
describes all neighbouring windows with one anchor. Anchors that occur once
are dropped after one count. If all texts around an anchor are equal, it is
settled by that count too. The remaining surroundings are fetched once each
and meet in one task per anchor, where a suffix array finds what they share.
Anchors with more surroundings than a task should hold, as at the edge of a
passage that many texts quote, have all their windows counted by hash instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from gapfill.llm.columns import set_aside
from gapfill.llm.scratch import Scratch
from gapfill.llm.suffixes import common_prefixes, suffix_array
from gapfill.llm.textbytes import Hasher, chunks, utf8

ANCHOR = 50
PLACE_BITS = 28
#: Bytes of text in which a task looks for anchors at once; the arrays over them take some eighty times as much.
PIECE_BYTES = 1 << 20
#: More surroundings than this are first divided by what they must share.
TOGETHER = 32
#: Surroundings of one anchor that one task compares, at most.
IN_TASK = 4096
#: Rows of one anchor that stay together in a join.
TOGETHER_ROWS = 10_000


def text_key(text: Column) -> list[Column]:
    """Columns that tell distinct texts apart; null is the empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return [F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("text_bytes")]


def whole_characters(raw: Column) -> Column:
    """Bytes as text, without characters that a cut has left incomplete."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values (van Herk and Gil-Werman)."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For each run of windows with one anchor: its text's number, the anchor's
    place, the first and last window start (all in ``data``), the anchor's hash
    and that of everything the windows cover."""
    if len(data) < length:
        return (np.zeros(0, dtype=np.int64),) * 4 + (np.zeros(0, dtype=np.uint64),) * 2
    hasher, at = Hasher(data), np.arange(len(data) - ANCHOR + 1)
    keys = hasher(at, at + ANCHOR)
    low = np.uint64((1 << PLACE_BITS) - 1)
    anchor = (_smallest((keys & ~low) | at.astype(np.uint64), length - ANCHOR + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    whole = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[text + 1])
    change = np.ones(len(whole), dtype=bool)
    change[1:] = (anchor[whole[1:]] != anchor[whole[:-1]]) | (text[whole[1:]] != text[whole[:-1]])
    first = np.flatnonzero(change)
    start, stop = whole[first], whole[np.append(first[1:], len(whole)) - 1] if len(whole) else whole
    place = anchor[start]
    around = hasher(start, stop + length) + (place - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return text[start], place, start, stop, keys[place], around


def _anchor_batches(length: int, piece_bytes: int):
    """Anchors of all texts. A text longer than a piece is read in parts that share the bytes of one window."""

    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            for at, _, part, ends in chunks(data, offsets, piece_bytes):
                long = len(ends) == 2
                for skip in range(0, len(part), piece_bytes) if long else [0]:
                    piece = part[skip : skip + piece_bytes + length - 1] if long else part
                    text, place, start, stop, key, around = anchors(piece, np.array([0, len(piece)]) if long else ends, length)
                    row, base = pa.array(text + at), ends[text] - skip
                    places = [pa.array((x - base).astype(np.int32)) for x in (place, start, stop)]
                    hashes = [pa.array(x.view(np.int64)) for x in (key, around)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(row), batch.column(1).take(row), *places, *hashes],
                        ["text_hash", "text_bytes", "place", "start", "stop", "anchor", "around"],
                    )

    return run


def _around_batches(length: int):
    """Cut the surroundings of the wanted anchors out of their texts."""

    def run(batches):
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1)):
                raw = (text.as_py() or "").encode()
                rows = wanted.as_py()
                columns = [pa.array([w[k] for w in rows], t) for k, t in (("anchor", pa.int64()), ("around", pa.int64()), ("n", pa.int64()))]
                lead = pa.array([w["place"] - w["start"] for w in rows], pa.int32())
                cut = pa.array([raw[w["start"] : w["stop"] + length] for w in rows], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, lead, cut], ["anchor", "around", "n", "lead", "bytes"])

    return run


def shared_parts(around: list[tuple[int, bytes]], length: int) -> list[tuple[int, int] | None]:
    """What each of the strings around one anchor shares with another one.

    ``around`` holds distinct (bytes before the anchor, string) pairs. The
    result is the part, relative to the anchor, that is covered by strings of
    ``length`` bytes found at the same place in another one.
    """
    out: list[tuple[int, int] | None] = [None] * len(around)

    def found(i: int, start: int, end: int) -> None:
        known = out[i]
        out[i] = (min(start, known[0]), max(end, known[1])) if known else (start, end)

    # Windows start between `least` and `most` bytes before the anchor.
    todo = [(range(len(around)), 0, length - ANCHOR)] if len(around) > 1 else []
    while todo:
        members, least, most = todo.pop()
        if len(members) > TOGETHER and least < most:
            half = (least + most) // 2
            for low, high in ((least, half), (half + 1, most)):
                core: dict[bytes, list[int]] = {}
                for i in members:
                    lead, raw = around[i]
                    if lead >= low and len(raw) - lead >= length - high:
                        core.setdefault(raw[lead - low : lead + length - high], []).append(i)
                todo += [(alike, low, high) for alike in core.values() if len(alike) > 1]
        elif least == most:
            for i in members:
                found(i, -least, length - least)
        else:
            _compare([(i, *around[i]) for i in members], least, most, length, found)
    return out


def _compare(members, least: int, most: int, length: int, found) -> None:
    """Find shared parts with a suffix array.

    The strings are lined up at their anchor. Columns in which the same strings
    agree with each other are one symbol, so near copies become a few symbols.
    """
    width, m = most + length - least, len(members)
    table = np.repeat(-1 - np.arange(m, dtype=np.int32)[:, None], width, axis=1)
    for row, (_, lead, raw) in enumerate(members):
        skip = most - lead
        part = np.frombuffer(raw, dtype=np.uint8)[max(0, -skip) :][: width - max(0, skip)]
        table[row, max(0, skip) : max(0, skip) + len(part)] = part
    equal = table[:, None, :] == table[None, :, :]
    cuts = np.append(np.flatnonzero(np.append(True, (equal[:, :, 1:] != equal[:, :, :-1]).any(axis=(0, 1)))), width)
    runs = len(cuts) - 1
    symbols = equal[:, :, cuts[:-1]].argmax(axis=1) + np.arange(runs) * m
    ends = np.arange(runs * m, runs * m + m)[:, None]
    s = np.concatenate([symbols, ends], axis=1).ravel().tolist()
    order = suffix_array(s)
    shared = common_prefixes(s, order) + [0]
    cuts = cuts.tolist()
    for k, i in enumerate(order):
        row, run = divmod(i, runs + 1)
        start, end = cuts[run], cuts[run + max(shared[k], shared[k + 1])]
        if end - start >= length:
            found(members[row][0], start - most, end - most)


def _shared_batches(length: int):
    """Shared parts of all surroundings; the rows of an anchor follow each other."""

    def settle(anchor: int, group: dict) -> list[tuple]:
        parts = shared_parts([(lead, raw) for lead, raw, _ in group.values()], length)
        out = []
        for (around, (lead, raw, n)), part in zip(group.items(), parts):
            if n > 1:
                part = (-lead, len(raw) - lead)
            if part:
                out.append((anchor, around, *part))
        return out

    def run(batches):
        anchor, group, out = None, {}, []
        for batch in batches:
            for a, around, n, lead, raw in zip(*(c.to_pylist() for c in batch.columns)):
                if a != anchor:
                    out += settle(anchor, group)
                    anchor, group = a, {}
                group[around] = (lead, raw, n)
            yield _part_rows(out)
            out = []
        yield _part_rows(settle(anchor, group))

    return run


def _window_batches(length: int):
    """Every window of the surroundings: how far it starts before the anchor, and its hash."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                raw = part.column(4).to_pylist()
                sizes = np.array([len(x) for x in raw])
                n = sizes - length + 1
                row = np.repeat(np.arange(len(raw)), n)
                skip = np.arange(len(row)) - (np.cumsum(n) - n)[row]
                start = (np.cumsum(sizes) - sizes)[row] + skip
                window = Hasher(np.frombuffer(b"".join(raw), dtype=np.uint8))(start, start + length)
                before = (part.column(3).to_numpy()[row] - skip).astype(np.int32)
                columns = [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(before), pa.array(window.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "around", "before", "window"])

    return run


def _counted_parts(around: DataFrame, length: int) -> DataFrame:
    """Shared parts like those of ``_shared_batches``, for any number of surroundings of one anchor."""
    windows = around.mapInArrow(_window_batches(length), "anchor long, around long, before int, window long")
    same = ["anchor", "before", "window"]
    again = windows.groupBy(*same).agg(F.count("*").alias("n")).where("n > 1").select(*same)
    found = windows.join(again.hint("shuffle_hash"), same, "left_semi").select("anchor", "around", (-F.col("before")).alias("low"), (length - F.col("before")).alias("high"))
    whole = around.where("n > 1").select("anchor", "around", (-F.col("lead")).alias("low"), (F.length("bytes") - F.col("lead")).alias("high"))
    return found.unionByName(whole).groupBy("anchor", "around").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def _join_dealt(rows: DataFrame, values: DataFrame, keys: list[str], scratch: Scratch) -> DataFrame:
    """``rows`` with the one row of ``values`` for their keys, which also tells their number ``n``.

    The rows of a common key are dealt out to several tasks, each of which gets
    that row.
    """
    values = scratch.save(values, "values")
    tasks = F.ceil(F.col("n") / TOGETHER_ROWS).cast("int")
    common = scratch.save(values.where(F.col("n") > TOGETHER_ROWS).select(*keys, tasks.alias("tasks")), "common")  # one for 10,000 rows, at most
    rows = rows.join(common, keys, "left").withColumn("part", F.pmod(F.xxhash64("text_hash", "place"), F.coalesce("tasks", F.lit(1))))
    values = values.withColumn("part", F.explode(F.sequence(F.lit(0), tasks - 1))).drop("n")
    return rows.join(values.hint("shuffle_hash"), [*keys, "part"]).drop("tasks", "part")


def _part_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (("anchor", pa.int64()), ("around", pa.int64()), ("low", pa.int32()), ("high", pa.int32()))
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, (_, t) in enumerate(kinds)], [name for name, _ in kinds])


def _cut_batches(text_at: int, spans_at: int, names: list[str]):
    def run(batches):
        for batch in batches:
            kept, removed, runs = [], [], []
            for text, spans in zip(batch.column(text_at), batch.column(spans_at)):
                raw, at, count, out = (text.as_py() or "").encode(), 0, 0, []
                end = -1
                for span in spans.as_py() or ():
                    if span["low"] > end:
                        count += 1
                        out.append(raw[at : span["low"]])
                    at = end = max(end, span["high"])
                out.append(raw[at:])
                kept.append(b"".join(out))
                removed.append(len(raw) - len(kept[-1]))
                runs.append(count)
            columns = [c for k, c in enumerate(batch.columns) if k != spans_at]
            new = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *new], names)

    return run


def remove_repeats(docs: DataFrame, text_col: str = "text", length: int = 200, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``docs`` with ``kept_bytes``, ``n_removed`` and ``n_spans`` (runs removed).

    Null and empty texts keep no bytes. Existing columns stay; ones named like
    the new ones are replaced. A cut may fall inside a character.
    """
    scratch = Scratch(docs.sparkSession, "remove_repeats")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    same_text = ["text_hash", "text_bytes"]
    keyed = docs.select(*text_key(text), text.alias("text"))

    schema = "text_hash long, text_bytes int, place int, start int, stop int, anchor long, around long"
    found = scratch.save(keyed.where(F.col("text_bytes") >= length).mapInArrow(_anchor_batches(length, piece_bytes), schema), "anchors")
    repeated = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("around") == F.max("around")).alias("settled")).where("n > 1")
    again = scratch.save(_join_dealt(found, repeated, ["anchor"], scratch), "again")
    scratch.drop("anchors")

    first = F.min(F.struct(*same_text, "place", "start", "stop"))
    kinds = scratch.save(again.groupBy("anchor", "around", "settled").agg(F.count("*").alias("n"), first.alias("at")), "kinds")
    wanted = kinds.where("not settled")
    wanted = wanted.select("at.*", "anchor", "around", "n").groupBy(*same_text)
    wanted = wanted.agg(F.collect_list(F.struct("anchor", "around", "n", "place", "start", "stop")).alias("wanted"))
    around = keyed.join(wanted.hint("shuffle_hash"), same_text).select("text", "wanted")
    around = around.mapInArrow(_around_batches(length), "anchor long, around long, n long, lead int, bytes binary")
    crowded = kinds.where("not settled").groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > IN_TASK).select("anchor")
    crowded, counted = scratch.save(crowded, "crowded"), None
    if not crowded.isEmpty():
        around = scratch.save(around, "around")
        counted = scratch.save(_counted_parts(around.join(F.broadcast(crowded), "anchor", "left_semi"), length), "counted")
        around = around.join(F.broadcast(crowded), "anchor", "left_anti")
    around = around.repartition("anchor").sortWithinPartitions("anchor")
    parts = scratch.save(around.mapInArrow(_shared_batches(length), "anchor long, around long, low int, high int"), "parts")
    if counted is not None:
        parts = parts.unionByName(counted)

    # Where all surroundings are equal, everything that the windows cover repeats.
    low, high = F.col("at.start") - F.col("at.place"), F.col("at.stop") + length - F.col("at.place")
    parts = parts.unionByName(kinds.where("settled").select("anchor", "around", low.alias("low"), high.alias("high")))
    parts = parts.join(kinds.select("anchor", "around", "n"), ["anchor", "around"])
    spans = _join_dealt(again, parts, ["anchor", "around"], scratch)
    spans = spans.select(*same_text, (F.col("place") + F.col("low")).alias("low"), (F.col("place") + F.col("high")).alias("high"))
    spans = spans.distinct().groupBy(*same_text).agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("_spans"))
    spans = scratch.save(spans, "spans")

    new = ["kept_bytes", "n_removed", "n_spans"]
    docs, back = set_aside(docs.drop(*new), "_text_hash", "_text_bytes", "_spans")
    keys = {f"_{c}": k for c, k in zip(same_text, text_key(text))}
    joined = docs.withColumns(keys).join(spans.toDF("_text_hash", "_text_bytes", "_spans").hint("shuffle_hash"), list(keys), "left")
    joined = joined.select(*docs.columns, "_spans")
    fields = [*docs.schema, StructField("kept_bytes", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())]
    position = next(k for k, c in enumerate(docs.columns) if c.lower() == text_col.lower())
    return back(joined.mapInArrow(_cut_batches(position, len(docs.columns), [f.name for f in fields]), StructType(fields)))
