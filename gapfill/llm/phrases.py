"""Phrases whose words belong together, mined from a whole corpus.

A phrase can only be frequent if all shorter runs of words in it are. So words
and pairs are counted first, then triples of frequent pairs, then longer runs of
frequent triples, in a table of hashed slots whose size is fixed: a slot may hold
several runs, which can let a rare one pass but never stops a frequent one. What
passes is counted again in a second slot, which few rare runs pass as well
(multistage hashing: Fang et al., 1998). Every word then starts a suffix that ends
before its first rare run. Each core merges equal suffixes of all texts it reads,
and the rest is sent to tasks by leading words. There a multikey three-way quicksort
(Bentley and Sedgewick, 1997) sorts them: the size of each partition of equal
words is the count of a phrase, and partitions that are too small to hold a
frequent one are abandoned.

Suffixes with a very common leading pair would fill one task. They are cut to
each length and sent by all their words instead, so that only equal phrases
meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapfill.llm.scratch import Scratch
from gapfill.llm.textbytes import LOWER, Hasher, chunks, list_array, mix, spans, utf8

SLOT_BITS, RANGE_BITS = 26, 20
#: Occurrences from which a leading pair's suffixes are spread over all tasks.
COMMON = 500_000
#: Suffixes that one task sorts, about.
TASK_ROWS = 1_000_000
#: Bytes of text that a task works on at once, and the slots and suffixes that it merges before it hands them on.
PIECE_BYTES, HELD_SLOTS, HELD_ROWS = 2 << 20, 4_000_000, 600_000

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_GAP = _BREAK.copy()
_GAP[[9, 32]] = True
_END = np.uint64(0)


def _words(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
    """Lower-cased bytes, each word's span, hash and language, and whether the next word continues its piece."""
    data = LOWER[data]
    starts, ends, n = spans(~_GAP[data], offsets)
    piece = np.cumsum(_BREAK[data])[starts] if len(data) else starts
    text = np.repeat(np.arange(len(n)), n)
    follows = np.zeros(len(starts), dtype=bool)
    follows[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    return data, starts, ends, np.maximum(Hasher(data)(starts, ends), np.uint64(1)), langs[text], follows


def _runs(lang: np.ndarray, code: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of each word alone, with the next one, and so on up to ``longest`` words."""
    runs = [mix(lang ^ code)]
    for k in range(1, longest):
        runs.append(mix(runs[-1][: max(0, len(code) - k)] + code[k:]))
    return runs


def _slot(run: np.ndarray, second: bool = False) -> np.ndarray:
    return (run >> np.uint64(32 * second) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def _likely(bits: np.ndarray, runs: list[np.ndarray], follows: np.ndarray, once: int, twice: int) -> list[np.ndarray]:
    """For each size, which runs can be frequent.

    All shorter runs in them can, and so do the slots say: the first ones of up
    to ``once`` words, and the second ones of up to ``twice``.
    """
    likely: list[np.ndarray] = []
    for size, run in enumerate(runs, 1):
        at = np.flatnonzero(likely[-1][:-1] & likely[-1][1:]) if likely else np.arange(len(run))
        if size == 2:
            at = at[follows[at]]
        for second, counted in enumerate((once, twice)):
            if size <= counted:
                at = at[_has(bits, _slot(run[at], bool(second)))]
        likely.append(np.zeros(len(run), dtype=bool))
        likely[-1][at] = True
    return likely


def _texts(batches) -> Iterator[tuple]:
    for batch in batches:
        langs = batch.column(0).to_numpy().view(np.uint64)
        data, offsets = utf8(batch.column(1))
        for at, to, part, ends in chunks(data, offsets, PIECE_BYTES):
            yield _words(part, ends, langs[at:to])


def _count_slots(known, once: int, twice: int, longest: int):
    """How often each slot is used, as one row for each range of slots.

    Runs of up to ``once`` words have their first slots in ``known``, those of up
    to ``twice`` words their second ones too. Counted are the next slots of all
    runs of up to ``longest`` words that can be frequent.
    """

    def ranges(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        slots, back = np.unique(np.concatenate([s for s, _ in held]), return_inverse=True)
        counts = np.bincount(back, weights=np.concatenate([n for _, n in held])).astype(np.uint32)
        part = slots >> RANGE_BITS
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(slots) else slots
        low = (slots & ((1 << RANGE_BITS) - 1)).astype(np.uint32)
        cut = [(int(part[a]), low[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(first, np.append(first[1:], len(slots)))]
        columns = zip((pa.int32(), pa.binary(), pa.binary()), zip(*cut) if cut else ((), (), ()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for t, c in columns], ["part", "slots", "counts"])

    def run(batches):
        held = [(np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.uint32))]
        bits = np.frombuffer(known.value, dtype=np.uint8) if known else None
        for _, _, _, code, lang, follows in _texts(batches):
            runs = _runs(lang, code, longest)
            likely = _likely(bits, runs, follows, once, twice)
            used = np.concatenate([_slot(runs[k][likely[k]], k < once) for k in range(twice, longest)])
            slots, n = np.unique(used.astype(np.uint32), return_counts=True)
            held.append((slots, n.astype(np.uint32)))
            if sum(len(s) for s, _ in held) > HELD_SLOTS:
                yield ranges(held)
                held = held[:1]
        yield ranges(held)

    return run


def _frequent_slots(least: int, common: int):
    """One bit for each slot of a range: whether it is frequent, and whether it is common."""

    def run(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, slots, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total = totals.setdefault(part, np.zeros(1 << RANGE_BITS, dtype=np.int64))
                total[np.frombuffer(slots, dtype=np.uint32)] += np.frombuffer(counts, dtype=np.uint32)
        bits = [[np.packbits(t >= x, bitorder="little").tobytes() for t in totals.values()] for x in (least, common)]
        uses = [int(t[t >= least].sum()) for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), *(pa.array(b, pa.binary()) for b in bits), pa.array(uses, pa.int64())], ["part", "frequent", "common", "uses"])

    return run


def _has(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 > 0


def _merged(rows: np.ndarray, whole: np.ndarray, n: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """One of each set of equal rows, with the sum of their counts."""
    key = mix(whole.astype(np.uint64) + np.uint64(1))
    for column in rows.T:
        key = mix(key + column)
    _, first, back = np.unique(key, return_index=True, return_inverse=True)
    return rows[first], whole[first], np.bincount(back, weights=n, minlength=len(first)).astype(np.int64), text[first]


def _suffix_rows(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Merged suffixes in order, as neighbours with equal beginnings take little room in a shuffle."""
    rows, whole, n, text = _merged(*(np.concatenate(x) for x in zip(*held)))
    order = np.lexsort(rows.T[::-1])
    rows = rows[order]
    codes = list_array(rows[rows != _END].view(np.int64), (rows != _END).sum(axis=1))
    return pa.RecordBatch.from_arrays([pa.array(whole[order], pa.int32()), pa.array(n[order]), codes, pa.array(text[order], pa.string())], ["whole", "n", "codes", "word"])


def _suffix_batches(bits, twice: int, longest: int):
    """Distinct suffixes of frequent pairs with their counts.

    ``whole`` says from how many words on a row counts for a phrase: 0 for all
    words of a language, 1 for a single word, 2 for a suffix. Those of common
    pairs come once for each length, cut to it.
    """

    def run(batches):
        frequent, common = (np.frombuffer(b, dtype=np.uint8) for b in bits.value)
        held: list[tuple[np.ndarray, ...]] = []
        for data, starts, ends, code, lang, follows in _texts(batches):
            runs = _runs(lang, code, longest)
            likely = _likely(frequent, runs, follows, longest, twice)
            lead, row = np.flatnonzero(likely[1]), np.cumsum(likely[1]) - 1
            rows = np.full((len(lead), longest + 1), _END)
            rows[:, 0], rows[:, 1] = lang[lead], code[lead]
            for size in range(2, longest + 1):
                at = np.flatnonzero(likely[size - 1])
                rows[row[at], size] = code[at + size - 1]

            spread = _has(common, _slot(runs[1][lead]))
            parts, wholes = [rows[~spread]], [np.full(int((~spread).sum()), 2)]
            for size in range(2, longest + 1):
                cut = rows[spread & (rows[:, size] != _END)]
                cut[:, size + 1 :] = _END
                parts.append(cut)
                wholes.append(np.full(len(cut), size))
            rows, whole = np.concatenate(parts), np.concatenate(wholes)
            held.append(_merged(rows, whole, np.ones(len(rows)), np.full(len(rows), None, dtype=object)))

            single = np.flatnonzero(likely[0])
            _, first, n = np.unique(runs[0][single], return_index=True, return_counts=True)
            single, raw = single[first], data.tobytes()
            text = [raw[a:b].decode() for a, b in zip(starts[single].tolist(), ends[single].tolist())]
            langs, words = np.unique(lang, return_counts=True)
            few = np.full((len(single) + len(langs), longest + 1), _END)
            few[:, 0], few[: len(single), 1] = np.append(lang[single], langs), code[single]
            held.append((few, np.repeat([1, 0], [len(single), len(langs)]), np.append(n, words), np.array([*text, *[None] * len(langs)], dtype=object)))
            if sum(len(x[0]) for x in held) > HELD_ROWS:
                held = [_merged(*(np.concatenate(x) for x in zip(*held)))]
                if len(held[0][0]) > HELD_ROWS // 2:  # keep those that come often
                    rare = held[0][2] <= np.median(held[0][2])
                    yield _suffix_rows([tuple(x[rare] for x in held[0])])
                    held = [tuple(x[~rare] for x in held[0])]
        if held:
            yield _suffix_rows(held)

    return run


def count_equal(codes: np.ndarray, n: np.ndarray, whole: int, least: int) -> list[tuple[int, int, int]]:
    """Sort rows of codes by multikey quicksort and count their common beginnings.

    Returns an example row, the number of codes and the count of each beginning
    of more than ``whole`` codes that ``least`` or more rows share; a row stands
    for ``n`` equal ones. Code 0 ends a row.
    """
    found, todo = [], [(np.arange(len(n)), 0)]
    while todo:
        rows, depth = todo.pop()
        if n[rows].sum() < least:
            continue
        keys = codes[rows, depth]
        pivot = keys[len(keys) // 2]
        todo += [(rows[keys < pivot], depth), (rows[keys > pivot], depth)]
        equal = rows[keys == pivot]
        count = int(n[equal].sum())
        if count < least or depth and pivot == 0:
            continue
        if depth >= whole:
            found.append((int(equal[0]), depth + 1, count))
        if depth + 1 < codes.shape[1]:
            todo.append((equal, depth + 1))
    return found


def _sort_batches(least: int, longest: int):
    def run(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        whole, n = rows["whole"].to_numpy(), rows["n"].to_numpy()
        lists = rows["codes"].combine_chunks()
        codes = np.zeros((len(n), longest + 1), dtype=np.int64)
        codes[np.arange(longest + 1) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
        for kind in np.unique(whole):
            own = np.flatnonzero(whole == kind)
            found = count_equal(codes[own], n[own], kind, least)
            row = own[[r for r, _, _ in found]] if found else own[:0]
            size = np.array([s for _, s, _ in found], dtype=np.int64)
            taken = codes[row][np.arange(codes.shape[1]) < size[:, None]] if found else codes[:0, 0]
            yield pa.RecordBatch.from_arrays(
                [list_array(taken, size), pa.array([c for _, _, c in found], pa.int64()), rows["word"].take(pa.array(row)).combine_chunks()], ["codes", "n", "word"]
            )

    return run


SLOTS = "part int, slots binary, counts binary"


def _counted(slots: DataFrame, least: int, common: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bits of the frequent and of the common slots, and all uses of the frequent ones."""
    parts = 1 << (SLOT_BITS - RANGE_BITS)
    found = slots.repartition(parts, "part").mapInArrow(_frequent_slots(least, common), "part int, frequent binary, common binary, uses long").collect()
    bits = np.zeros((2, parts, 1 << (RANGE_BITS - 3)), dtype=np.uint8)  # two bits for each slot, however large the corpus
    for row in found:
        bits[0, row.part], bits[1, row.part] = (np.frombuffer(raw, dtype=np.uint8) for raw in (row.frequent, row.common))
    return bits[0], bits[1], sum(r.uses for r in found)


def _suffixes(docs: DataFrame, text_col: str, lang_col: str, least: int, longest: int, common: int) -> tuple[DataFrame, int]:
    """Merged suffixes of frequent pairs, and how often frequent words and pairs occur."""
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.xxhash64(_language(lang_col)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    frequent, spread, uses = _counted(texts.mapInArrow(_count_slots(None, 0, 0, 2), SLOTS), least, common)
    for once, twice, size in ((2, 0, 3), (3, 2, max(3, longest))):
        known = context.broadcast(frequent.tobytes())
        frequent = frequent | _counted(texts.mapInArrow(_count_slots(known, once, twice, size), SLOTS), least, common)[0]
    bits = context.broadcast([frequent.tobytes(), spread.tobytes()])
    # One task for each core: every further one would send the same phrases again.
    return texts.coalesce(context.defaultParallelism).mapInArrow(_suffix_batches(bits, 3, longest), "whole int, n long, codes array<long>, word string"), uses


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5, common: int = COMMON) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times in a language.

    ``codes`` holds the hash of the language and those of the words, ``n`` the
    count; a row of one word has it in ``word``, and one of no word counts all
    words of the language.
    """
    suffixes, uses = _suffixes(docs, text_col, lang_col, least, longest, common)
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), uses // TASK_ROWS + 1)
    return suffixes.repartition(tasks, F.slice("codes", 1, F.col("whole") + 1)).mapInArrow(_sort_batches(least, longest), "codes array<long>, n long, word string")


def _language(lang_col: str):
    return F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases whose words occur together far more often than apart.

    Texts are lower-cased (A-Z) and split into pieces at punctuation and line
    ends, and those into words at blanks. A phrase of 2 to ``longest`` words
    that occurs ``a`` >= ``least`` times within pieces is cut in two where that
    gives the lowest ``score`` = floor(1000 * a * n / (l * r)): ``l`` and ``r``
    are the counts of its parts, ``n`` that of all words. Phrases that only
    occur inside one longer phrase are left out. Ties go to the more frequent
    phrase, then to the first in byte order.

    A null language is ``und``; null and empty texts have no words. Repeated
    rows count each time, other columns are ignored, and an empty table gives
    an empty result.
    """
    counts = Scratch(docs.sparkSession, "collocations").save(frequent_phrases(docs, text_col, lang_col, least, longest), "phrases")
    phrases = counts.where(F.size("codes") > 2).select("codes", F.col("n").alias("a"))
    size = F.size("codes")

    # One more word on either side is the shortest way to be inside a longer phrase.
    longer = phrases.where(size > 3)
    lang = F.slice("codes", 1, 1)
    inner = F.explode(F.array(F.slice("codes", 1, size - 1), F.concat(lang, F.slice("codes", 3, size - 2))))
    phrases = phrases.join(longer.select(inner.alias("codes"), "a").distinct(), ["codes", "a"], "left_anti")

    cuts = phrases.select("codes", "a", F.explode(F.sequence(F.lit(1), size - 2)).alias("k"))
    cuts = cuts.select("*", F.slice("codes", 1, F.col("k") + 1).alias("left"), F.concat(lang, F.slice("codes", F.col("k") + 2, size)).alias("right"), lang.alias("all"))
    for part, name in (("left", "l"), ("right", "r"), ("all", "n")):
        cuts = cuts.join(counts.select(F.col("codes").alias(part), F.col("n").alias(name)), part)
    a, l, r, n = (F.col(c).cast("decimal(18,0)") for c in "alrn")
    cuts = cuts.withColumns({"over": F.lit(1000).cast("decimal(4,0)") * a * n, "under": l * r}).withColumn("score", F.expr("over div under"))
    best = cuts.groupBy("codes", "a").agg(F.min(F.struct("score", "k", "l", "r", "n")).alias("cut"))

    words = counts.where(F.size("codes") == 2).select(F.col("codes")[0].alias("lang_code"), F.col("codes")[1].alias("code"), "word")
    spelt = best.select("codes", F.col("codes")[0].alias("lang_code"), F.posexplode(F.slice("codes", 2, size)).alias("at", "code")).join(words, ["lang_code", "code"])
    spelt = spelt.groupBy("codes").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    langs = docs.select(_language(lang_col).alias("lang")).distinct().withColumn("lang_code", F.xxhash64("lang"))
    out = best.join(spelt, "codes").withColumn("lang_code", F.col("codes")[0]).join(langs, "lang_code")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    out = out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return out.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")
