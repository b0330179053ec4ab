"""Benchmark decontamination by template windows and slot consistency.

Texts are reduced to templates: numbers, names and units become typed
placeholders, so a benchmark question is found again after its numbers, people
or units were swapped. Windows of five template tokens are hash-joined between
documents and benchmark. Windows with placeholders are joined on their own words too,
so exact copies match however many numbers and names they hold. Wording that several
items share, such as an instruction, is no evidence for any of them.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.tables import REMEMBERED_WORDS, stored, window_hashes

WINDOW = 5
#: Share of an item's windows that a document must hold.
COVERAGE = 0.8
#: A run of this many consecutive template tokens is a leak even of a longer item.
RUN_TOKENS = 13
#: Bits of the window filter that every task gets: 4 MB, whatever the benchmark's size.
FILTER_BITS = 25
#: Items shorter than a window are looked for at their own length from this many tokens on, else only as whole texts.
SHORTEST = 3
#: Windows that no other item holds, from which an item is judged by these alone.
OWN_WINDOWS = 3

# Units of measure and money that may follow a number.
UNITS = ("mm cm m km in inch inches ft foot feet yard yards mile miles g kg mg lb lbs pound pounds ounce ounces oz ton tons "
         "l ml liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week "
         "weeks month months year years dollar dollars cent cents euro euros percent degrees mph kmh").split()

_TOKENS = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+|[.!?:\n]")
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))
_STOP, _DIGITS, _CAPITAL, _MEASURE = 1, 2, 4, 8


class _Words(dict):
    """The tokens of a piece of text as 8 bytes each: a hash of the lower-cased word with its kind in the four lowest bits."""

    units = frozenset(UNITS)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[piece] = b"".join(map(self._code, _TOKENS.findall(piece)))
        return value

    def _code(self, word: str) -> bytes:
        low = word.lower()
        kind = _STOP if word in ".!?:\n" else _DIGITS if word[0].isdecimal() else 0
        kind |= _CAPITAL * (word[0].isupper() and len(word) > 1) | _MEASURE * (low in self.units)
        return (xxhash.xxh3_64_intdigest(low.encode("utf-8", "replace")) & ~15 | kind).to_bytes(8, sys.byteorder)


def template(text: str, words: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of a text's template tokens and of its own words, which are placeholders, and their places among all tokens.

    A capitalised word is a name unless it opens a sentence or line; a unit is one only after a number.
    """
    raw = np.frombuffer(b"".join(map(words.__getitem__, text.replace("\n", " \n ").split(" "))), np.uint64)
    kind = (raw & np.uint64(15)).astype(np.int8)
    before = np.empty_like(kind)
    before[:1], before[1:] = _STOP, kind[:-1]
    number = (kind & _DIGITS) > 0
    unit = ((kind & _MEASURE) > 0) & ((before & _DIGITS) > 0)
    slots = number | unit | (((kind & _CAPITAL) > 0) & ((before & _STOP) == 0))
    own = raw & ~np.uint64(15)
    codes = own
    if slots.any():
        codes = np.where(slots, np.where(number, _NUMBER, np.where(unit, _UNIT, _NAME)), own)
    places = np.flatnonzero((kind & _STOP) == 0)
    return codes[places], own[places], slots[places], places


def _windows(text: str, words: _Words, short: tuple[int, ...] = ()) -> tuple:
    """Hashes and positions of a text's windows, whether a hash is of its own words, and then `slots, places` of `template`.

    A window with placeholders has a hash of its own words, and one of its template if that has other words
    too. Windows of the lengths `short` come on top of those of the usual length.
    """
    codes, own, slots, places = template(text, words)
    total, parts = np.concatenate([[0], np.cumsum(slots)]), []
    for size in {min(WINDOW, len(codes)), *(s for s in short if s < len(codes))} - {0}:
        filled = total[size:] - total[:-size]
        some, open_ = np.flatnonzero(filled), np.flatnonzero((filled > 0) & (filled < size))
        plain = window_hashes(own, size)
        parts += [(plain, np.arange(len(plain)), True)]
        if len(some):
            parts += [(window_hashes(codes, size)[open_], open_, False)]
    if not parts:
        return codes, np.empty(0, np.int64), np.empty(0, bool), slots, places
    return (np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]),
            np.concatenate([np.full(len(p[0]), p[2]) for p in parts]), slots, places)


def _values(at: int, slots: np.ndarray | None, tokens: list[str], places: np.ndarray) -> list[str | None]:
    """The words of the window at `at`; with `slots`, null for those that are no placeholders."""
    return [tokens[places[i]].lower() if slots is None or slots[i] else None for i in range(at, min(at + WINDOW, len(places)))]


def _rows(key: str, id_type: str, bits: np.ndarray | None, short: tuple[int, ...] = ()):
    """A mapInArrow function that emits the template windows of (key, text) rows that pass the filter."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in batches:
            ids, hashes, places, values, plain, whole, sizes = [], [], [], [], [], [], []
            for item, text in zip(batch.column(key), batch.column("text")):
                found, at, own, slots, kept = _windows(text.as_py() or "", words, short)
                if bits is not None:
                    spot = found >> np.uint64(64 - FILTER_BITS)
                    hit = np.flatnonzero(bits[(spot >> np.uint64(3)).astype(np.int64)] >> (spot & np.uint64(7)).astype(np.uint8) & 1)
                    found, at, own = found[hit], at[hit], own[hit]
                else:
                    codes = template(text.as_py() or "", words)[0]
                    whole += window_hashes(codes, len(codes)).view(np.int64).tolist() * len(found) if len(codes) else []
                ids += [item.as_py()] * len(found)
                hashes += found.view(np.int64).tolist()
                places += at.tolist()
                plain += own.tolist()
                sizes += [len(kept)] * len(found)
                tokens = _TOKENS.findall(text.as_py() or "") if len(found) else []
                values += [_values(i, slots if bits is None else None, tokens, kept) for i in at.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.column(key).type), pa.array(hashes, pa.int64()), pa.array(places, pa.int64()),
                 pa.array(values, pa.list_(pa.string())), pa.array(plain, pa.bool_()),
                 pa.array(whole if bits is None else [None] * len(ids), pa.int64()), pa.array(sizes, pa.int32())],
                names=[key, "hash", "at", "slots", "own", "whole", "tokens"])
    return emit, f"{key} {id_type}, hash bigint, at bigint, slots array<string>, own boolean, whole bigint, tokens int"


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """The windows to look for, with `windows`, how many places of its item they cover.

    Equal texts count as their smallest item. Items that differ only in their values share their template
    windows, which stand for the smallest of them. Places whose words stand in other items too are left
    out, unless the item has hardly any others.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    emit, schema = _rows("item_id", id_type, None)
    items = benchmark.filter("item_id is not null and text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    rows = stored(items.select("item_id", "text").mapInArrow(emit, schema), "benchmark-windows")
    shared = rows.filter("own").groupBy("hash").agg(F.countDistinct("item_id").alias("n")).filter("n > 1").select("hash")
    common = rows.filter("own").join(shared, "hash").select("item_id", "at", F.lit(True).alias("common")).distinct()
    counts = (rows.select("item_id", "at").distinct().join(common, ["item_id", "at"], "left").groupBy("item_id")
              .agg(F.count("at").alias("all"), F.count_if(F.col("common").isNull()).alias("apart")))
    first = rows.groupBy("whole").agg(F.min("item_id").alias("first"))
    known = (rows.join(first, "whole").filter(F.col("own") | (F.col("item_id") == F.col("first")))
             .join(common, ["item_id", "at"], "left").join(counts, "item_id"))
    enough = F.col("apart") >= OWN_WINDOWS
    return stored(known.filter(F.col("common").isNull() | ~enough)
                  .select("item_id", "hash", "at", "slots", "tokens", F.when(enough, F.col("apart")).otherwise(F.col("all")).alias("windows")),
                  "benchmark-windows-to-find")


def _window_filter(windows: DataFrame) -> np.ndarray:
    """A bitmap of `FILTER_BITS` bits with a bit set for every window hash; its size never grows."""
    word = F.shiftrightunsigned("hash", 64 - FILTER_BITS + 6)
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS).bitwiseAND(F.lit(63)).cast("int")
    masks = windows.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("mask"))
    rows = masks.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[rows.column("word").to_numpy()] = rows.column("mask").to_numpy().view(np.uint64)
    return bits.view(np.uint8)


def consistent(windows: list[dict]) -> list[dict]:
    """The windows of one alignment, by position, without those whose placeholders clash.

    An item's value may stand unchanged, or be swapped for the value that most of its places
    got; with a tie, no swap holds.
    """
    places = {w["at"] + i: (old, new) for w in windows for i, (old, new) in enumerate(zip(w["slots"], w["doc_slots"])) if old is not None}
    swaps: dict[str, Counter] = {}
    for old, new in places.values():
        swaps.setdefault(old, Counter())[new] += 1
    held = {(old, old) for old in swaps}
    for old, counts in swaps.items():
        (new, most), *others = counts.most_common(2)
        if not others or others[0][1] < most:
            held.add((old, new))
    return [w for w in windows if all(old is None or (old, new) in held for old, new in zip(w["slots"], w["doc_slots"]))]


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shares, runs = [], []
        for row in batch.select(["found", "windows"]).to_pylist():
            kept = {w["at"] for w in consistent(row["found"])}
            run = best = 0
            for at in sorted(kept):
                run = run + 1 if at - 1 in kept else 1
                best = max(best, run)
            shares.append(len(kept) / row["windows"])
            runs.append(best + WINDOW - 1 if best else 0)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(shares, pa.float64()),
                                          pa.array(runs, pa.int32())], names=["doc_id", "item_id", "coverage", "run"])


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that documents contain, one row per pair: `doc_id, item_id, coverage, longest_run`.

    `coverage` is the share of the item's windows found on one alignment with consistent slots; a pair
    counts from `COVERAGE` on, or from a run of `RUN_TOKENS` consecutive tokens. Windows that other items
    hold too do not count, unless the item has hardly any others. Of items with equal texts, and for
    copies with other values of items with equal templates, the smallest item_id is named. Windows of
    nothing but values match only as they are. Items shorter than a window are found from `SHORTEST` tokens
    on, and shorter ones as whole documents. Whole texts of any length are read. Null and empty
    texts and empty tables on either side match nothing. Rows that repeat a doc_id are taken as
    one document; rows without one are left out.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    known = _benchmark_windows(benchmark)
    short = tuple(r.tokens for r in known.filter(F.col("tokens").between(SHORTEST, WINDOW - 1)).select("tokens").distinct().collect())
    emit, schema = _rows("doc_id", id_type, _window_filter(known), short)
    seen = documents.select("doc_id", "text").filter("doc_id is not null").mapInArrow(emit, schema)

    pairs = (seen.select("doc_id", "hash", F.col("at").alias("doc_at"), F.col("slots").alias("doc_slots"))
             .join(known, "hash")
             .withColumn("shift", F.col("doc_at") - F.col("at")))
    found = F.struct("at", "slots", "doc_slots")
    matched = (pairs.groupBy("doc_id", "item_id", "shift")
               .agg(F.collect_set(found).alias("found"), F.max("windows").alias("windows"))
               .filter((F.size("found") >= COVERAGE * F.col("windows")) | (F.size("found") > RUN_TOKENS - WINDOW)))
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    scored = (matched.mapInArrow(_scores, f"doc_id {id_type}, item_id {item_type}, coverage double, run int")
              .filter((F.col("coverage") >= COVERAGE) | (F.col("run") >= RUN_TOKENS)))
    return scored.groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.max("run").alias("longest_run"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`documents` without those that contain a benchmark item; rows without a doc_id stay."""
    return documents.join(stored(find_leaks(documents, benchmark).select("doc_id").distinct(), "leaks"), "doc_id", "left_anti") \
        .select(documents.columns)
