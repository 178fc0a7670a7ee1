"""An interpolated modified Kneser-Ney word model over the whole corpus.

Runs of three words count as often as they stand; pairs and single words by how
many different words stand before them.  Each order has discounts of its own.

Words are numbered first, so a run is three small numbers.  Runs travel sorted
and compressed, by the thousand, to the part of the model that they belong to.
The model is a set of sorted columns in a folder that all machines share; it holds
counts, and nothing twice.  Workers map the files into memory, so a machine
holds one copy and only of what it reads.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import cut_lineage, text_slices
from blotter.llm.words import NOT_BLANK, mixed, words_of
from blotter.session import new_run_dir

#: Fingerprints of a text's start, which is only a history, and of its end, which is a token.
START, END = (int(x) for x in mixed(np.array([11, 13], np.uint64)))
#: Runs of words that a task sorts at once, and about as many as a part of the model is made from.
RUNS = 1 << 21
_HALF = np.uint64(32)
#: The number of all words that were not counted.
_UNKNOWN = np.uint64(0xFFFFFFFF)


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token fingerprints of all texts, each text's tokens closed by the end; and where texts start (and the end)."""
    words = words_of(column, NOT_BLANK)
    starts = words.first + np.arange(len(words.first))
    tokens = np.full(starts[-1], END, np.uint64)
    tokens[np.arange(len(words.hashes)) + words.text] = words.hashes
    return tokens, starts


def _moved(values: np.ndarray, starts: np.ndarray, first: object) -> np.ndarray:
    """What the token before has; ``first`` where a text starts."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[starts[:-1]] = first
    return out


def _counted(documents: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, counts = np.unique(tokens_of(batch.column(1))[0], return_counts=True)
            yield pa.record_batch({"key": pa.array(found.view(np.int64)), "n": pa.array(counts)})

    return documents.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Model:
    """A fitted model's folder and the few numbers that hold for all words.

    ``runs`` and ``pairs`` are what counts of 1, of 2 and of 3 or more give up.
    """

    folder: str
    tokens: int
    distinct: int
    uniform: float
    runs: tuple[float, float, float]
    pairs: tuple[float, float, float]


def shared_folder(documents: DataFrame) -> str:
    """A new folder for model files, which all machines must see under one path, as they do with a mounted disk."""
    place = urlparse(new_run_dir(documents.sparkSession, "word-model"))
    if place.scheme not in ("", "file"):
        raise ValueError("workers map the model into memory; give fit() a folder on a disk that all machines mount")
    return place.path


def _discounts(counts: list[int | None]) -> tuple[float, float, float]:
    """What a count of 1, of 2 and of 3 or more gives up, from how many runs of words have counts of 1 to 4."""
    one, two, three, four = (max(1, n or 0) for n in counts)
    share = one / (one + 2 * two)
    return tuple(min(max(n - (n + 1) * share * b / a, 0.05), n - 0.05) for n, a, b in ((1, one, two), (2, two, three), (3, three, four)))


def _given_up(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    """What each count gives up; a count of 0 nothing."""
    return np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)]


def _least(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _store(folder: str, name: str, part: int, **columns: np.ndarray) -> None:
    """Store columns as one file of the model; a part that runs again replaces its own."""
    batch = pa.record_batch({column: pa.array(values) for column, values in columns.items()})
    path = f"{folder}/{name}-{part:020d}.arrow"
    own = f"{path}.{uuid.uuid4().hex}"
    with pa.OSFile(own, "wb") as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write_batch(batch)
    os.replace(own, path)


def _write(frame: DataFrame, folder: str, name: str) -> None:
    """Store a frame of numbers, sorted by its first column."""

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := [b for b in batches if b.num_rows]:
            table = pa.Table.from_batches(found)
            columns = {column: table[column].to_numpy() for column in table.column_names}
            columns |= {column: _least(values) for column, values in columns.items() if column != key and values.dtype.kind == "i"}
            _store(folder, name, int(columns[key][0]) + (1 << 63), **columns)  # names sort like keys
        yield pa.record_batch({"rows": pa.array([sum(b.num_rows for b in found)], pa.int64())})

    key = frame.columns[0]
    cut_lineage(frame.repartitionByRange(key).sortWithinPartitions(key).mapInArrow(stored, "rows long"))


class _Stored:
    """Columns in one or more files, sorted by the first one and mapped into memory."""

    def __init__(self, folder: str, name: str, part: int | None = None):
        """All parts by their numbers, or one."""
        self.parts, self.before = {}, {}
        rows = 0
        start = f"{name}-" if part is None else f"{name}-{part:020d}"
        for file in sorted(f for f in os.listdir(folder) if f.startswith(start) and f.endswith(".arrow")):
            with pa.memory_map(f"{folder}/{file}") as source:
                table = pa.ipc.open_file(source).read_all()
            number = int(file[len(name) + 1 : -6])
            self.parts[number] = [column.chunk(0).to_numpy() for column in table.columns]
            self.before[number] = rows
            rows += table.num_rows

    def find(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each part that has some of the sorted keys: its number, which keys, and their rows in it."""
        for number, (stored, *_) in self.parts.items():
            low, high = np.searchsorted(keys, stored[0], "left"), np.searchsorted(keys, stored[-1], "right")
            if low < high:
                rows = np.searchsorted(stored, keys[low:high])
                known = np.flatnonzero(stored[rows] == keys[low:high])
                yield number, low + known, rows[known]

    def look_up(self, keys: np.ndarray, *defaults: float) -> list[np.ndarray]:
        """The other columns for sorted keys; ``defaults`` where a key is not stored."""
        out = [np.full(len(keys), d) for d in defaults]
        for number, known, rows in self.find(keys):
            for values, column in zip(out, self.parts[number][1:], strict=True):
                values[known] = column[rows]
        return out


class _Words(_Stored):
    """The counted words: fingerprint and count."""

    def __init__(self, folder: str):
        super().__init__(folder, "words")

    def numbers(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The numbers and counts of all different tokens, those of counted words rising; and which of them each token is."""
        found, at = np.unique(tokens.view(np.int64), return_inverse=True)
        numbers, counts = np.full(len(found), _UNKNOWN), np.zeros(len(found))
        for part, known, rows in self.find(found):
            numbers[known] = rows + self.before[part]
            counts[known] = self.parts[part][1][rows]
        return numbers, counts, at

    def start(self) -> np.uint64:
        return self.numbers(np.array([START], np.uint64))[0][0]


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Two numbers of words in one."""
    return (first << _HALF) | second


def _summed(key: np.ndarray, other: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows, sorted, and how often each stands."""
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    # The number of the key before the other one gives a single number to sort by.
    both = _pairs(np.cumsum(new).astype(np.uint64), other[order])
    if counts is None:
        both.sort()
    else:
        within = np.argsort(both)
        both, counts = both[within], counts[order][within]
    first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
    counts = np.diff(np.append(first, len(both))) if counts is None else np.add.reduceat(counts, first)
    both = both[first]
    return key[new][(both >> _HALF).astype(np.int64) - 1], both.astype(np.uint32), counts


def _packed(columns: list[np.ndarray]) -> bytes:
    """Sorted numbers, all first bytes before all second ones, since bytes of one place are alike."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def _unpacked(data: bytes, rows: int) -> list[np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, 16 * rows, codec="zstd"), np.uint8).reshape(16, rows)
    return [np.ascontiguousarray(planes[a:b].T).view(kind).ravel() for a, b, kind in ((0, 8, np.uint64), (8, 12, np.uint32), (12, 16, np.uint32))]


def _dealt(documents: DataFrame, folder: str, parts: int, by_history: bool) -> DataFrame:
    """All runs of three words, counted, in ``parts`` partitions by their first two words or by their last two."""

    def packed(runs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        key, other, counts = _summed(*(np.concatenate(column) for column in zip(*runs, strict=True)))
        part = _least(((mixed(key) >> _HALF) * np.uint64(parts)) >> _HALF)
        order = np.argsort(part, kind="stable")
        ends = np.searchsorted(part[order], np.arange(parts + 1))
        rows = [(number, order[a:b]) for number, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if a < b]
        data = [_packed([key[at], other[at], counts[at].astype(np.uint32)]) for _, at in rows]
        return pa.record_batch({"part": pa.array([n for n, _ in rows], pa.int32()), "rows": pa.array([len(at) for _, at in rows], pa.int64()), "data": pa.array(data, pa.binary())})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(folder)
        start, runs, waiting = words.start(), [], 0
        for batch in text_slices(batches):
            tokens, starts = tokens_of(batch.column(1))
            numbers, _, at = words.numbers(tokens)
            last = numbers[at]
            middle = _moved(last, starts, start)
            first = _moved(middle, starts, start)
            key, other = (_pairs(first, middle), last) if by_history else (_pairs(middle, last), first)
            runs.append((key, other.astype(np.uint32)))
            waiting += len(key)
            if waiting >= RUNS:
                yield packed(runs)
                runs, waiting = [], 0
        if runs:
            yield packed(runs)

    return documents.mapInArrow(deal, "part int, rows long, data binary").repartitionById(parts, "part")


def _gathered(batches: Iterator[pa.RecordBatch]) -> tuple[int, list[np.ndarray]] | None:
    """One part's number, and its runs, sorted by their mixed pair."""
    part, found = 0, []
    for batch in batches:
        for part, rows, data in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            found.append(_unpacked(data, rows))
    if not found:
        return None
    key, other, counts = (np.concatenate(column) for column in zip(*found, strict=True))
    return part, _summed(mixed(key), other, counts)


def _unmixed(values: np.ndarray) -> np.ndarray:
    """What :func:`mixed` was given."""
    values = values ^ (values >> np.uint64(31)) ^ (values >> np.uint64(62))
    values = values * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    values = values ^ (values >> np.uint64(27)) ^ (values >> np.uint64(54))
    values = values * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return values ^ (values >> np.uint64(30)) ^ (values >> np.uint64(60))


_TIMES = ("one", "two", "three", "four")
_AROUND = ["word", "before", "total", "after", *_TIMES, *(f"runs_{n}" for n in _TIMES)]


def _store_runs(runs: DataFrame, folder: str) -> DataFrame:
    """Store all runs by their last two words; returns what each part knows of what stands around single words.

    ``before`` counts the different words before a word, ``after`` those
    after it; ``one`` to ``four`` are those of them that have so many different words before the
    pair, and ``total`` is the sum.  A part's first row also tells how many runs stand once to four times.

    Pairs that stand once are stored with the word before them; all others
    with where their runs end among the part's runs.
    """

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (gathered := _gathered(batches)) is None:
            return
        part, (key, other, counts) = gathered
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        before = np.diff(np.append(first, len(key)))
        pairs = key[first]
        once = (before == 1) & (counts[first] == 1)
        if once.any():
            _store(folder, "once", part, pair=pairs[once], first=other[first[once]])
        if not once.all():
            kept = np.repeat(~once, before)
            _store(folder, "pairs", part, pair=pairs[~once], end=_least(np.cumsum(before[~once])))
            _store(folder, "runs", part, first=other[kept], n=_least(counts[kept]))
        plain = _unmixed(pairs)
        words, at = np.unique(np.concatenate([plain >> _HALF, plain & _UNKNOWN]), return_inverse=True)
        middle, last = at[: len(plain)], at[len(plain) :]
        add = lambda of, values=None: np.bincount(of, values, len(words)).astype(np.int64)
        columns = [words.astype(np.int64), add(last), add(middle, before), add(middle), *(add(middle, before == n) for n in (1, 2, 3, 4))]
        for n in (1, 2, 3, 4):
            columns.append(np.zeros(len(words), np.int64))
            columns[-1][0] = np.count_nonzero(counts == n)
        yield pa.record_batch([pa.array(c) for c in columns], _AROUND)

    return cut_lineage(runs.mapInArrow(store, ", ".join(f"{name} long" for name in _AROUND)))


def _store_histories(runs: DataFrame, folder: str, discounts: tuple[float, float, float], start: int) -> None:
    """Store how often each of the stored pairs is a history and the share that its runs give up; for pairs that stand once both are known."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (gathered := _gathered(batches)) is None:
            return
        part, (key, _, counts) = gathered
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        total = np.add.reduceat(counts, first)
        given_up = np.add.reduceat(_given_up(counts, discounts), first)
        histories = key[first]
        for pairs, _ in _Stored(folder, "pairs", part).parts.values():
            rows = np.minimum(np.searchsorted(pairs, histories), len(pairs) - 1)
            known = pairs[rows] == histories
            times, open_share = np.ones(len(pairs), np.int64), np.ones(len(pairs), np.float32)
            times[rows[known]], open_share[rows[known]] = total[known], (given_up / total)[known]
            _store(folder, "histories", part, total=_least(times), open=open_share)
        # No word stands before a text's start, so that pair is not among the others.
        for at in np.flatnonzero(histories == mixed(np.array([start << 32 | start], np.uint64))):
            _store(folder, "start", part, total=total[at : at + 1], open=(given_up / total)[at : at + 1])
        yield pa.record_batch({"rows": pa.array([len(first)])})

    cut_lineage(runs.mapInArrow(store, "rows long"))


def fit(documents: DataFrame, folder: str | None = None) -> Model:
    """Count the whole texts (null: empty) and store the model in ``folder``, by default a new shared one."""
    folder = folder or shared_folder(documents)
    os.makedirs(folder, exist_ok=True)
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = cut_lineage(_counted(documents))
    tokens, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    start = documents.sparkSession.range(1).select(F.lit(START - (START >> 63 << 64)).alias("key"), F.lit(0).cast("long").alias("n"))
    _write(counted.union(start), folder, "words")

    parts = tokens // RUNS + 1
    around = _store_runs(_dealt(documents, folder, parts, by_history=False), folder)
    sums = around.agg(*(F.sum(name).alias(name) for name in _AROUND)).first()
    of_pairs, of_runs = _discounts([sums[n] for n in _TIMES]), _discounts([sums[f"runs_{n}"] for n in _TIMES])
    _store_histories(_dealt(documents, folder, parts, by_history=True), folder, of_runs, int(_Words(folder).start()))

    words = cut_lineage(around.groupBy("word").agg(*(F.sum(name).alias(name) for name in _AROUND[1:6])))
    of_words = _discounts(words.agg(*(F.count_if(F.col("before") == n) for n in (1, 2, 3, 4))).first())
    lost = F.when(F.col("before") > 2, of_words[2]).when(F.col("before") == 2, of_words[1]).when(F.col("before") == 1, of_words[0]).otherwise(0.0)
    types, spread = words.agg(F.sum("before"), F.sum(lost)).first()
    given_up = of_pairs[0] * F.col("one") + of_pairs[1] * F.col("two") + of_pairs[2] * (F.col("after") - F.col("one") - F.col("two"))
    open_share = F.when(F.col("total") > 0, given_up / F.col("total")).otherwise(1.0)
    _write(words.select("word", ((F.col("before") - lost) / (types or 1)).cast("float").alias("share"), open_share.cast("float").alias("open"), "total"), folder, "around")
    return Model(folder, tokens, distinct, spread / types / (distinct + 1) if types else 1.0, of_runs, of_pairs)


@lru_cache(maxsize=1)
def _opened(folder: str) -> tuple[_Words, _Stored, _Stored, _Stored, _Stored, _Stored, _Stored]:
    return _Words(folder), *(_Stored(folder, name) for name in ("around", "once", "pairs", "runs", "histories", "start"))


def _place(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands, or would, between its own bounds in sorted stretches."""
    low, high = low.copy(), high.copy()
    while (apart := np.flatnonzero(low < high)).size:
        middle = (low[apart] + high[apart]) // 2
        less = values[middle] < wanted[apart]
        low[apart[less]] = middle[less] + 1
        high[apart[~less]] = middle[~less]
    return low


def _looked_up(model: Model, pairs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Four rows for sorted pairs: how often each stands behind ``first``, how many different words
    it stands behind, how often it is a history, and the share that its runs give up."""
    _, _, once, more, runs, histories, _ = _opened(model.folder)
    out = np.zeros((4, len(pairs)))
    out[2:] = 1.0
    counts, before, times, still_open = out
    for part, known, rows in more.find(pairs):
        ends, (others, stored) = more.parts[part][1], runs.parts[part]
        high = ends[rows].astype(np.int64)
        low = np.where(rows > 0, ends[rows - 1], 0).astype(np.int64)
        before[known] = high - low
        wanted = first[known]
        at = _place(others, low, high, wanted)
        there = at < high
        there[there] = others[at[there]] == wanted[there]
        counts[known[there]] = stored[at[there]]
        if part in histories.parts:
            times[known], still_open[known] = (column[rows] for column in histories.parts[part])
    rest = np.flatnonzero(before == 0)
    for part, known, rows in once.find(pairs[rest]):
        known = rest[known]
        before[known] = 1
        still_open[known] = model.runs[0]
        counts[known] = once.parts[part][1][rows] == first[known]
    return out


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Log10 probabilities of whole texts: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``base_score`` is that of single words with one added to each count, also
    to the count of 0 that all unknown words share.  A null or empty text is its end alone.  Words that were not counted share
    what is spread evenly.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, around, *_, at_start = _opened(model.folder)
        start_times, start_runs_open = next((tuple(column[0] for column in part) for part in at_start.parts.values()), (1, 1.0))
        start = words.start()
        start_open, start_total = (x[0] for x in around.look_up(np.array([start], np.int64), 0.0, 1.0, 1.0)[1:])
        for batch in text_slices(batches):
            tokens, starts = tokens_of(batch.column(1))
            numbers, word_counts, at = words.numbers(tokens)
            last, count = numbers[at], word_counts[at]
            middle = _moved(last, starts, start)
            first = _moved(middle, starts, start)

            known = numbers != _UNKNOWN
            of_words = np.tile([[0.0], [1.0], [1.0]], len(numbers))
            of_words[:, known] = around.look_up(numbers[known].view(np.int64), 0.0, 1.0, 1.0)
            share, still_open, total = of_words[:, at]
            shorter = _moved(still_open, starts, start_open) * (share + model.uniform)

            pairs = mixed(_pairs(middle, last))
            order = np.argsort(pairs)
            looked_up = np.empty((4, len(pairs)))
            looked_up[:, order] = _looked_up(model, pairs[order], first[order].astype(np.uint32))
            counts, before, times, runs_open = looked_up
            shorter += (before - _given_up(before, model.pairs)) / _moved(total, starts, start_total)
            # The history of a token is the pair that ends before it.
            times, runs_open = _moved(times, starts, start_times), _moved(runs_open, starts, start_runs_open)
            chance = (counts - _given_up(counts, model.runs)) / times + runs_open * shorter

            base = np.log10((count + 1) / (model.tokens + model.distinct + 1))
            add = lambda values: np.add.reduceat(values, starts[:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "n_tokens": pa.array(np.diff(starts)),
                    "n_known": pa.array(add((count > 0).astype(np.int64))),
                    "base_score": pa.array(add(base)),
                    "score": pa.array(add(np.log10(chance))),
                }
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scored, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
