"""Language identification with interpolated Kneser-Ney character models.

Each language's model counts four-character sequences; the lower orders use the number of
different characters seen before a sequence, as Kneser-Ney smoothing asks. All languages share one
sorted array of sequence keys per order, with a log-probability per language, so a text's sequences
are looked up once. The language with the lowest cross-entropy per character wins. A text is
rejected if its cross-entropy lies far above what the winning model expects of its own language.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterator, NamedTuple, Optional

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultscope.llm.shared import BROADCAST_BYTES, keep

ORDER = 4
UNKNOWN = "und"
# Neighbouring characters depend on each other: this many count as one independent observation.
DEPENDENT_CHARS = 4
REJECT_NATS, REJECT_DEVIATIONS = 1.0, 8.0
_CHARS, _PIECE = 1 << 20, 1 << 18
# A row counts as this many characters more than its text has, so that empty texts fill chunks, too.
ROW_CHARS, CHUNK = 64, "_chunk"


class Traits(NamedTuple):
    """What is known of the languages as a whole; ``discounts`` has a row for each order."""

    languages: list[str]
    unseen: float
    discounts: np.ndarray
    expected: np.ndarray
    deviation: np.ndarray


class Lookup(NamedTuple):
    """Per order: sorted keys with log-probabilities, and sorted contexts with back-off weights."""

    keys: list[np.ndarray]
    log_probs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]


class Model(NamedTuple):
    """The stored counts of ``sequence_table``, and a lookup of all of them if it can be broadcast."""

    traits: Traits
    sequences: DataFrame
    lookup: Optional[Lookup]


def _letters() -> np.ndarray:
    """For each 16-bit code: itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0xD800)] + [32] * 0x800 + [c if chr(c).isalpha() else 32 for c in range(0xE000, 0x10000)], dtype=np.uint64)


def _sequences(texts: list[Optional[str]], letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Keys of all character sequences of some texts, and where each text's keys begin and end.

    Case is folded, all but letters become single spaces, and a text starts after an empty context.
    A text without letters has no keys.
    """
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (size < _CHARS or last == first):
            size += len(texts[last] or "")
            last += 1
        joined = "".join("\0\0\0" + (t or "").replace("\0", " ").lower() for t in texts[first:last])
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
        start = codes == 0
        high = np.flatnonzero(codes > 0xFFFF)
        rare, at = np.unique(codes[high], return_inverse=True)
        codes = letters[np.minimum(codes, 0xFFFF)]
        # Letters beyond 16 bits share the private codes, which no letter has.
        codes[high] = np.array([0xE000 + (c & 0xFFF) if chr(c).isalpha() else 32 for c in rare.tolist()], dtype=np.uint64)[at]
        codes[start] = 0
        keep = np.ones(len(codes), dtype=bool)
        keep[1:] = (codes[1:] != 32) | ((codes[:-1] != 32) & (codes[:-1] != 0))
        codes, start = codes[keep], start[keep]
        keys = codes[3:].copy()
        for k in range(1, ORDER):
            keys |= codes[3 - k : len(codes) - k] << np.uint64(16 * k)
        heads = np.flatnonzero(start)[::3]
        yield first, last, keys, np.append(heads, len(codes))
        first = last


def count_sequences(docs: DataFrame) -> DataFrame:
    """How often each character sequence occurs in each language: ``lang, seq, n``.

    ``docs`` has ``text`` and ``lang``; rows with a NULL in either are left out.
    """
    letters = _letters()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def merged(lang: str) -> None:
            keys, counts = (np.concatenate(x) for x in zip(*held[lang]))
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            held[lang] = [(keys[first], np.add.reduceat(counts, first))]

        def rows() -> Iterator[pa.RecordBatch]:
            for lang in list(held):
                merged(lang)
                keys, counts = held.pop(lang)[0]
                yield pa.record_batch([pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)], names=["lang", "seq", "n"])

        for batch in batches:
            langs, texts = batch["lang"].to_pylist(), batch["text"].to_pylist()
            order = sorted(range(len(langs)), key=langs.__getitem__)
            for lang in sorted(set(langs)):
                own = [texts[i] for i in order if langs[i] == lang]
                for _, _, keys, heads in _sequences(own, letters):
                    inside = np.ones(len(keys), dtype=bool)
                    for k in range(3):  # keys that end in the next text's empty context
                        inside[heads[1:-1] - 3 + k] = False
                    found, counts = np.unique(keys[inside], return_counts=True)
                    if len(found):
                        held.setdefault(lang, []).append((found, counts))
                    if len(held.get(lang, [])) > 16:
                        merged(lang)
            if sum(len(k) for parts in held.values() for k, _ in parts) > 4_000_000:
                yield from rows()
        yield from rows()

    counted = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text").mapInArrow(count, "lang string, seq long, n long")
    return counted.groupBy("lang", "seq").agg(F.sum("n").alias("n"))


def sequence_table(counts: DataFrame, languages: list[str]) -> DataFrame:
    """All sequences of up to four characters: ``size, seq, lang, n, total, kinds``; ``lang`` is a place in ``languages``.

    A sequence has a row with its count ``n``, which below four characters is the number of
    different characters before it. If characters follow it, it has another row with the sum of
    their counts, ``total``, and the number of different ones, ``kinds``.
    """
    place = F.array_position(F.array(*map(F.lit, languages)).cast("array<string>"), F.col("lang")) - 1
    own, rows = counts.select(place.cast("int").alias("lang"), "seq", "n"), []
    for size in range(ORDER, 0, -1):
        if size < ORDER:
            own = own.groupBy("lang", F.col("seq").bitwiseAND(F.lit((1 << 16 * size) - 1)).alias("seq")).agg(F.count(F.lit(1)).alias("n"))
        followed = own.groupBy("lang", F.shiftrightunsigned("seq", 16).alias("seq")).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
        rows.append(own.selectExpr(f"{size} AS size", "seq", "lang", "n", "0L AS total", "0L AS kinds"))
        rows.append(followed.selectExpr(f"{size - 1} AS size", "seq", "lang", "0L AS n", "total", "kinds"))
    return reduce(DataFrame.unionByName, rows)


def _own_surprise(sequences: DataFrame, discounts: np.ndarray, unseen: float) -> DataFrame:
    """Mean and deviation of each language's surprise at the characters of its own texts: ``lang, mean, deviation``."""
    lower = None
    for size in range(1, ORDER + 1):
        own = sequences.where(f"size = {size} AND n > 0").select(
            "lang", "seq", "n", F.shiftrightunsigned("seq", 16).alias("context"), F.col("seq").bitwiseAND(F.lit((1 << 16 * (size - 1)) - 1)).alias("shorter")
        )
        followed = sequences.where(f"size = {size - 1} AND total > 0").select("lang", F.col("seq").alias("context"), "total", "kinds")
        own = own.join(followed, ["lang", "context"])
        own = own.withColumn("lower", F.lit(float(np.exp(unseen)))) if lower is None else own.join(lower, ["lang", "shorter"])
        discount = F.array(*map(F.lit, discounts[size - 1].tolist()))[F.col("lang")]
        own = own.select("lang", "seq", "n", ((F.greatest(F.col("n") - discount, F.lit(0.0)) + discount * F.col("kinds") * F.col("lower")) / F.col("total")).alias("p"))
        lower = own.select("lang", F.col("seq").alias("shorter"), F.col("p").alias("lower"))
    n, surprise = F.col("n"), -F.log("p")
    sums = own.groupBy("lang").agg((F.sum(n * surprise) / F.sum(n)).alias("mean"), (F.sum(n * surprise * surprise) / F.sum(n)).alias("square"))
    return sums.select("lang", "mean", F.sqrt(F.greatest(F.col("square") - F.col("mean") * F.col("mean"), F.lit(0.0))).alias("deviation"))


def _lookup(rows: pa.Table, traits: Traits) -> Lookup:
    """Smoothed probabilities from rows of ``sequence_table``.

    The rows must include all that belong to the beginnings and ends of their sequences. Key 0
    stands for no text at all and keeps the arrays from being empty.
    """
    size, lang, n, total, kinds = (rows[c].to_numpy() for c in ("size", "lang", "n", "total", "kinds"))
    seq, lookup, zero = rows["seq"].to_numpy().view(np.uint64), Lookup([], [], [], []), np.uint64(0)
    lower = np.full((1, len(traits.languages)), np.exp(traits.unseen))
    for order in range(1, ORDER + 1):
        own, followed = (size == order) & (n > 0), (size == order - 1) & (total > 0)
        keys, contexts = np.unique(np.append(seq[own], zero)), np.unique(np.append(seq[followed], zero))
        full = np.zeros((len(keys), len(traits.languages)))
        full[np.searchsorted(keys, seq[own]), lang[own]] = n[own]
        totals, backoffs = np.ones((len(contexts), len(traits.languages))), np.ones((len(contexts), len(traits.languages)))
        at = np.searchsorted(contexts, seq[followed]), lang[followed]
        totals[at] = total[followed]
        backoffs[at] = traits.discounts[order - 1][lang[followed]] * kinds[followed] / total[followed]
        if order > 1:
            lower = probs[np.searchsorted(lookup.keys[-1], keys & np.uint64((1 << 16 * (order - 1)) - 1))]
        at = np.searchsorted(contexts, keys >> np.uint64(16))
        probs = np.maximum(full - traits.discounts[order - 1], 0) / totals[at] + backoffs[at] * lower
        for held, new in zip(lookup, (keys, np.log(probs).astype(np.float32), contexts, np.log(backoffs).astype(np.float32))):
            held.append(new)
    return lookup


def fit(docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> Model:
    """A model of every language in ``docs`` (``text, lang``), from all sequences of all of its texts.

    A model of up to ``broadcast_bytes`` is later sent to every task, a larger one is joined.
    """
    counts = keep(count_sequences(docs), "sequence-counts")
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    sequences = keep(sequence_table(counts, languages), "sequences")
    discounts = np.full((ORDER, len(languages)), 0.1)
    if not languages:
        return Model(Traits(languages, 0.0, discounts, np.zeros(0), np.zeros(0)), sequences, None)
    rare = sequences.where("n > 0").groupBy("size", "lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
    for r in rare.collect():
        discounts[r.size - 1, r.lang] = min(0.95, max(0.1, r.once / max(1, r.once + 2 * r.twice)))
    unseen = -float(np.log(max(2, sequences.where("size = 1 AND n > 0").select("seq").distinct().count())))
    expected, deviation = np.zeros(len(languages)), np.zeros(len(languages))
    for r in _own_surprise(sequences, discounts, unseen).collect():
        expected[r.lang], deviation[r.lang] = r.mean, r.deviation
    traits = Traits(languages, unseen, discounts, expected, deviation)
    small = sequences.count() * (8 + 4 * len(languages)) <= broadcast_bytes
    return Model(traits, sequences, _lookup(sequences.toArrow(), traits) if small else None)


def _log_probs(lookup: Lookup, unseen: float, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Log-probability of each sequence's last character in each language, backing off if unseen."""
    if order == 0:
        return np.full((len(keys), 1), unseen, dtype=np.float32)
    known = lookup.keys[order - 1]
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    out = lookup.log_probs[order - 1][at]
    missing = np.flatnonzero(known[at] != keys)
    if len(missing):
        contexts, context = lookup.contexts[order - 1], keys[missing] >> np.uint64(16)
        where = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        backoff = np.where((contexts[where] == context)[:, None], lookup.backoffs[order - 1][where], np.float32(0))
        out[missing] = backoff + _log_probs(lookup, unseen, keys[missing] & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
    return out


def _text_sums(lookup: Lookup, traits: Traits, keys: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Each text's log-probability in each language, added up over pieces of bounded size."""
    sums = np.zeros((len(heads) - 1, len(traits.languages)))
    outside = (heads[1:-1, None] - np.arange(3, 0, -1)).ravel()  # keys that end in the next text's empty context
    for begin in range(0, len(keys), _PIECE):
        logs = _log_probs(lookup, traits.unseen, keys[begin : begin + _PIECE])
        logs[outside[slice(*np.searchsorted(outside, [begin, begin + len(logs)]))] - begin] = 0
        first, last = np.searchsorted(heads, [begin, begin + len(logs) - 1], side="right")
        sums[first - 1 : last] += np.add.reduceat(logs, np.maximum(heads[first - 1 : last] - begin, 0), axis=0, dtype=np.float64)
    return sums


def _labels(texts: list[Optional[str]], letters: np.ndarray, traits: Traits, lookup: Optional[Lookup]) -> list[pa.Array]:
    """The columns ``lang_pred``, ``score`` and ``rejected`` of some texts."""
    n, languages = len(texts), len(traits.languages)
    best, score, rejected = np.full(n, languages), np.zeros(n), np.full(n, bool(languages))
    for first, _, keys, heads in _sequences(texts, letters) if languages else ():
        has_letter = np.add.reduceat(np.append((keys & np.uint64(0xFFFF)) > 32, [False] * 3), heads[:-1]) > 0
        chars = np.maximum(np.diff(heads) - 3, 1)
        entropy = -_text_sums(lookup, traits, keys, heads) / chars[:, None]
        low = entropy.argmin(1)
        least = entropy[np.arange(len(low)), low]
        certain = 1 / np.exp(-np.minimum((entropy - least[:, None]) * (chars / DEPENDENT_CHARS)[:, None], 700)).sum(1)
        slack = REJECT_NATS + REJECT_DEVIATIONS * traits.deviation[low] / np.sqrt(chars / DEPENDENT_CHARS)
        rows = first + np.flatnonzero(has_letter)
        best[rows], score[rows] = low[has_letter], certain[has_letter]
        rejected[rows] = (least > traits.expected[low] + slack)[has_letter]
    return [pa.array(np.array([*traits.languages, UNKNOWN], dtype=object)[best], pa.string()), pa.array(score), pa.array(rejected)]


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to the rows of ``docs`` (``text``).

    A text that is NULL or has no letter gets ``und``, score 0 and is rejected. If the model knows
    no language, every text gets ``und`` and none is rejected. Columns with the added names are
    replaced; all others pass unchanged.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    labelled = docs.selectExpr("*", "'' AS lang_pred", "0D AS score", "false AS rejected").schema
    if model.traits.languages and model.lookup is None:
        return _identify_in_chunks(docs, model, labelled)
    letters, sent = _letters(), docs.sparkSession.sparkContext.broadcast((tuple(model.traits), model.lookup and tuple(model.lookup)))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits, lookup = Traits(*sent.value[0]), sent.value[1] and Lookup(*sent.value[1])
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *_labels(batch["text"].to_pylist(), letters, traits, lookup)], names=labelled.names)

    return docs.mapInArrow(label, labelled)


def _needed(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """By size, all beginnings and ends of some four-character sequences, and these themselves."""
    for size in range(ORDER, -1, -1):
        keys = np.unique(keys)
        yield size, keys
        if size:
            keys = np.concatenate([keys >> np.uint64(16), keys & np.uint64((1 << 16 * (size - 1)) - 1)])


def _identify_in_chunks(docs: DataFrame, model: Model, labelled: StructType) -> DataFrame:
    """``identify`` with a model that is too large for a task.

    Documents are stored in chunks of bounded text. A chunk asks once for each sequence it holds,
    so frequent sequences are not asked for more often than there are chunks.
    """
    letters, traits = _letters(), tuple(model.traits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, chars = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ends = chars + np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64) + ROW_CHARS)
            chars = int(ends[-1]) if len(ends) else chars
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(task + ends // _CHARS)], names=[*batch.schema.names, CHUNK])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = batch[CHUNK].to_numpy()
            for chunk in np.unique(chunks).tolist():
                for _, _, found, _ in _sequences(batch["text"].filter(pa.array(chunks == chunk)).to_pylist(), letters):
                    for size, keys in _needed(found):
                        yield pa.record_batch([pa.array(np.full(len(keys), chunk)), pa.array(np.full(len(keys), size, dtype=np.int32)), pa.array(keys.view(np.int64))], names=[CHUNK, "size", "seq"])

    def label(texts: pa.Table, rows: pa.Table) -> pa.Table:
        known = Traits(*traits)
        texts = texts.drop_columns([CHUNK])
        return pa.Table.from_arrays([*texts.columns, *_labels(texts["text"].to_pylist(), letters, known, _lookup(rows, known))], names=labelled.names)

    dealt = keep(docs.mapInArrow(deal, docs.withColumn(CHUNK, F.lit(0).cast("long")).schema), "text-chunks")
    asked = dealt.select(CHUNK, "text").mapInArrow(ask, f"{CHUNK} long, size int, seq long")
    rows = asked.join(model.sequences, ["size", "seq"])
    return dealt.groupBy(CHUNK).cogroup(rows.groupBy(CHUNK)).applyInArrow(label, labelled)
