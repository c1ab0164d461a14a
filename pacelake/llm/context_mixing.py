"""Score texts with a language model that mixes hashed-context bit predictors.

A text is a run of words, then an end.  Each word is told by a few yes-or-no choices: is it the word
that followed when the word before it last occurred in this text?  If not, is it a common word, and in
which class?  Common words of a class then cost what their counts say.  All others are a mixture of
their counts, which are joined, and of their spelling, bit by bit.  A common word's class is the very
frequent word that most often stands near it, so words of one language or subject share classes.

Every choice and every spelled bit is predicted alike.  Several predictors look up how often 0 and 1
followed in their hashed context (recent choices, classes and the word before; the last one, two or three bytes
and the whole word so far).  Their log-odds are added with weights chosen by how often the last
context was seen, and a last table corrects the sum by what it led to before.  Weights and
corrections are learned online, one small group after the other, each bit left out of its own counts.
Every partition learns them from all its training texts, and the results are averaged.

The counts come from every training text, and the score uses the counts of all words.  Spelling is
learned from distinct words, each once, since it serves words that are new or rare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pacelake.llm.samples import fold
from pacelake.llm.word_arrays import lowered, mix, slices, span_hashes, text_bytes, word_spans
from pacelake.workspace import run_folder

#: Slots of each predictor's table for spelling and for choices; chunks in which tables are added up;
#: predictors; weight sets.
SLOTS, CHOICE_SLOTS, CHUNKS, PREDICTORS, GATES = 1 << 20, 1 << 18, 64, 4, 12
#: Steps of the correction table over log-odds from -12 to 12.
STEPS = 33
#: Weights are learned from so many words or texts at a time, and from so many of their bits or choices.
WORDS_AT_ONCE, TEXTS_AT_ONCE, BITS_AT_ONCE = 1_600, 40, 16_000
#: A group with more bits of one kind moves their weights as if it had so many.
LARGEST_STEP = 200
#: Common words at most: the most frequent ones that occur at least twice.  They alone have classes.
COMMON_WORDS = 1 << 17
#: Classes of words, a power of two, and how far apart words are near each other.
CLASSES, NEAR = 64, 2
#: Words are counted and learned from so many bytes of text at a time.  Other passes take fewer, which caches hold.
TEXT_BYTES_AT_ONCE, FEWER_BYTES = 2 << 20, 1 << 18
WORDS_SCORED_AT_ONCE = 20_000

_END = 0x20


def bit_slots(words: list[bytes] | tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the 8 bits of every byte of every word and its end: each predictor's slot, the bit, the word.

    ``words`` are byte strings, or their joined bytes with an end after each and the end's positions.
    """
    if isinstance(words, list):
        data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
    else:
        data, ends = words
    starts = np.concatenate(([0], ends[:-1] + 1))
    of = np.repeat(np.arange(len(ends)), ends - starts + 1)
    at = np.arange(data.size) - starts[of]
    last = [np.where(at >= k, np.roll(data, k), _END).astype(np.uint64) for k in (1, 2, 3)]
    # The word so far: a running sum over its bytes by place, from the word's start.
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(data.astype(np.uint64) + (at.astype(np.uint64) << np.uint64(8))))))
    prefix = sums[:-1] - sums[starts][of]
    contexts = [last[0], last[0] | last[1] << np.uint64(8), last[0] | last[1] << np.uint64(8) | last[2] << np.uint64(16), prefix]
    contexts = [mix(c + (np.uint64(i + 1) << np.uint64(40))) for i, c in enumerate(contexts)]
    node = np.ones(data.size, np.uint64)
    shift = np.uint64(64 - SLOTS.bit_length() + 1)
    for b in range(7, -1, -1):
        bit = (data >> b) & 1
        own = node * np.uint64(0x9E3779B97F4A7C15)
        yield np.stack([((c ^ own) * np.uint64(0xD6E8FEB86659FD93)) >> shift for c in contexts]).view(np.int64), bit, of
        node = node << np.uint64(1) | bit


def _recent(flags: np.ndarray, place: np.ndarray, n: int) -> np.ndarray:
    """The flags of the last ``n`` tokens of the same text as one number."""
    recent, width = (np.roll(flags, 1) & (place > 0)).astype(np.uint64), 1
    while width < n:  # the flags before those already held are what an earlier token holds
        recent |= np.where(place >= width, np.roll(recent, width), np.uint64(0)) << np.uint64(width)
        width *= 2
    return recent & np.uint64((1 << n) - 1)


def token_choices(
    keys: np.ndarray, back: np.ndarray, bounds: np.ndarray, classes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each predictor's slot, the answer and the token, for every choice: repeated, known, bits of the class.

    ``keys`` are the hashes of distinct words, ``back`` each token's word among them, ``bounds`` the
    texts' first tokens, and ``classes`` the distinct words' classes, CLASSES outside the vocabulary.
    """
    n = np.arange(back.size)
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = n - bounds[:-1][of]
    before = np.where(place > 0, np.roll(back, 1), keys.size)
    pair = of * (keys.size + 1) + before
    # Sorting one number that holds the token below its pair is faster than a stable sort by pair.
    low = back.size.bit_length()
    ordered = np.sort(pair << low | n)
    order = ordered & ((1 << low) - 1)
    again = np.flatnonzero(ordered[1:] >> low == ordered[:-1] >> low)
    guess = np.full(back.size, -1)
    guess[order[again + 1]] = back[order[again]]
    repeats, own = guess == back, classes[back].astype(np.uint64)
    known = own < CLASSES
    run = np.where(place > 0, np.roll(n - np.maximum.accumulate(np.where(repeats, 0, n)), 1), 0)
    words = np.append(keys, np.uint64(0))
    last = words[before]
    one, two, three = (np.where(place >= k, np.roll(own, k), CLASSES + 1).astype(np.uint64) << np.uint64(8 * k) for k in (1, 2, 3))

    def choice(kind: int, contexts: list[np.ndarray], answers: np.ndarray, at: np.ndarray):
        salts = [np.uint64((kind * PREDICTORS + i + 1) << 40) for i in range(PREDICTORS)]
        shift = np.uint64(64 - CHOICE_SLOTS.bit_length() + 1)
        return np.stack([mix(c + salt) >> shift for c, salt in zip(contexts, salts)]).view(np.int64), answers, at

    at = np.flatnonzero(guess >= 0)
    contexts = [np.minimum(run, 63).astype(np.uint64), _recent(repeats, place, 8), words[guess], last]
    yield choice(0, [c[at] for c in contexts], repeats[at], at)
    at = np.flatnonzero(~repeats)
    lately = _recent(known, place, 12)
    contexts = [lately & np.uint64(7), lately & np.uint64(255), lately, last]
    yield choice(1, [c[at] for c in contexts], known[at], at)
    at = np.flatnonzero(~repeats & known)
    contexts, own, node = [c[at] for c in (one, one | two, one | two | three, last)], own[at], np.ones(at.size, np.uint64)
    for b in range(CLASSES.bit_length() - 2, -1, -1):
        bit = (own >> np.uint64(b)) & np.uint64(1)
        yield choice(2, [c + (node << np.uint64(48)) for c in contexts], bit == 1, at)
        node = node << np.uint64(1) | bit


def _step(odds: np.ndarray) -> np.ndarray:
    """Row of the correction table for log-odds."""
    return np.rint((np.clip(odds, -12, 12) + 12) * ((STEPS - 1) / 24)).astype(np.int64)


@dataclass
class BitMixer:
    """Counts of 0 and 1 for each predictor's slots, mixing weights, corrections of the mixed odds, and bits learned from.

    Learning needs only what ``left_out`` makes of the counts; tasks are sent that instead.
    """

    counts: np.ndarray | None
    weights: np.ndarray
    corrections: np.ndarray
    seen: np.ndarray = field(default_factory=lambda: np.zeros((GATES, STEPS)))

    @cached_property
    def left_out(self) -> tuple[np.ndarray, np.ndarray]:
        """Each slot's log-odds of 1 and weight set when one bit, 0 or 1, does not count itself."""
        less, odds = np.float32(0.02), np.empty(self.counts.shape, np.float32)
        for own, counts in zip(odds, self.counts):  # one predictor at a time, which needs less memory
            zeros, ones = counts + less
            own[0] = np.log(ones / np.maximum(zeros - 1, less))
            own[1] = np.log(np.maximum(ones - 1, less) / zeros)
        gate = np.minimum(np.log2(np.maximum(self.counts[-1].sum(axis=0), 1)), GATES - 1)
        return odds.reshape(PREDICTORS, -1), gate.astype(np.int8)

    def _inputs(self, slots: np.ndarray, bit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each predictor's log-odds of 1 without the bits themselves, and the weight set."""
        odds, gate = self.left_out
        at = slots + bit * gate.size
        return np.stack([own[s] for own, s in zip(odds, at)]), gate[slots[-1]].astype(np.int64)

    def learn(self, slots: np.ndarray, bit: np.ndarray, rate: float) -> None:
        """Adjust weights and corrections after a small group of bits."""
        bit = bit.astype(np.int64)
        inputs, gate = self._inputs(slots, bit)
        mixed = sum(weights[gate] * x for weights, x in zip(self.weights.T, inputs))
        cell = gate * STEPS + _step(mixed)
        odds = np.clip(mixed + self.corrections.ravel()[cell], -14, 14)
        error = bit - 1 / (1 + np.exp(-mixed))
        steps = np.column_stack([np.bincount(gate, np.clip(error * x, -2, 2), GATES) for x in inputs])
        self.weights += steps * (rate / 8 / np.maximum(1, np.bincount(gate, minlength=GATES) / LARGEST_STEP))[:, None]
        seen = np.bincount(cell, minlength=GATES * STEPS)
        error = bit - 1 / (1 + np.exp(-odds))
        steps = np.bincount(cell, error, GATES * STEPS) * (rate / np.maximum(1, seen / LARGEST_STEP))
        self.corrections += steps.reshape(GATES, STEPS)
        self.seen += seen.reshape(GATES, STEPS)

    def predictor(self) -> BitPredictor:
        """The same predictions, for many bits at once."""
        gate = np.minimum(np.log2(self.counts[-1].sum(axis=0) + 1), GATES - 1).astype(np.int8)
        odds = np.stack([np.log((ones + 0.02) / (zeros + 0.02)) for zeros, ones in self.counts])
        return BitPredictor(odds.astype(np.float32), gate, self.weights.T.astype(np.float32), self.corrections.astype(np.float32))


@dataclass
class BitPredictor:
    """What a mixer has learned, with every slot's log-odds and weight set worked out."""

    odds: np.ndarray
    gates: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray

    def scores(self, slots: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """log10 probability of each bit."""
        gate = self.gates[slots[-1]].astype(np.int64)
        mixed = sum(weights[gate] * odds[s] for weights, odds, s in zip(self.weights, self.odds, slots))
        mixed += self.corrections.ravel()[gate * STEPS + _step(mixed)]
        mixed = np.clip(mixed, -14, 14)
        return np.log1p(np.exp(np.where(bit, -mixed, mixed))) * np.float32(-1 / np.log(10))


def _rate(step: int) -> float:
    return 0.02 / (1 + step / 100)


def spelling_scores(spelling: BitPredictor, words: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 probability of the spelling of each word (joined bytes and ends)."""
    data, ends = words
    total = np.zeros(len(ends))
    for lo in range(0, len(ends), WORDS_SCORED_AT_ONCE):
        part = ends[lo : lo + WORDS_SCORED_AT_ONCE]
        first = ends[lo - 1] + 1 if lo else 0
        for slots, bit, of in bit_slots((data[first : part[-1] + 1], part - first)):
            total[lo : lo + len(part)] += np.bincount(of, spelling.scores(slots, bit), len(part))
    return total


def spelled_words(words: DataFrame, spelling: Broadcast) -> DataFrame:
    """(key, n, by_letters) of counted words (key, word, n): the log10 probability of each word's spelling."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(b"".join(batch[2].to_pylist()), np.uint8), np.cumsum(pc.binary_length(batch[2]).to_numpy()) - 1]
            scores = pa.array(spelling_scores(spelling.value[0], held).astype(np.float32))
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], scores], names=["key", "n", "by_letters"])

    return words.select("key", "n", "word").mapInArrow(spell, "key long, n long, by_letters float")


def _distinct_words(texts: pa.Array, letters: bool = True, size: int = TEXT_BYTES_AT_ONCE) -> Iterator[tuple]:
    """For runs of texts: distinct words (joined bytes, ends), their hashes, each token's word, and token bounds.

    Without ``letters``, the words themselves are left out.
    """
    data, offsets = text_bytes(texts)
    for lo, hi in slices(offsets, size):
        part, own = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        start, end = word_spans(part, own)
        found = pa.array(span_hashes(part, start, end)).dictionary_encode()
        keys, back = found.dictionary.to_numpy(), found.indices.to_numpy().astype(np.int64)
        words = None
        if letters:
            # Words are numbered as they first occur.
            first = np.flatnonzero(np.diff(np.maximum.accumulate(back), prepend=-1))
            long = end[first] - start[first] + 1
            ends = np.cumsum(long) - 1
            take = np.arange(int(long.sum())) + np.repeat(start[first] - (ends - long + 1), long)
            joined = lowered(part[np.minimum(take, part.size - 1)] if keys.size else part[:0])
            joined[ends] = _END
            words = joined, ends
        yield words, keys, back, np.searchsorted(start, own), lo


def count_words(texts: DataFrame) -> DataFrame:
    """(key, word, n) of every distinct word of a column ``text``; the key is the word's hash."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (joined, ends), keys, back, _, _ in _distinct_words(batch[0]):
                offsets = pa.array(np.concatenate(([0], ends + 1)).astype(np.int32)).buffers()[1]
                held = pa.BinaryArray.from_buffers(pa.binary(), keys.size, [None, offsets, pa.py_buffer(joined)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), held, pa.array(np.bincount(back, minlength=keys.size))],
                    names=["key", "word", "n"],
                )

    counted = texts.select("text").mapInArrow(words, "key long, word binary, n long")
    return counted.groupBy("key").agg(F.min("word").alias("word"), F.sum("n").alias("n"))


def _bit_counts(rows: DataFrame, bits: Callable[[pa.RecordBatch], Iterator[tuple]], slots: int) -> np.ndarray:
    """Counts of 0 and 1 in every slot for the ``bits`` (slots, bit, ...) of all rows, added up in chunks."""
    cells = PREDICTORS * 2 * slots // CHUNKS

    def batch_of(chunk: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([counts.tobytes()], pa.binary())], names=["chunk", "counts"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PREDICTORS, 2 * slots), np.float32)
        for batch in batches:
            for at, bit, *_ in bits(batch):
                for i, s in enumerate(at):
                    np.add.at(total[i], bit.astype(np.int64) * slots + s, np.float32(1))
        yield from (batch_of(chunk, counts) for chunk, counts in enumerate(total.reshape(CHUNKS, cells)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch[0].to_pylist(), batch[1]):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts.as_buffer(), np.float32)
        yield from (batch_of(chunk, counts) for chunk, counts in sums.items())

    schema = "chunk long, counts binary"
    out = np.zeros((CHUNKS, cells), np.float32)
    for row in rows.mapInArrow(partial, schema).repartition("chunk").mapInArrow(add, schema).collect():
        out[row["chunk"]] = np.frombuffer(row["counts"], np.float32)
    return out.reshape(PREDICTORS, 2, slots)


def learn_everywhere(rows: DataFrame, bits: Callable[[pa.RecordBatch], Iterator[tuple]], mixer: BitMixer) -> BitMixer:
    """The mixer with weights and corrections learned from the ``bits`` of all rows.

    Every partition learns from its own rows; the results are averaged by how many bits each has seen.
    """
    shared = rows.sparkSession.sparkContext.broadcast((mixer.left_out, mixer.weights, mixer.corrections))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (left_out, weights, corrections), step = shared.value, 0
        own = BitMixer(None, weights.copy(), corrections.copy())
        own.left_out = left_out
        for batch in batches:
            for slots, bit, *_ in bits(batch):
                if bit.size > BITS_AT_ONCE:  # more than one group
                    order = np.random.default_rng(5).permutation(bit.size)
                    slots, bit = slots.take(order, axis=1), bit[order]
                for lo in range(0, bit.size, BITS_AT_ONCE):
                    own.learn(slots[:, lo : lo + BITS_AT_ONCE], bit[lo : lo + BITS_AT_ONCE], _rate(step))
                    step += 1
        if step:
            sums = own.weights * own.seen.sum(axis=1, keepdims=True), own.corrections * own.seen, own.seen
            learned = np.concatenate([v.ravel() for v in sums])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(learned.size)), pa.array(learned)], names=["at", "total"])

    # As many rows as there are weights and corrections.
    sums = rows.mapInArrow(learn, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(mixer.weights.size + 2 * mixer.seen.size)
    total[sums["at"].to_numpy()] = sums["total"].to_numpy()
    weights, corrections, seen = np.split(total, np.cumsum([mixer.weights.size, mixer.seen.size]))
    weights, corrections, seen = weights.reshape(mixer.weights.shape), corrections.reshape(mixer.seen.shape), seen.reshape(mixer.seen.shape)
    gates = seen.sum(axis=1, keepdims=True)
    weights = np.where(gates > 0, weights / np.maximum(gates, 1), mixer.weights)
    return BitMixer(mixer.counts, weights, corrections / np.maximum(seen, 1), seen)


def learn_spelling(words: DataFrame) -> BitPredictor:
    """Fit the spelling of words to counted words (key, word, n), each taken once."""

    def bits(batch: pa.RecordBatch) -> Iterator[tuple]:
        for lo in range(0, batch.num_rows, 50_000):
            yield from bit_slots([w[:-1] for w in batch[0].slice(lo, 50_000).to_pylist()])

    # The better the word so far is known, the more its own counts weigh at first.
    own = np.linspace(0.1, 0.97, GATES)
    start = np.column_stack([(1 - own) / 4, (1 - own) / 4, (1 - own) / 2, own])
    mixer = BitMixer(_bit_counts(words.select("word"), bits, SLOTS), start, np.zeros((GATES, STEPS)))

    def few(batch: pa.RecordBatch) -> Iterator[tuple]:
        for lo in range(0, batch.num_rows, WORDS_AT_ONCE):
            yield from bit_slots([w[:-1] for w in batch[0].slice(lo, WORDS_AT_ONCE).to_pylist()])

    return learn_everywhere(words.sortWithinPartitions("key").select("word"), few, mixer).predictor()


def learn_choices(texts: DataFrame, vocabulary: Broadcast) -> BitPredictor:
    """Fit the choices between repeated, known and spelled words to texts (id, text)."""

    def bits(batch: pa.RecordBatch, size: int = FEWER_BYTES) -> Iterator[tuple]:
        for _, keys, back, bounds, _ in _distinct_words(batch[0], False, size):
            yield from token_choices(keys, back, bounds, vocabulary.value.classes_of(keys))

    start = np.full((GATES, PREDICTORS), 1 / PREDICTORS)
    mixer = BitMixer(_bit_counts(texts.select("text"), bits, CHOICE_SLOTS), start, np.zeros((GATES, STEPS)))

    def few(batch: pa.RecordBatch) -> Iterator[tuple]:
        for lo in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield from bits(batch.slice(lo, TEXTS_AT_ONCE), TEXT_BYTES_AT_ONCE)

    return learn_everywhere(texts.select("text"), few, mixer).predictor()


@dataclass
class CommonWords:
    """Hashes, counts and classes of the common words, and the least count that makes a word common."""

    keys: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    least: int

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where each word stands among the common ones, or one past them."""
        at = np.searchsorted(self.keys, keys)
        return np.where(np.append(self.keys, np.uint64(0))[at] == keys, at, self.keys.size)

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Count of each word; 0 if it is not common."""
        return np.append(self.counts, 0)[self.places(keys)]

    def classes_of(self, keys: np.ndarray) -> np.ndarray:
        """Class of each word; CLASSES if it is not common."""
        return np.append(self.classes, CLASSES)[self.places(keys)]


def classify_words(texts: DataFrame, common: CommonWords) -> np.ndarray:
    """Class of every common word: which of the CLASSES most frequent words stands near it most often.

    Words near none of them are in the last class.
    """
    if not common.keys.size:
        return common.classes
    leaders = np.full(common.keys.size + 1, -1)
    top = np.lexsort((common.keys, -common.counts))[:CLASSES]
    leaders[top] = np.arange(top.size)
    shared = texts.sparkSession.sparkContext.broadcast((common, leaders))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, leaders = shared.value
        met = np.zeros(leaders.size * CLASSES, np.int32)
        for batch in batches:
            for _, keys, back, bounds, _ in _distinct_words(batch[0], False, FEWER_BYTES):
                words, of = common.places(keys)[back], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                for k in range(1, NEAR + 1):
                    same = of[k:] == of[:-k]
                    left, right = words[:-k][same], words[k:][same]
                    for word, other in ((left, right), (right, left)):
                        use = (leaders[other] >= 0) & (word != other)
                        np.add.at(met, word[use] * CLASSES + leaders[other[use]], 1)
        found = np.flatnonzero(met[: common.keys.size * CLASSES])
        yield pa.RecordBatch.from_arrays([pa.array(found // CLASSES), pa.array(found % CLASSES), pa.array(met[found])], names=["word", "class", "n"])

    met = texts.select("text").mapInArrow(near, "word long, class long, n int").groupBy("word", "class").agg(F.sum("n").alias("n"))
    # At most one row for each common word.
    best = met.groupBy("word").agg(F.max(F.struct("n", "class"))["class"].alias("class")).toArrow()
    classes = np.full(common.keys.size, CLASSES - 1)
    classes[best["word"].to_numpy()] = best["class"].to_numpy()
    return classes


def common_words(words: DataFrame) -> CommonWords:
    """The most frequent of counted words (key, word, n), at most COMMON_WORDS; none that occurs once."""
    size = F.floor(16 * F.log2("n"))
    sizes = words.where(F.col("n") > 1).groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.min("n").alias("least"))
    least, held = 1 << 62, 0
    for row in sizes.orderBy(F.desc("size")).collect():
        held += row["words"]
        if held > COMMON_WORDS:
            break
        least = row["least"]
    rows = words.where(F.col("n") >= least).select("key", "n").toArrow()
    keys = rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return CommonWords(keys[order], rows["n"].to_numpy()[order], np.full(keys.size, CLASSES), least)


def _rare_words(keys: np.ndarray, back: np.ndarray, bounds: np.ndarray, rare: np.ndarray, told: np.ndarray, spelled: np.ndarray) -> pa.Array:
    """For each text, its distinct words that are not common: key, score of the spelling, occurrences, and how many are not repeats."""
    at = np.flatnonzero(rare[back])
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[at]
    pairs, pair = np.unique(of * keys.size + back[at], return_inverse=True)
    text, word = pairs // max(1, keys.size), pairs % max(1, keys.size)
    columns = [
        pa.array(keys[word].view(np.int64)),
        pa.array(spelled[word].astype(np.float32)),
        pa.array(np.bincount(pair, minlength=pairs.size).astype(np.int32)),
        pa.array(np.bincount(pair, told[at], pairs.size).astype(np.int32)),
    ]
    offsets = np.searchsorted(text, np.arange(len(bounds))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, names=["key", "spelled", "times", "told"]))


SCORED = (
    "row long, n_tokens long, n_known long, logs double, score double, n_bytes long,"
    " rare array<struct<key: long, spelled: float, times: int, told: int>>"
)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model trained on the rows where ``training`` holds.

    Returns id, n_tokens (words and the end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by smoothed word counts), score (log10 probability by the model)
    and bits_per_byte.  Null texts count as empty: they are the end alone.  Words are lower-cased.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "context-mixing")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), training.alias("training"))
    learned = rows.where("training")
    count_words(learned).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    n_texts = learned.count()
    common = common_words(words)
    n, rare = F.col("n"), F.col("n") < common.least
    sums = [F.sum("n"), F.count("*"), F.sum(F.when(rare, n)), F.sum(F.when((n > 1) & (n <= common.least), n)), F.count_if(n == 1)]
    n_words, distinct, rare_tokens, again, once = words.agg(*[F.coalesce(v, F.lit(0)) for v in sums]).first()
    tokens, distinct = n_words + n_texts, distinct + (n_texts > 0)
    end_chance = (n_texts + 1) / (tokens + 2)
    # How many of the words that are not common have been seen before, by the Good-Turing estimate.
    seen_before = (again + 1) / (again + once + 2)
    common.classes = classify_words(learned, common)
    class_tokens = np.maximum(np.bincount(common.classes, common.counts, CLASSES + 1), 1)
    vocabulary = spark.sparkContext.broadcast(common)
    shared = spark.sparkContext.broadcast((learn_spelling(words), learn_choices(learned, vocabulary)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling, choices = shared.value
        for batch in batches:
            length, held_out = np.diff(text_bytes(batch[2])[1]), batch[3].to_numpy(zero_copy_only=False)
            for (letters, ends), keys, back, bounds, lo in _distinct_words(batch[2], size=FEWER_BYTES):
                times, classes = vocabulary.value.counts_of(keys), vocabulary.value.classes_of(keys)
                of_word = np.log10(np.maximum(times, 1) / class_tokens[classes])
                rare, size, spelled = classes == CLASSES, np.diff(ends, prepend=-1), np.zeros(keys.size)
                of_word[rare] = 0
                # Words of training texts are all among the counted ones, which are spelled once for all texts.
                new = np.zeros(keys.size, bool)
                new[back[np.repeat(held_out[lo : lo + len(bounds) - 1], np.diff(bounds))]] = True
                new &= rare
                if new.any():
                    spelled[new] = spelling_scores(spelling, (letters[np.repeat(new, size)], np.cumsum(size[new]) - 1))
                scores, told = np.full(back.size, np.log10(1 - end_chance)), np.zeros(back.size)
                for kind, (slots, answers, at) in enumerate(token_choices(keys, back, bounds, classes)):
                    scores[at] += choices.scores(slots, answers)
                    if kind == 1:  # all words that are not repeated
                        scores[at] += of_word[back[at]]
                        told[at] = 1
                sums = [np.concatenate(([0], np.cumsum(v))) for v in ((~rare)[back].astype(np.int64), np.log10(times + 1)[back], scores)]
                n_common, logs, total = (s[bounds[1:]] - s[bounds[:-1]] for s in sums)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch[0].slice(lo, len(bounds) - 1),
                        batch[1].slice(lo, len(bounds) - 1),
                        pa.array(np.diff(bounds) + 1),
                        pa.array(n_common + int(n_texts > 0)),
                        pa.array(logs + np.log10(n_texts + 1)),
                        pa.array(total + np.log10(end_chance)),
                        pa.array(length[lo : lo + len(bounds) - 1]),
                        _rare_words(keys, back, bounds, rare, told, spelled),
                    ],
                    names=scored_type.names,
                )

    numbered = rows.select("id", F.monotonically_increasing_id().alias("row"), "text", (~F.coalesce("training", F.lit(False))).alias("new"))
    scored_type = StructType([StructField("id", rows.schema["id"].dataType), *StructType.fromDDL(SCORED).fields])
    numbered.mapInArrow(score, scored_type).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    # A word that is not common is at most one in COMMON_WORDS of all, so no key of this join is hot.
    found = scored.select("row", F.inline("rare")).join(spelled_words(words.where(rare), shared), "key", "left")
    new = F.coalesce("by_letters", "spelled") + float(np.log10(1 - seen_before))
    by_count = F.log10(F.col("n") * (seen_before / max(1, rare_tokens)) + F.pow(F.lit(10.0), new))
    found = found.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.coalesce(F.col("times") * F.log10(F.col("n") + 1), F.lit(0.0))).alias("more_logs"),
        F.sum(F.col("told") * F.coalesce(by_count, new)).alias("more_score"),
    )
    smoothing = float(np.log10(tokens + distinct + 1))
    score_sum = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    return (
        scored.drop("rare")
        .join(found, "row", "left")
        .select(
            "id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * smoothing).alias("base_score"),
            score_sum.alias("score"),
            (-score_sum * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
        )
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of the documents is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, fold("doc_id", 7) != 2).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), *scored.columns[1:])
