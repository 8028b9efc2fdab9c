"""Language-model scores of texts by a weighted backoff automaton.

Counts are taken over the whole training corpus, and every word and every
sequence that occurs at least twice takes part.  A word's probability after a
sequence mixes its discounted count there with its probability after the next
shorter sequence; the shortest is the add-one probability of the word alone.
The logarithm of a text's probability is then a sum of one weight for each
sequence in it: what its last word gains by the sequence being known, and what
is left, after it, to words that were not seen there.

The weights are a stored table that grows with the corpus.  Sequences above a
share of the corpus, of which there is a bounded number, are the states of an
automaton that every task holds.  An arc leads from a sequence to the one longer by a
word, a failure arc to the one without the first word.  A text is walked from left to
right, carrying the state and adding up what each state is worth; as no state is longer
than a few words, the walks to all words of many texts can take their steps together.  All other sequences
are looked up in the stored table, and as none of them is frequent, no key there is hot.

Most sequences of a corpus occur once, so what is shuffled is many times what is kept.
Keys therefore travel packed, all of a text block that fall into one range as one value,
and look-ups take one half of the keys after the other, so that only half
of them is on disk at a time.  Tables go as soon as they have been used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import drop_stored, stored
from basketlens.llm.words import Words, mixed, words_of
from basketlens.session import ship_package

#: The end of a text as a word; no other word has this hash.
END = np.uint64(0)
DISCOUNT = 0.5
#: Sequences that occur less often do not take part.
LEAST_COUNT = 2
#: Bits of the filter that tells which sequences may be known, as powers of two: about one a token, within these limits.
FILTER_BITS = (20, 30)
#: Two to this power is the number of turns in which rare sequences are looked up.
TURN_BITS = 1
#: Tokens for each range of keys that is handled as one group.
RANGE_TOKENS = 1 << 21
_PART_BITS = 15  # of one value of bitmap_construct_agg
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _places(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted number belongs in sorted values.

    They are looked up in rising order, as jumping to and fro in a long
    array takes several times as long as sorting them.
    """
    order = np.argsort(wanted)
    places = np.empty(len(wanted), np.int64)
    places[order] = np.searchsorted(values, wanted[order])
    return places


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys next to each other, and where in it each distinct key starts."""
    order = np.argsort(keys)
    keys = keys[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    return order, np.flatnonzero(fresh)


class Automaton:
    """Frequent sequences as states, numbered by rising key.

    ``base`` is a word's own add-one probability, ``worth`` the weight of a state and of
    all its endings, ``failure`` the state without the first word (-1: the
    root), and the arc state * size + word in ``arcs`` leads to the longer state in ``targets``.
    """

    def __init__(self, held: pa.Table, order: int) -> None:
        held = held.take(np.argsort(held["key"].to_numpy().view(np.uint64)))
        self.keys = held["key"].to_numpy().view(np.uint64)
        self.base = held["base"].to_numpy()
        every = np.arange(len(self.keys))
        longer = held["context"].is_valid().to_numpy()
        context, ending = (np.searchsorted(self.keys, pc.fill_null(held[name], 0).to_numpy().view(np.uint64)) for name in ("context", "ending"))
        self.failure, last, weight = np.where(longer, ending, -1), every, held["weight"].to_numpy()
        self.worth = weight
        for _ in range(order - 1):
            below = np.where(longer, ending, 0)
            last = np.where(longer, last[below], every)
            self.worth = weight + np.where(longer, self.worth[below], 0.0)
        arcs, longer_states = (context * len(every) + last)[longer], every[longer]
        by_arc = np.argsort(arcs)
        self.arcs, self.targets, self.order = arcs[by_arc], longer_states[by_arc], order

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The state of each key, -1 for sequences that are not frequent."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(_places(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The state after one more word: along its arc, or that of the first failure state that has one."""
        after = words.copy()
        if not len(self.arcs):
            return after
        at = np.flatnonzero((states >= 0) & (words >= 0))
        states = states[at]
        while len(at):
            arc = states * len(self.keys) + words[at]
            place = np.minimum(_places(self.arcs, arc), len(self.arcs) - 1)
            found = self.arcs[place] == arc
            after[at[found]] = self.targets[place[found]]
            states = self.failure[states[~found]]
            at, states = at[~found][states >= 0], states[states >= 0]
        return after

    def walks(self, words: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """The worth of all states on each text's way, from its words' own states.

        A state has at most ``order`` words, so the state at a word is reached
        from the root by that many steps, which all words take at the same time.
        """
        states = words
        for _ in range(1, self.order):
            before = np.concatenate([[-1], states[:-1]])
            before[1:][text[1:] != text[:-1]] = -1
            states = self._step(before, words)
        held = states >= 0
        return np.bincount(text[held], self.worth[states[held]], texts).astype(float)


@dataclass
class Model:
    """Weights of all known sequences, and what every task holds of them.

    ``weights`` has (key, n, base, weight), ``base`` being null for sequences
    of several words.  The ``frequent`` ones make up the automaton, and ``known``
    has a bit set for every key there is.  Keys are grouped in ``ranges``.
    """

    weights: DataFrame
    tokens: int
    distinct: int
    order: int
    ranges: int
    frequent: Column
    automaton: Automaton
    known: np.ndarray


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every token, each text's end included."""
    after = np.cumsum(words.per_text())
    return np.insert(words.hash, after, END), np.insert(words.text, after, np.arange(words.texts))


def _joined(context: np.ndarray, ending: np.ndarray) -> np.ndarray:
    """Key of the sequence whose first words and last words, all but one each, have the given keys."""
    return mixed(context * _STEP + ending)


def _filter_bits(known: np.ndarray) -> int:
    return (8 * len(known)).bit_length() - 1


def _may_be_known(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that are not in the filter."""
    slot = keys >> np.uint64(64 - _filter_bits(known))
    return (known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _add_known(known: np.ndarray, keys: DataFrame) -> None:
    """Set the bits of a table's ``key`` column."""
    slot = F.shiftrightunsigned("key", 64 - _filter_bits(known))
    parts = keys.groupBy(F.shiftright(slot, _PART_BITS).alias("part")).agg(F.bitmap_construct_agg(slot.bitwiseAND((1 << _PART_BITS) - 1)).alias("bits")).toArrow()
    rows = known.reshape(-1, (1 << _PART_BITS) // 8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"]):
        rows[part] |= np.frombuffer(bits.as_buffer(), np.uint8)


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Number of the range that each key falls into; it rises with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _packed(group: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """The distinct numbers of a sorted array, and for each of them the bytes of its values in every column."""
    first = np.flatnonzero(np.diff(group, prepend=-1))
    numbers = group[first]
    cuts = np.append(first, len(group))
    return [pa.array(numbers)] + [
        pa.Array.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer((cuts * c.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(c))]) for c in columns
    ]


def _unpacked(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), kind)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(0)):
            distinct, count = np.unique(_with_ends(words)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(count)], ["key", "n"])


def _count_sequences(batches: Iterator[pa.RecordBatch], length: int, ranges: int, known: Broadcast) -> Iterator[pa.RecordBatch]:
    """Count sequences whose two shorter parts may be known; no other can occur often enough."""
    for batch in batches:
        for words in words_of(batch.column(0)):
            keys, text = _with_ends(words)
            for _ in range(2, length):
                keys = _joined(keys[:-1], keys[1:])
            likely = _may_be_known(known.value, keys)
            at = np.flatnonzero(likely[:-1] & likely[1:] & (text[: 1 - length] == text[length - 1 :]))
            context, ending = keys[at], keys[at + 1]
            own = _joined(context, ending)
            order, starts = _groups(own)
            first, count = order[starts], np.diff(starts, append=len(order))
            yield pa.RecordBatch.from_arrays(_packed(_range_of(own[first], ranges), context[first], ending[first], count.astype(np.int32)), ["range", "context", "ending", "n"])


def _repeated_sequences(counted: pa.Table) -> pa.Table:
    """Add up the counts of one range of keys and keep the sequences that occur often enough."""
    context, ending, n = (_unpacked(counted[name], kind) for name, kind in (("context", np.uint64), ("ending", np.uint64), ("n", np.int32)))
    keys = _joined(context, ending)
    order, starts = _groups(keys)
    total = np.add.reduceat(n[order].astype(np.int64), starts) if len(starts) else np.zeros(0, np.int64)
    kept = total >= LEAST_COUNT
    first = order[starts[kept]]
    columns = [keys[first], context[first], ending[first], total[kept]]
    return pa.table([pa.array(c.view(np.int64)) for c in columns], ["key", "context", "ending", "n"])


def train_model(texts: DataFrame, order: int = 3, word_share: float = 3e-7, sequence_share: float = 1e-6) -> Model:
    """Count a one-column table of texts, in sequences of up to ``order`` words.

    Words of at least ``word_share`` and sequences of at least
    ``sequence_share`` of all tokens are held by every task.  The shares
    decide where weights are looked up, not what they are.
    """
    spark = texts.sparkSession
    words = stored(texts.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ranges = max(32, tokens // RANGE_TOKENS)
    least, most = FILTER_BITS
    known = np.zeros((1 << min(max(tokens.bit_length(), least), most)) // 8, np.uint8)
    _add_known(known, words.filter(F.col("n") >= LEAST_COUNT))
    frequent = F.col("n") >= F.when(F.col("base").isNull(), max(word_share, sequence_share) * tokens).otherwise(word_share * tokens)
    # Only the automaton needs to know what a sequence is made of.
    parts = [F.when(frequent, F.col(c)).alias(c) for c in ("context", "ending")]
    level = words.select("key", "n", F.log10(F.col("n") + 1).alias("base"), ((F.col("n") + 1) / (tokens + distinct + 1)).alias("chance"), F.lit(0.0).alias("weight"), *[F.lit(None).cast("long").alias(c) for c in ("context", "ending")])
    weights, found = [], None
    for length in range(2, order + 1):
        count = partial(_count_sequences, length=length, ranges=ranges, known=spark.sparkContext.broadcast(known))
        counted = texts.mapInArrow(count, "range long, context binary, ending binary, n binary")
        shorter_found, found = found, stored(counted.groupBy("range").applyInArrow(_repeated_sequences, "key long, context long, ending long, n long"), "sequence-counts")
        _add_known(known, found)
        taken = found.groupBy(F.col("context").alias("key")).agg(F.sum(F.col("n") - DISCOUNT).alias("taken"))
        spare = 1 - F.coalesce("taken", F.lit(0.0)) / F.col("n")
        level = stored(level.join(taken, "key", "left").select("key", "n", "base", "chance", spare.alias("spare"), (F.col("weight") + F.log10(spare)).alias("weight"), *parts), "sequence-weights")
        drop_stored(words if shorter_found is None else shorter_found)
        weights.append(level.select("key", "n", "base", "weight", "context", "ending"))
        before = level.select(F.col("key").alias("context"), F.col("n").alias("total"), "spare")
        shorter = level.select(F.col("key").alias("ending"), F.col("chance").alias("shorter"))
        seen, left = (F.col("n") - DISCOUNT) / F.col("total"), F.col("spare") * F.col("shorter")
        within = found.join(before, "context").select("key", "n", "total", "spare", "ending", F.when(F.col("n") >= max(word_share, sequence_share) * tokens, F.col("context")).alias("context"))
        level = within.join(shorter, "ending").select("key", "n", F.lit(None).cast("double").alias("base"), (seen + left).alias("chance"), F.log10(1 + seen / left).alias("weight"), "context", "ending")
    weights.append(stored(level.select("key", "n", "base", "weight", *parts), "sequence-weights"))
    drop_stored(words if found is None else found)
    _add_known(known, weights[0].filter(F.col("n") < LEAST_COUNT))
    every = weights[0]
    for more in weights[1:]:
        every = every.union(more)
    # At most 1 / share rows of each length, whatever the corpus.  Parts of a frequent sequence are frequent as well.
    held = every.filter(frequent).select("key", F.coalesce("base", F.lit(0.0)).alias("base"), "weight", "context", "ending").toArrow()
    return Model(every.drop("context", "ending"), tokens, distinct, order, ranges, frequent, Automaton(held, order), known)


def _score(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """Walk each text through the automaton."""
    automaton, _ = shared.value
    for batch in batches:
        for words in words_of(batch.column(2)):
            keys, text = _with_ends(words)
            sizes = np.bincount(text, minlength=words.texts)
            states = automaton.find(keys)
            held = states >= 0
            n_known, base = np.bincount(text[held], minlength=words.texts), np.bincount(text[held], automaton.base[states[held]], words.texts)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).slice(words.first, words.texts) for i in (0, 1)), pa.array(sizes), pa.array(n_known), pa.array(base, pa.float64()), pa.array(automaton.walks(states, text, words.texts))],
                ["id", "content", "n_tokens", "n_known", "base", "weight"],
            )


def _list_rare(batches: Iterator[pa.RecordBatch], turn: int, order: int, ranges: int, shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """List each text's sequences that may be known but are no states, of the turn's keys only."""
    automaton, known = shared.value
    for batch in batches:
        contents = batch.column(0).to_numpy()
        for words in words_of(batch.column(1)):
            keys, text = _with_ends(words)
            rare, inside = [], []
            for length in range(1, order + 1):
                if length > 1:
                    keys = _joined(keys[:-1], keys[1:])
                at = np.flatnonzero((keys >> np.uint64(64 - TURN_BITS) == turn) & (text[: len(keys)] == text[length - 1 :]))
                at = at[_may_be_known(known, keys[at])]
                at = at[automaton.find(keys[at]) < 0]
                rare.append(keys[at])
                inside.append(text[at])
            rare = np.concatenate(rare)
            place = _range_of(rare, ranges) * words.texts + np.concatenate(inside)
            order_of_place, starts = _groups(place)
            entries, sizes = place[order_of_place[starts]], np.diff(starts, append=len(place))
            numbers, packed = _packed(place[order_of_place] // words.texts, rare[order_of_place])
            of_entries = _packed(entries // words.texts, contents[words.first + entries % words.texts], sizes.astype(np.int32))
            yield pa.RecordBatch.from_arrays([numbers, packed, *of_entries[1:]], ["range", "keys", "contents", "sizes"])


def _look_up(listed: pa.Table, weights: pa.Table) -> pa.Table:
    """Add up, for each text, the weights of its sequences in one range of keys; of equal texts one is enough."""
    contents, sizes = _unpacked(listed["contents"], np.int64), _unpacked(listed["sizes"], np.int32)
    distinct, first = np.unique(contents, return_index=True)
    number = np.full(len(contents), -1)
    number[first] = np.arange(len(distinct))
    number, keys = np.repeat(number, sizes), _unpacked(listed["keys"], np.int64)
    weights = weights.sort_by("key")
    known = weights["key"].to_numpy()
    at = _places(known, keys)
    found = (number >= 0) & (at < len(known))
    found[found] = known[at[found]] == keys[found]
    at, number = at[found], number[found]
    base, weight = weights["base"].to_numpy()[at], weights["weight"].to_numpy()[at]
    sums = [np.bincount(number, values, len(distinct)) for values in (~np.isnan(base), np.nan_to_num(base), weight)]
    # Without any values, bincount returns whole numbers.
    return pa.table([pa.array(distinct), *(pa.array(s.astype(kind)) for s, kind in zip(sums, (np.int64, float, float)))], ["content", "rare_known", "rare_base", "rare_weight"])


def _rare_sums(texts: DataFrame, model: Model, shared: Broadcast) -> DataFrame:
    """What the sequences outside the automaton add to each distinct text, by its ``content`` hash."""
    key_range = F.shiftrightunsigned(F.shiftrightunsigned("key", 32) * model.ranges, 32)
    rare, found = model.weights.filter(~model.frequent).select(key_range.alias("range"), "key", "base", "weight"), None
    columns = ["rare_known", "rare_base", "rare_weight"]
    for turn in range(1 << TURN_BITS):
        listed = texts.mapInArrow(partial(_list_rare, turn=turn, order=model.order, ranges=model.ranges, shared=shared), "range long, keys binary, contents binary, sizes binary")
        weights = rare.filter(F.shiftrightunsigned("key", 64 - TURN_BITS) == turn)
        sums = listed.groupBy("range").cogroup(weights.groupBy("range")).applyInArrow(_look_up, "content long, rare_known long, rare_base double, rare_weight double")
        sums = stored(sums.groupBy("content").agg(*[F.sum(c).alias(c) for c in columns]), "rare-sums")
        found = sums if found is None else found.union(sums)
    return found.groupBy("content").agg(*[F.sum(c).alias(c) for c in columns])


def language_model_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", learn_from: Column | None = None, **settings: float) -> DataFrame:
    """Return (id, n_tokens, n_known, train_tokens, base_score, score) for every document.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one
    end per text; ``n_known`` counts those that occur in the documents learned
    from, which are the rows meeting ``learn_from``.  ``base_score`` is the
    text's log10 probability under add-one word frequencies, ``score`` under
    the backoff model; ``settings`` are those of ``train_model``.  A null or empty
    text is its end alone.  Repeated rows and null ids stay; other columns are
    ignored.  With nothing to learn from, every word is equally unlikely.
    """
    spark = docs.sparkSession
    ship_package(spark)
    training = docs if learn_from is None else docs.filter(learn_from)
    model = train_model(training.select(F.col(text_column).alias("text")), **settings)
    shared = spark.sparkContext.broadcast((model.automaton, model.known))
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("content"), F.col(text_column).alias("text"))
    rows = texts.mapInArrow(partial(_score, shared=shared), f"id {id_type}, content long, n_tokens long, n_known long, base double, weight double")
    added = _rare_sums(texts.select("content", "text"), model, shared)
    unseen = float(np.log10(model.tokens + model.distinct + 1))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * unseen
    return rows.join(added, "content", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("weight") + F.coalesce("rare_weight", F.lit(0.0))).alias("score"),
    )
