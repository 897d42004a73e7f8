"""Likelihood of texts under a hidden Markov model trained on the corpus.

A state emits a cell of words, and the cell one of its words:

    P(word | state) = P(cell | state) * (count(word) + 0.5) / mass(cell)

Cells are ranges of the word's hash.  Common words have a cell nearly to
themselves, so states tell them apart, while the word counts may grow with the
corpus: only the cells, a fixed number, are ever held by one task.

1. Words of all training texts are counted.
2. Each text becomes a string of cell numbers, stored once.  Counts of
   frequent words are looked up on the spot.  No more than ``FREQUENT`` words
   can make up more than that fraction of all tokens each, so their table is
   small at any size.  All other words are joined to their counts; none of
   them is common enough to burden one task.
3. Baum-Welch: every task adds up expected state counts of its texts, and
   their sums give the next model.
4. A scaled forward recursion gives the exact likelihood of each whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from songledger.llm.hashing import hash_words, slices
from songledger.llm.storage import stored

FREQUENT = 500_000
#: Cell 0 is the end of a text; the others are ranges of the hash space.
CELL_BITS = 15
CELLS = 1 + (1 << CELL_BITS)
END = np.uint64(0x5EED)
#: Tokens whose state probabilities are held at a time (or one longer text).
HELD_TOKENS = 500_000
PRIOR = 10_000.0


@dataclass
class Chain:
    """Start and transition probabilities, and for every cell and state how
    much likelier the cell is than in the corpus as a whole."""

    start: np.ndarray
    step: np.ndarray
    lift: np.ndarray


def _tokens(piece: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, then its end; and where texts start."""
    words, first = hash_words(piece, lower=True)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def _cells(tokens: np.ndarray) -> np.ndarray:
    return np.where(tokens == END, 0, (tokens >> np.uint64(64 - CELL_BITS)) + np.uint64(1)).astype(np.uint16)


def _count(batches):
    for batch in batches:
        for piece in slices(batch.column(0)):
            words, times = np.unique(_tokens(piece)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])


def _encode(frequent):
    """Texts as cell numbers, with the counts of frequent words summed up."""
    schema = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("training", pa.bool_()), ("n_tokens", pa.int64()),
                        ("known", pa.int64()), ("weight", pa.float64()), ("cells", pa.binary()), ("rare", pa.list_(pa.int64()))])

    def run(batches):
        words, times = frequent.value
        weights = np.log10(times + 0.5)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            at = 0
            for piece in slices(batch.column(2)):
                tokens, first = _tokens(piece)
                n, length = len(piece), np.diff(first)
                place = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
                found = (words[place] == tokens) & (times[place] > 0)
                per_text = lambda values: np.add.reduceat(values, first[:-1])
                rare = np.concatenate([[0], np.cumsum(~found)])[first].astype(np.int32)
                cells = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((first * 2).astype(np.int32)), pa.py_buffer(_cells(tokens))])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + n)), batch.column(0).slice(at, n), batch.column(1).slice(at, n), pa.array(length),
                    pa.array(per_text(found.astype(np.int64))), pa.array(per_text(np.where(found, weights[place], 0.0))), cells,
                    pa.ListArray.from_arrays(rare, pa.array(tokens[~found].view(np.int64)))], schema=schema)
                at, row = at + n, row + n

    return run


def _strings(column: pa.Array):
    """The texts' cells in groups of about ``HELD_TOKENS``, longest first: for
    each group the texts' numbers, their cells step by step, and where steps
    begin.  At every step the texts not yet at their end are the first ones."""
    if not len(column):
        return
    _, offsets, data = column.cast(pa.large_binary()).buffers()
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) // 2
    cells, length = np.frombuffer(data, np.uint16), np.diff(starts)
    order = np.argsort(-length, kind="stable")
    total = np.cumsum(length[order])
    at = 0
    while at < len(order):
        upto = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + HELD_TOKENS, "right")))
        texts = order[at:upto]
        active = len(texts) - np.searchsorted(length[texts][::-1], np.arange(length[texts[0]]), "right")
        steps = np.concatenate([[0], np.cumsum(active)])
        text = np.arange(steps[-1]) - np.repeat(steps[:-1], active)
        yield texts, text, cells[starts[texts][text] + np.repeat(np.arange(len(active)), active)], steps
        at = upto


def _forward(chain: Chain, lift: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities after each token, and what each token adds to the
    likelihood as a factor."""
    states, scale = np.empty_like(lift), np.empty(len(lift), lift.dtype)
    before = None
    for low, high in zip(steps[:-1].tolist(), steps[1:].tolist()):
        now = states[low:high]
        np.multiply(chain.start if before is None else before[: high - low] @ chain.step, lift[low:high], out=now)
        total = now.sum(axis=1)
        now /= total[:, None]
        scale[low:high] = total
        before = now
    return states, scale


def _expected(model):
    """Baum-Welch's expected counts over the texts of one task: a row per cell
    seen, then one per state with its transitions, then the first states."""
    def run(batches):
        chain = model.value
        chain = Chain(*(a.astype(np.float32) for a in (chain.start, chain.step, chain.lift)))  # half the memory traffic
        k = len(chain.start)
        emitted, moved, began = np.zeros((k, CELLS)), np.zeros((k, k)), np.zeros(k)
        for batch in batches:
            for _, _, cells, steps in _strings(batch.column(0)):
                lift = chain.lift[cells]
                states, scale = _forward(chain, lift, steps)
                lift /= scale[:, None]
                later = np.ones((steps[-1] - steps[-2], k), np.float32)
                for before, low, high in zip(steps[-3::-1].tolist(), steps[-2:0:-1].tolist(), steps[:1:-1].tolist()):
                    after = lift[low:high]
                    after *= later
                    moved += states[before: before + high - low].T @ after
                    states[low:high] *= later
                    later = np.ones((low - before, k), np.float32)  # nothing follows a text's end
                    later[: high - low] = after @ chain.step.T
                states[: steps[1]] *= later
                began += states[: steps[1]].sum(axis=0)
                for i in range(k):
                    emitted[i] += np.bincount(cells, states[:, i], CELLS)
        seen = np.flatnonzero(emitted.any(axis=0))
        places = np.concatenate([seen, np.arange(CELLS, CELLS + k + 1)])
        counts = np.concatenate([emitted[:, seen].T, moved * chain.step, began[None]])
        yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), *(pa.array(c.astype(np.float32)) for c in counts.T)],
                                         ["place", *(f"s{i}" for i in range(k))])

    return run


def train_chain(texts: DataFrame, usual: np.ndarray, states: int, rounds: int, seed: int = 7) -> Chain:
    """Baum-Welch over all strings of cells in ``texts`` (column ``cells``).
    ``usual`` has the cells' shares of the corpus; every state counts as
    having emitted ``PRIOR`` more tokens in these shares."""
    noise = np.random.default_rng(seed)
    stay = 0.9 if states > 1 else 1.0
    chain = Chain(np.full(states, 1 / states), np.full((states, states), (1 - stay) / max(1, states - 1)), noise.uniform(0.7, 1.3, (CELLS, states)))
    np.fill_diagonal(chain.step, stay)
    names = [f"s{i}" for i in range(states)]
    context = texts.sparkSession.sparkContext
    for _ in range(rounds):
        model = context.broadcast(chain)
        sums = (texts.mapInArrow(_expected(model), "place int, " + ", ".join(f"{n} float" for n in names))
                .groupBy("place").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
        model.unpersist()
        counts = np.zeros((CELLS + states + 1, states))
        counts[sums["place"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], axis=1)
        emitted, moved, began = np.split(counts, [CELLS, CELLS + states])
        lift = (emitted / usual[:, None] + PRIOR) / (emitted.sum(axis=0) + PRIOR)
        moved, began = moved + 1 / states, began[0] + 1 / states
        chain = Chain(began / began.sum(), moved / moved.sum(axis=1, keepdims=True), lift)
    return chain


def _score(model):
    def run(batches):
        for batch in batches:
            gain = np.zeros(len(batch))
            for texts, text, cells, steps in _strings(batch.column("cells")):
                _, scale = _forward(model.value, model.value.lift[cells], steps)
                gain[texts] = np.bincount(text, np.log10(scale), len(texts))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "id", "n_tokens", "known", "weight")), pa.array(gain)],
                                             ["row", "id", "n_tokens", "known", "weight", "gain"])

    return run


def text_likelihood(docs: DataFrame, training: Column, states: int = 8, rounds: int = 6,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the training texts.

    Tokens are the words of the text, A-Z lower-cased, and one end.  Returns
    per row of ``docs`` its id (an integer), n_tokens, n_known (tokens that
    occur in training texts), train_tokens, base_score (by the words' smoothed
    frequencies alone) and score (by the hidden Markov model).

    ``training`` says which rows to learn from; null is no.  A null text is an
    empty one, which has its end only.  Repeated rows each count and each get
    a row, as do rows without an id.  Without any training text all words are
    equally likely.  Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_col).alias("text"))
    counts = stored(texts.where("training").select("text").mapInArrow(_count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")), "words")
    n, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1))).first()
    cell = F.when(F.col("word") == int(END), 0).otherwise(F.shiftrightunsigned("word", 64 - CELL_BITS) + 1).cast("int")
    masses = counts.groupBy(cell.alias("cell")).agg(F.sum(F.col("times") + 0.5).alias("mass")).toArrow()
    mass = np.full(CELLS, 0.5)  # a word never seen may fall into any cell
    mass[masses["cell"].to_numpy()] += masses["mass"].to_numpy()

    common = counts.where(F.col("times") > n / FREQUENT).toArrow()
    words, times = common["word"].to_numpy().view(np.uint64), common["times"].to_numpy()
    order = np.argsort(words)
    frequent = spark.sparkContext.broadcast((words[order], times[order]) if len(words) else (np.array([END]), np.zeros(1, np.int64)))
    encoded = stored(texts.mapInArrow(_encode(frequent), "row long, id long, training boolean, n_tokens long, known long, weight double, cells binary, rare array<long>"), "cells")

    chain = train_chain(encoded.where("training").select("cells"), mass / mass.sum(), states, rounds)
    scored = encoded.drop("training", "rare").mapInArrow(_score(spark.sparkContext.broadcast(chain)),
                                                         "row long, id long, n_tokens long, known long, weight double, gain double")
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.count("times").alias("rare_known"), F.sum(F.log10(F.coalesce("times", F.lit(0)) + 0.5)).alias("rare_weight")))
    weight = F.col("weight") + F.coalesce("rare_weight", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (weight - F.col("n_tokens") * float(np.log10(n + 0.5 * (distinct + 1)))).alias("base_score"),
        (weight + F.col("gain") - F.col("n_tokens") * float(np.log10(mass.sum()))).alias("score"))
