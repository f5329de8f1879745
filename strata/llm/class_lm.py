"""A class-based n-gram language model.

Words belong to classes, and a text's probability is the product, over its
words, of the class given the class before and the word given its class.  The
classes come from exchange clustering: starting from frequency bands, each unit
moves to the class that raises the likelihood of the training text most, until
none moves.  Units are the most frequent words and the endings of all others.
Then each further word that is frequent enough to be judged leaves its ending for
the class that makes the places where it occurs likeliest.

Counts are those of the whole training text.  Only the most frequent words are
sent to all tasks; the counts of the others are joined in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .language_id import held_out
from .tables import documents, saved, text_of
from .words import VISIBLE, small_batches, word_hashes

ADDED = 0.1            # added to every count
FREQUENT = 1 << 18     # words whose counts and classes all tasks hold (4 MB)
UNITS = 768            # most frequent words, which are exchanged one by one
ENDINGS = 256          # buckets of endings for words that have no class of their own
CLASSES = 32
END = np.uint64(0)     # stands for the end of a text


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a column of texts with :data:`END` after each text, where
    each text begins, and each word's ending bucket."""
    words, begins, tails = word_hashes(column, VISIBLE)
    ends = begins[1:]
    endings = ((tails.astype(np.uint32) * 40503) >> 5) % ENDINGS
    return np.insert(words, ends, END), begins + np.arange(len(begins)), np.insert(endings, ends, 0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", 1 << 25):
        words, _, endings = tokens(batch.column(0))
        found, first, n = np.unique(words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(endings[first].astype(np.int32)), pa.array(n)], ["word", "ending", "n"])


def look_up(words: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands in a sorted table, and whether it does."""
    at = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return at, table[at] == words


@dataclass
class Units:
    """The clustered words, sorted by hash, and the number of each."""
    words: np.ndarray
    numbers: np.ndarray

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at, there = look_up(words, self.words)
        return np.where(there, self.numbers[at], len(self.words) + endings)


def _count_pairs(units: Units, total: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(total * total, np.int64)
        for batch in small_batches(batches, "text"):
            words, _, endings = tokens(batch.column(0))
            unit = units.of(words, endings)
            before = np.concatenate([units.of(np.array([END]), np.zeros(1, np.int64)), unit[:-1]])
            pairs += np.bincount(before * total + unit, minlength=total * total)
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(pairs[found])], ["pair", "n"])
    return count


def _weight(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def exchange(pairs: np.ndarray, classes: int, rounds: int = 20) -> np.ndarray:
    """The class of each unit, given how often each follows each.

    A unit moves to the class that raises the likelihood of the pairs most.
    Unit 0, the end of a text, keeps class 0 to itself.  The likelihood only
    rises, so moves end by themselves; ``rounds`` bounds them."""
    units = len(pairs)
    order = np.argsort(-pairs.sum(0), kind="stable")
    label = np.zeros(units, np.int64)
    others = order[order != 0]
    label[others] = 1 + np.arange(len(others)) % (classes - 1)
    member = np.eye(classes)[label]
    between, ahead, behind = member.T @ pairs @ member, pairs @ member, pairs.T @ member
    for _ in range(rounds):
        moved = 0
        for unit in others:
            old, right, left, own = label[unit], ahead[unit].copy(), behind[unit].copy(), pairs[unit, unit]
            right[old] -= own
            left[old] -= own
            between[old] -= right
            between[:, old] -= left
            between[old, old] -= own
            rows, columns = between.sum(1) + left, between.sum(0) + right
            gain = (_weight(between + right) - _weight(between)).sum(1) + (_weight(between.T + left) - _weight(between.T)).sum(1)
            same = np.diag(between)
            gain += _weight(same + right + left + own) - _weight(same + right) - _weight(same + left) + _weight(same)
            gain -= _weight(rows + right.sum() + own) - _weight(rows) + _weight(columns + left.sum() + own) - _weight(columns)
            new = 1 + int(np.argmax(gain[1:]))
            if gain[new] <= gain[old] + 1e-6:
                new = old
            between[new] += right
            between[:, new] += left
            between[new, new] += own
            if new != old:
                moved += 1
                label[unit] = new
                ahead[:, old] -= pairs[:, unit]
                ahead[:, new] += pairs[:, unit]
                behind[:, old] -= pairs[unit]
                behind[:, new] += pairs[unit]
        if not moved:
            break
    return label


def is_frequent(words: DataFrame, most: int) -> Column:
    """True for all words above a count that at most ``most`` words reach."""
    step = F.floor(F.log2("n") * 16)  # counts in steps of 4 %
    least, room = None, most
    for at, n in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        if n > room:
            break
        least, room = at, room - n
    return step >= least if least is not None else F.lit(False)


@dataclass
class Classes:
    """The class of every word: its own, or that of its ending."""
    words: np.ndarray         # the most frequent, sorted by hash
    own: np.ndarray           # their classes
    ending: np.ndarray        # class of each ending

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at, there = look_up(words, self.words) if len(self.words) else (0, np.zeros(len(words), bool))
        own = self.own[at] if len(self.words) else 0
        return np.where(words == END, 0, np.where(there, own, self.ending[endings]))


def _before(label: np.ndarray) -> np.ndarray:
    """The class before each token; a text follows the end of another."""
    return np.concatenate([[0], label[:-1]])


def _count_places(classes: Classes, settled: np.ndarray):
    """How often each word that isn't settled stands between two classes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 25):
            words, _, endings = tokens(batch.column(0))
            if not len(words):
                continue
            label = classes.of(words, endings)
            at, there = look_up(words, classes.words)
            open_ = np.flatnonzero(there & ~settled[at])
            place = _before(label)[open_] * CLASSES + label[np.minimum(open_ + 1, len(label) - 1)]
            found, n = np.unique(at[open_] * CLASSES ** 2 + place, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array((found // CLASSES ** 2).astype(np.int32)), pa.array((found % CLASSES ** 2).astype(np.int32)),
                 pa.array(n)], ["word", "place", "n"])
    return count


def likeliest(places: np.ndarray, n: np.ndarray, begins: np.ndarray, follow: np.ndarray, sizes: np.ndarray,
              old: np.ndarray) -> np.ndarray:
    """The class, not that of ends, that makes the places of each word likeliest.

    Word ``i`` stands ``n`` times between the two classes of each of ``places`` from
    ``begins[i]`` on, and now belongs to class ``old[i]``.  ``follow`` has log10
    probabilities of a class after a class, ``sizes`` the tokens of each class."""
    fit = n[:, None] * (follow[places // CLASSES] + follow.T[places % CLASSES])
    fit, total = np.add.reduceat(fit, begins), np.add.reduceat(n, begins)
    joined = sizes + total[:, None] * (np.arange(CLASSES) != old[:, None])
    return 1 + np.argmax((fit - total[:, None] * np.log10(np.maximum(joined, 1)))[:, 1:], axis=1)


def _choose(follow: np.ndarray, sizes: np.ndarray, old: np.ndarray):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                word, lists = batch.column(0).to_numpy(), batch.column(1)
                place, n = (lists.flatten().field(i).to_numpy() for i in range(2))
                order = np.lexsort((place, np.repeat(np.arange(len(word)), lists.value_lengths().to_numpy())))
                begins = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word), pa.array(likeliest(place[order], n[order], begins, follow, sizes, old[word]))],
                    ["word", "class"])
    return choose


def _count_classes(classes: Classes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES ** 2, np.int64)
        for batch in small_batches(batches, "text"):
            words, _, endings = tokens(batch.column(0))
            label = classes.of(words, endings)
            if len(label):
                pairs += np.bincount(_before(label) * CLASSES + label, minlength=CLASSES ** 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES ** 2)), pa.array(pairs)], ["pair", "n"])
    return count


def _pairs(texts: DataFrame, count, size: int) -> np.ndarray:
    """How often each of ``size`` things follows each."""
    pairs = np.zeros((size, size))
    found = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs.flat[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return pairs


def _log_follow(between: np.ndarray) -> np.ndarray:
    return np.log10((between + ADDED) / (between + ADDED).sum(1, keepdims=True))


@dataclass
class Model:
    """What every task needs to score texts but for the counts of rare words."""
    tokens: int               # in the training text
    types: int
    counts: np.ndarray        # of the most frequent words, as in ``classes``
    classes: Classes
    follow: np.ndarray        # log10 probability of a class after a class
    within: np.ndarray        # log10 of each class's smoothed number of tokens


def train(texts: DataFrame) -> tuple[Model, DataFrame]:
    """Learn from a table with one column ``text``, without nulls.  Returns the
    model and the table ``word, ending, n`` of all words."""
    words = saved(texts.mapInArrow(_count_words, "word long, ending int, n long").groupBy("word")
                  .agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    total, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = is_frequent(words, FREQUENT)
    top = words.where(frequent).toPandas()
    top["word"] = top["word"].to_numpy(np.int64).view(np.uint64)
    most = top.sort_values(["n", "word"], ascending=[False, True])["word"].to_numpy(np.uint64)[:UNITS]
    chosen = np.concatenate([[END], most[most != END]]).astype(np.uint64)
    by_hash = np.argsort(chosen)
    units = Units(chosen[by_hash], by_hash)
    size = len(chosen) + ENDINGS
    pairs = _pairs(texts, _count_pairs(units, size), size)
    label = exchange(pairs, CLASSES)
    member = np.eye(CLASSES)[label]

    top = top.sort_values("word")
    held, counts, endings = top["word"].to_numpy(np.uint64), top["n"].to_numpy(np.int64), top["ending"].to_numpy(np.int64)
    classes = Classes(held, label[units.of(held, endings)], label[len(chosen):])
    settled = np.isin(held, chosen)
    if not settled.all():
        places = texts.mapInArrow(_count_places(classes, settled), "word int, place int, n long").repartition("word") \
            .groupBy("word", "place").agg(F.sum("n").alias("n")) \
            .groupBy("word").agg(F.collect_list(F.struct("place", "n")).alias("places"))  # at most CLASSES ** 2
        moved = places.mapInArrow(_choose(_log_follow(member.T @ pairs @ member), member.T @ pairs.sum(0), classes.own),
                                  "word int, class long").toPandas()
        own = classes.own.copy()
        own[moved["word"].to_numpy(np.int64)] = moved["class"].to_numpy(np.int64)
        classes = Classes(held, own, classes.ending)

    between = _pairs(texts, _count_classes(classes), CLASSES)
    unlike = np.bincount(classes.own, minlength=CLASSES).astype(float)  # different words of each class
    for ending, n in words.where(~frequent & (F.col("word") != 0)).groupBy("ending").count().collect():
        unlike[classes.ending[ending]] += n
    if END not in held:
        unlike[0] += 1
    return Model(total, types, counts, classes, _log_follow(between),
                 np.log10(between.sum(0) + ADDED * (unlike + 1))), words


def _scorer(model: Model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = np.log10(model.tokens + ADDED * (model.types + 1))
        logs = np.log10(np.append(model.counts, 0) + ADDED)
        for batch in small_batches(batches, "text"):
            words, begins, endings = tokens(batch.column(2))
            held = model.classes.words
            at, there = look_up(words, held) if len(held) else (np.zeros(len(words), int), words != words)
            label = model.classes.of(words, endings)
            seen = np.where(there, logs[at], 0.0)
            starts = begins[:-1]
            rare = np.flatnonzero(~there)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(np.diff(begins)), pa.array(np.add.reduceat(there, starts, dtype=np.int64)),
                pa.array(np.add.reduceat(seen - base, starts)),
                pa.array(np.add.reduceat(seen + model.follow[_before(label), label] - model.within[label], starts)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, begins).astype(np.int32)), pa.array(words[rare].view(np.int64))),
            ], ["row", "id", "n_tokens", "n_known", "base_score", "score", "rare"])
    return score


def score_texts(docs: DataFrame, learn_from, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, n_tokens, n_known, train_tokens,
    base_score, score``.

    The model learns from the rows where ``learn_from`` holds.  Tokens are the
    words between blanks, capital A to Z read as small, and the end of the
    text; a null text counts as empty and has the end only.  ``score`` is the
    model's log10 probability of the text, ``base_score`` that of single words
    with :data:`ADDED` added to every count, and ``n_known`` counts the tokens
    that occur in the training text.  Words are told apart by 64-bit hashes."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                        text_of(text_col).alias("text"))
    model, words = train(docs.where(learn_from).select(text_of(text_col).alias("text")))
    scored = saved(texts.mapInArrow(_scorer(model), "row long, id long, n_tokens long, n_known long, base_score double, "
                                                    "score double, rare array<long>"), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word") \
        .groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + ADDED) - F.log10(F.lit(ADDED))).alias("more"))
    unseen = F.size("rare") * F.log10(F.lit(ADDED))
    more = F.coalesce("more", F.lit(0.0)) + unseen
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a model of nine tenths of them."""
    apart = held_out("doc_id", 10)
    return score_texts(documents(spark, tables_dir), ~apart).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
