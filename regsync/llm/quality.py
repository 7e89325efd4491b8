"""Quality of texts by weak supervision: rules vote or abstain, and their accuracy is learned from their votes.

No single rule decides.  Each looks at one trait of a text and says good, bad or
nothing.  A text is good or has one kind of fault; for each rule there is a kind
that this rule reports.  Expectation-maximisation finds, without any labels, how
common each kind is and how the other rules vote on it.  A text's quality is the
probability that it is good given all votes.  A rule that objects to very many
texts has no say unless others object to the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsync.llm.words import CASED, TextBlock, WordHasher, Words, mix, runs_of, text_blocks
from regsync.session import materialise

#: Words of a stretch that counts as repeated if the text has it twice.
WINDOW = 8
#: What ``text_traits`` counts in each text.
TRAITS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
    "n_echoes", "n_capitals", "n_digits", "n_exclaims", "n_stops",
)


def _marked(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _DIGITS, _EXCLAIMS, _STOPS = map(_marked, ("#*$%&|<>", "0123456789", "!?", ".!?"))
_CAPITALS = _marked("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Bytes that begin a character.
_LEADS = np.arange(256) & 0xC0 != 0x80


def _distinct(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many different keys each owner has."""
    _, first = np.unique(keys ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
    return np.bincount(owner[first], minlength=n)


def _repeated_words(words: Words) -> np.ndarray:
    """Per document, the words inside any stretch of ``WINDOW`` words that it has twice or more."""
    grams, bounds = runs_of(words, WINDOW)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = grams ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = np.append(False, keys[order[1:]] == keys[order[:-1]])[: len(keys)]
    twice = order[same | np.append(same[1:], False)[: len(keys)]]
    first = twice + (words.bounds[:-1] - bounds[:-1])[owner[twice]]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    edges[first] += 1
    np.subtract.at(edges, first + WINDOW, 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return np.diff(covered[words.bounds])


def block_traits(hasher: WordHasher, block: TextBlock) -> dict[str, np.ndarray]:
    """All ``TRAITS`` of the texts of one block."""
    n, words = len(block), hasher.words(block)
    owner = words.owners()

    def count(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[block.bounds])

    # Lines end at a line break or with their text; those without a word don't count.
    breaks = np.flatnonzero(block.data == 10)
    begins = np.union1d(block.bounds[:-1], breaks + 1)
    begins = begins[begins < len(block.data)]
    ends = np.append(begins[1:], len(block.data))[: len(begins)]
    ends = ends - (block.data[ends - 1] == 10)
    filled = np.diff(np.searchsorted(words.starts, np.append(begins, len(block.data)))) > 0
    begins, ends = begins[filled], ends[filled]
    line_owner = np.searchsorted(block.bounds, begins, "right") - 1
    lines = hasher.span_hash(hasher.sums(block.data), begins, ends)
    n_lines = np.bincount(line_owner, minlength=n)
    echo = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1]))[: len(owner)]
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": count((CASED[block.data] != 0) & _LEADS[block.data]),
        "n_symbols": count(_SYMBOLS[block.data]),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _distinct(lines, line_owner, n),
        "n_repeat_words": _repeated_words(words),
        "n_distinct_words": _distinct(words.hashes, owner, n),
        "n_echoes": np.bincount(owner, echo, n).astype(np.int64),
        "n_capitals": count(_CAPITALS[block.data]),
        "n_digits": count(_DIGITS[block.data]),
        "n_exclaims": count(_EXCLAIMS[block.data]),
        "n_stops": count(_STOPS[block.data]),
    }


def text_traits(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``TRAITS`` of each row of ``docs`` (``doc_id``, ``text``), one row for each.

    Words are what stands between ASCII white space.  ``n_dup_lines`` are lines
    that equal an earlier one, ``n_repeat_words`` words in stretches that the
    text has twice, and ``n_echoes`` words that equal the one before.  NULL and
    empty texts count nothing.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(CASED)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                traits = block_traits(hasher, block)
                ids = batch.column("doc_id").slice(block.first, len(block))
                yield pa.record_batch([ids, *(pa.array(traits[t], pa.int64()) for t in TRAITS)], ["doc_id", *TRAITS])

    columns = ", ".join(f"{t} long" for t in TRAITS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {columns}")


@dataclass(frozen=True)
class Rule:
    """Votes good or bad where the condition over ``TRAITS`` holds, and abstains elsewhere."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """1 for good, -1 for bad, 0 for neither."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0).cast("tinyint").alias(self.name)


RULES = (
    Rule("word_length", "word_chars between 4 * n_words and 6 * n_words", "word_chars not between 3 * n_words and 10 * n_words"),
    Rule("symbols", "100 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_lines > 2 and n_dup_lines = 0", "10 * n_dup_lines > 3 * n_lines"),
    Rule("repeated_words", "n_words >= 50 and 20 * n_repeat_words <= n_words", "5 * n_repeat_words > n_words"),
    Rule("vocabulary", "2 * n_distinct_words >= n_words", "n_words < 5000 and 4 * n_distinct_words < n_words"),
    Rule("echoes", "50 * n_echoes <= n_words", "20 * n_echoes > n_words"),
    Rule("capitals", "10 * n_capitals <= word_chars", "10 * n_capitals > 3 * word_chars"),
    Rule("exclamations", "20 * n_exclaims <= n_words", "5 * n_exclaims > n_words"),
    Rule("sentences", "n_stops between n_words / 50 and n_words / 4", "n_words >= 50 and n_stops not between n_words / 200 and n_words / 2"),
    Rule("digits", "20 * n_digits <= word_chars", "5 * n_digits > word_chars"),
)

#: Chances of a bad, no and a good vote: made-up votes on good texts, and how a rule votes on its own kind of fault.
_GOOD_TEXTS, _OWN_FAULT = (1.0, 20.0, 79.0), (0.9, 0.05, 0.05)


@dataclass(frozen=True)
class VoteModel:
    """Chances of each rule's votes on good texts (first) and on texts with the fault of each rule."""

    rules: tuple[Rule, ...]
    #: Share of each class among all texts.
    shares: np.ndarray
    #: By class, rule and vote (bad, none, good).
    chances: np.ndarray
    #: Share of each rule's votes that are right.
    accuracies: dict[str, float]

    def probability(self) -> Column:
        """Probability that a text with the given votes is good."""
        faults = F.lit(0.0)
        for share, chances in zip(self.shares[1:], self.chances[1:], strict=True):
            odds = F.lit(float(np.log(share / self.shares[0])))
            for rule, (bad, none, good) in zip(self.rules, np.log(chances / self.chances[0]).tolist(), strict=True):
                vote = F.col(rule.name)
                odds = odds + F.when(vote < 0, bad).when(vote > 0, good).otherwise(none)
            faults = faults + F.exp(odds)
        return 1 / (1 + faults)


def fit_votes(votes: DataFrame, rules: Sequence[Rule] = RULES, rounds: int = 300, common: float = 0.4) -> VoteModel:
    """Learn from the unlabelled ``votes`` of all texts how far to trust each rule.

    Only the number of texts with each combination of votes leaves the cluster:
    at most 3 for each rule, multiplied.  The first guess is the strict filter,
    by which any bad vote makes a text bad, but without the rules that object to
    a share of ``common`` or more of all texts.
    """
    names, k = [r.name for r in rules], len(rules)
    found = votes.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).toPandas()
    n, cast = found.n.to_numpy(float), np.eye(3)[found[names].to_numpy(int) + 1]
    bad = cast[:, :, 0]
    heard = bad * (n @ bad < common * max(n.sum(), 1))
    objections = heard.sum(axis=1, keepdims=True)
    faults = np.where(objections > 0, 0.9 * heard / np.maximum(objections, 1), 0.1 / k)
    belief = np.hstack([np.where(objections > 0, 0.1, 0.9), faults])
    own = np.arange(k)
    for _ in range(rounds):
        weights = belief * n[:, None]
        shares = (weights.sum(0) + 1) / (n.sum() + k + 1)
        chances = np.einsum("pc,prv->crv", weights, cast) + 0.5
        chances[0] += _GOOD_TEXTS
        chances /= chances.sum(axis=2, keepdims=True)
        chances[own + 1, own] = _OWN_FAULT
        odds = np.log(shares) + np.einsum("prv,crv->pc", cast, np.log(chances))
        before, belief = belief, np.exp(odds - odds.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
        if np.abs(belief - before).max(initial=0) < 1e-6:
            break
    good = n * belief[:, 0]
    right = good @ cast[:, :, 2] + (n - good) @ bad
    accuracies = (right / np.maximum(n @ (bad + cast[:, :, 2]), 1e-9)).tolist()
    return VoteModel(tuple(rules), shares, chances, dict(zip(names, accuracies, strict=True)))


def text_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id``, all ``TRAITS``, one vote per rule and ``quality`` (0 to 1) for each row of ``docs``.

    The model is learned from the votes on ``docs`` itself.  NULL and empty
    texts get the votes that their zero counts give.  Repeated rows and rows
    without an id are judged each by itself.  Other columns are ignored.
    """
    votes = materialise(text_traits(docs).select("doc_id", *TRAITS, *(r.vote() for r in rules)))
    return votes.withColumn("quality", fit_votes(votes, rules).probability())
