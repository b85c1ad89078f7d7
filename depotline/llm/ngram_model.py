"""Language-model scores of documents from n-grams counted over the whole corpus.

The probability of a word is a mix of its share after the word before it and its
share in all training text:

    p(w | v) = BIGRAM_SHARE * c(v, w) / c(v) + (1 - BIGRAM_SHARE) * c(w) / (N + n1)

Unknown words together have the share n1 / (N + n1), with n1 the number of words
seen once. Before the first word stands the end of a text. For each preceding word
the probabilities add up to one.

Everything stays spread over the cluster. Text goes as blocks of word hashes to the
shard of the predicted word, and a Spark join brings each shard the totals c(v) of
the words that come before its own. A shard holds the trie of its words: sorted
words, for each a pointer to where its contexts begin, and the contexts. All three
levels only grow, so they are kept in Elias-Fano form, with smoothed probabilities
in 16 bits. A context is sought only between two pointers of its word. The few words that fill
much of the text are dealt by word and context instead, and every shard knows
their counts, so none gets all of a common word. A shard answers for all
documents at once, and only sums per document come back. No model is ever put
together in one place, so it may grow with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.llm.elias_fano import SortedIntegers
from depotline.llm.stored import stored
from depotline.llm.words import SpanHasher, lower_ascii, mix, text_blocks, word_spans
from depotline.sources.tables import read_table

BIGRAM_SHARE = 0.2
BASE_PRIOR = 0.1
#: Steps per power of ten in which logarithms of probabilities are kept.
STEPS = 4096
_TEXT_END = np.uint64(0x5EED)
#: A word with more than this share of what a shard gets on average is spread over all shards.
_COMMON = 0.25
#: Training tokens that a shard gets at most, on average.
SHARD_TOKENS = 2_500_000
#: Blocks of text that go into one message to each shard. Longer messages repeat fewer words.
MESSAGE_BLOCKS = 4


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from training: one in ten, by the CRC-32 of its id as text."""
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 10 == 0


def block_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, hash of the token before, and row of every token of a block; each row ends with an end token, which also counts as before it."""
    data = lower_ascii(data)
    starts, ends, firsts = word_spans(data, offsets)
    n_rows = len(offsets) - 1
    rows = np.repeat(np.arange(n_rows), np.diff(firsts) + 1)
    tokens = np.full(len(starts) + n_rows, _TEXT_END, np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[firsts[1:] + np.arange(n_rows)] = False
    tokens[is_word] = SpanHasher(data)(starts, ends)
    return tokens, np.concatenate([tokens[-1:], tokens[:-1]]), rows


def _narrow(values: np.ndarray) -> bytes:
    """Small whole numbers as bytes, all as wide as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _numbers(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``_narrow`` wrote."""
    return np.frombuffer(data, f"u{len(data) // n}" if n else np.uint8)


def message_tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, row after the last, and the tokens, contexts and rows (from 0) of several blocks together."""
    start, found = 0, []
    for first, last, data, offsets in text_blocks(texts):
        tokens, contexts, rows = block_tokens(data, offsets)
        found.append((tokens, contexts, (rows + (first - start)).astype(np.uint32)))
        if len(found) == MESSAGE_BLOCKS or last == len(texts):
            yield start, last, *(np.concatenate(x) for x in zip(*found))
            start, found = last, []


class Trie:
    """Words of one shard, the contexts that each followed, and their smoothed probabilities."""

    def __init__(self, tokens: np.ndarray, contexts: np.ndarray, context_totals: np.ndarray, n: int, once: int, common: dict[int, int]):
        """``contexts`` are places in ``context_totals``; ``common``: counts of the words that are spread over all shards."""
        self.n_contexts = np.uint64(len(context_totals))
        spread = np.array(sorted(common), np.uint64)
        words, which, self.counts = np.unique(np.concatenate([tokens, spread]), return_inverse=True, return_counts=True)
        self.counts[np.searchsorted(words, spread)] = [common[int(w)] for w in spread]
        pairs, seen = np.unique(which[: len(tokens)].astype(np.uint64) * self.n_contexts + contexts, return_counts=True)
        owner, context = np.divmod(pairs, self.n_contexts)
        self.words = SortedIntegers(words)
        self.pointers = SortedIntegers(np.searchsorted(owner, np.arange(len(words) + 1, dtype=np.uint64)).astype(np.uint64))
        self.contexts = SortedIntegers(pairs)  # those of each word are raised above those of the word before
        share = self.counts / (n + once)
        after = BIGRAM_SHARE * seen / context_totals[context.astype(np.int64)]
        self.alone = np.round(-STEPS * np.log10(share)).astype(np.uint16)
        self.after = np.round(-STEPS * np.log10(after + (1 - BIGRAM_SHARE) * share[owner.astype(np.int64)])).astype(np.uint16)

    def look_up(self, words: np.ndarray, uses: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training count (0 if unknown), log10 share of the word, and log10 probability after its context or nan, of each token.

        Tokens are given as different words, the number of uses of each, and the context of each use.
        """
        word = self.words.find(words)
        known = word >= 0
        counts, alone = np.zeros(len(words)), np.zeros(len(words))
        counts[known], alone[known] = self.counts[word[known]], self.alone[word[known]] / -STEPS
        first, last = np.zeros((2, len(words)), np.int64)
        first[known], last[known] = self.pointers[word[known]], self.pointers[word[known] + 1]
        raised = np.where(known, word, 0).astype(np.uint64) * self.n_contexts
        place = self.contexts.find(np.repeat(raised, uses) + contexts, (np.repeat(first, uses), np.repeat(last, uses)))
        after = np.where(place >= 0, self.after[place] / -STEPS if len(self.after) else np.nan, np.nan)
        return np.repeat(counts, uses), np.repeat(alone, uses), after


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): hash of each training token and its number of uses."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            training = pa.array([not held_out(i) for i in batch.column(0).to_pylist()], pa.bool_())
            found = [np.zeros(0, np.uint64)]
            for _, _, data, offsets in text_blocks(batch.column(1).filter(training)):
                found.append(block_tokens(data, offsets)[0])
            words, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("doc_id", "text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def corpus_counts(counts: DataFrame, shards: int | None) -> tuple[int, int, int, int, dict[int, int]]:
    """Number of shards, of training tokens, of different ones, of those seen once, and the common words with their counts.

    Unless ``shards`` is given, there are as many as shuffle partitions, or more if a shard would get too many tokens.
    """
    n, words, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1)).first()
    shards = shards or max(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n // SHARD_TOKENS))
    top = counts.where(F.col("n") > _COMMON * n / shards).collect()  # at most shards / _COMMON words
    return shards, n, words, once, {r["word"] % (1 << 64): r["n"] for r in top}


def score_documents(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of each row of ``docs``.

    base_score is the log10 probability under single words with a constant added
    to their counts, score that under the model. A null or empty text is its end
    token alone. Repeated rows count and are scored as often as they come.
    """
    word_totals = stored(word_counts(docs))
    shards, n, words, once, common = corpus_counts(word_totals, shards)
    spread = np.array(sorted(common), np.uint64)
    once = max(once, 1)
    unknown = np.log10(once / (n + once))
    base_all = np.log10(n + BASE_PRIOR * (words + 1))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each few blocks of text as one message to each shard, tokens sorted by word; one of them carries the ids and lengths of the documents."""
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, last, tokens, contexts, rows in message_tokens(batch.column(1)):
                training = np.packbits([not held_out(i) for i in ids[first:last]]).tobytes()
                lengths = np.bincount(rows, minlength=last - first)
                dealt = np.where(np.isin(tokens, spread), mix(tokens + mix(contexts)), tokens)
                shard = (dealt >> np.uint64(20)) % np.uint64(shards)
                order = np.lexsort((tokens, shard))
                tokens, contexts, rows, cuts = tokens[order], contexts[order], rows[order], np.searchsorted(shard[order], np.arange(shards + 1))
                sent = []
                for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    about = s == number % shards
                    if a < b or about:
                        own, uses = np.unique(tokens[a:b], return_counts=True)
                        before, places = np.unique(contexts[a:b], return_inverse=True)
                        parts = (own.tobytes(), _narrow(uses), before.tobytes(), _narrow(places), _narrow(rows[a:b]))
                        sent.append((s, number, *parts, training, *((ids[first:last], lengths.tolist()) if about else (None, None))))
                    if len(sent) == 16 or s == shards - 1 and sent:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*sent), (pa.int32(), pa.int64(), *[pa.binary()] * 6, *[pa.list_(pa.int64())] * 2))], names=names)
                        sent = []
                number += 1

    names = ["shard", "block", "words", "uses", "before", "contexts", "rows", "training", "ids", "lengths"]
    message = "shard int, block bigint, words binary, uses binary, before binary, contexts binary, rows binary, training binary, ids array<bigint>, lengths array<bigint>"

    def preceding(table: pa.Table) -> pa.Table:
        """The different words that come before the words of a shard."""
        found = np.unique(np.concatenate([np.frombuffer(b, np.int64) for b in table["before"].to_pylist()]))
        return pa.table({"shard": pa.array(np.full(len(found), table["shard"][0].as_py()), pa.int32()), "word": found})

    def answer(table: pa.Table, known: pa.Table) -> pa.Table:
        """Build the trie of a shard from the training tokens of all its messages, then score every message.

        ``known`` has the totals of the preceding words; those it lacks are in no training text.
        """
        preceded = known["word"].to_numpy().view(np.uint64)
        order = np.argsort(preceded)
        preceded, totals = np.append(preceded[order], np.uint64(0)), np.append(known["n"].to_numpy()[order], 0)
        blocks = []
        for m in table.select(names[2:7]).to_pylist():
            words_of, before = np.frombuffer(m["words"], np.uint64), np.frombuffer(m["before"], np.uint64)
            uses = _numbers(m["uses"], len(words_of))
            n_uses = int(uses.sum(dtype=np.int64))
            places = np.searchsorted(preceded[:-1], before).astype(np.uint32)
            places[preceded[places] != before] = len(totals) - 1
            blocks.append((words_of, uses, places[_numbers(m["contexts"], n_uses)], _numbers(m["rows"], n_uses)))
        learn = [np.unpackbits(np.frombuffer(t, np.uint8))[rows].astype(bool) for t, (*_, rows) in zip(table["training"].to_pylist(), blocks)]
        tokens = np.concatenate([np.repeat(own, uses)[k] for (own, uses, *_), k in zip(blocks, learn)])
        trie = Trie(tokens, np.concatenate([b[2][k] for b, k in zip(blocks, learn)]), totals, n, once, common)
        sums = []
        for own, uses, contexts, rows in blocks:
            counts, alone, after = trie.look_up(own, uses, contexts)
            less = np.where(totals[contexts] > 0, np.log10(1 - BIGRAM_SHARE), 0.0)
            log = np.where(np.isnan(after), np.where(counts > 0, alone, unknown) + less, after)
            some = np.unique(rows)
            at = np.searchsorted(some, rows)
            total = lambda x: np.bincount(at, x, len(some))
            sums.append((_narrow(some), total(np.log10(counts + BASE_PRIOR)).tobytes(), total(log).astype(np.float32).tobytes(), _narrow(total(counts > 0))))
        columns = [table["block"], *(pa.array(c, pa.binary()) for c in zip(*sums)), table["ids"], table["lengths"]]
        return pa.table(columns, names=["block", "rows", "base", "score", "known", "ids", "lengths"])

    def gather(table: pa.Table) -> pa.Table:
        """Add up the answers of all shards for the documents of one block."""
        ids, tokens = (next(x for x in table[c].to_pylist() if x is not None) for c in ("ids", "lengths"))
        tokens = np.array(tokens)
        base, score, known = np.zeros((3, len(ids)))
        for m in table.select(["rows", "base", "score", "known"]).to_pylist():
            some = np.frombuffer(m["base"])
            rows = _numbers(m["rows"], len(some))
            base[rows] += some
            score[rows] += np.frombuffer(m["score"], np.float32)
            known[rows] += _numbers(m["known"], len(some))
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()), "held_out": [held_out(i) for i in ids], "n_tokens": tokens,
            "n_known": known.astype(np.int64), "train_tokens": np.full(len(ids), n), "base_score": base - tokens * base_all, "score": score})

    sent = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(send, message)
    needed = sent.groupBy("shard").applyInArrow(preceding, "shard int, word bigint")
    totals = needed.join(word_totals, "word").select("shard", "word", "n")
    answers = sent.groupBy("shard").cogroup(totals.groupBy("shard")).applyInArrow(
        answer, "block bigint, rows binary, base binary, score binary, known binary, ids array<bigint>, lengths array<bigint>")
    return answers.groupBy("block").applyInArrow(
        gather, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every text of the ``documents`` table by a model of nine tenths of them."""
    return score_documents(read_table(spark, source_dir, "documents"))
