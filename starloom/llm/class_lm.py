"""A class-based bigram language model, trained on a whole corpus, for scoring documents.

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Both factors
use additive smoothing, adding 0.5 to every count.

Word counts are exact, and the vocabulary remains a distributed table. Classes are assigned by
exchange clustering in two stages. First, the most frequent (core) words are clustered together
with pools of all other words, hashed by spelling, which gives a fixed-size bigram matrix. Then each
remaining frequent word is reassigned in a distributed pass, based on its own context counts; words
seen fewer than ten times keep their pool's class. At most `frequent_words` words are broadcast.
The counts and classes of all other words are looked up with a join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from math import log10
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import tasks
from starloom.llm.arrays import (
    rebatch,
    mix64,
    sizes_to_offsets,
    make_structured_array,
    run_offsets,
)
from starloom.llm.tasks import Columns
from starloom.llm.texts import WHITE_SPACE, Texts, Words, list_array
from starloom.llm.word_classes import (
    find_best_classes,
    count_class_bigrams,
    exchange_clustering,
)
from starloom.operators.joins import no_broadcast, lookup
from starloom.session import materialize, materialize_result

END = ""
SMOOTHING = 0.5

_LEAST_FREQUENT = 10
_LONGEST_FREQUENT = 48
_BYTES_AT_ONCE = 4 * 2**20
_CELLS_AT_ONCE = 2**21
_STRIPE_CELLS = 2**18
_CELL = np.dtype([("row", "u4"), ("column", "u2"), ("count", "i8")])
_CLASS_BITS = 10
_NEIGHBOURS = "word string, own int, sides binary, counts array<long>"
_MOVES = "word string, own int, word_class int, changes array<long>"


@dataclass(frozen=True)
class _Lexicon:
    """Lookup table of `END`, frequent words by descending count, then pools for all other words."""

    words: pa.Array
    counts: np.ndarray
    pools: int
    classes: np.ndarray

    def entries(self, tokens: Texts) -> np.ndarray:
        """Return each token's lexicon index, or its pool's index if it is not in the lexicon."""
        word_indices = pc.index_in(tokens.to_arrow(), self.words)
        entries = word_indices.fill_null(-1).to_numpy().astype(np.int64)
        rare = np.flatnonzero(entries < 0)
        start = tokens.offsets[rare]
        end = tokens.offsets[rare + 1]
        first_and_last_two = np.column_stack(
            [start, np.maximum(end - 2, start), end - 1]
        )
        spelling_key = tokens.data[first_and_last_two] @ np.array([1, 2**8, 2**16])
        entries[rare] = len(self.words) + mix64(spelling_key) % self.pools
        return entries


@dataclass(frozen=True)
class ClassModel:
    """A trained model. `vocabulary` lists each `word` with its `count` and `word_class`.

    Words missing from `lexicon` are looked up in `vocabulary`, because they may have been
    reassigned from their pool's class.
    """

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    log_transitions: np.ndarray
    log_class_sizes: np.ndarray
    lexicon: Broadcast


def train_class_model(
    docs: DataFrame,
    classes: int = 64,
    core_words: int = 1024,
    frequent_words: int = 2**21,
) -> ClassModel:
    """Train a model on the full `text` of every row, including duplicates. Nulls count as empty.

    One of the `classes` is reserved for the end token. The first clustering stage uses `core_words`
    words and half as many pools. Every word seen at least ten times is classified by its context.
    Those with a relative frequency of at least 1 / `frequent_words` are broadcast, which affects
    only performance.
    """
    if not 2 <= classes <= 1024 or not 2 <= core_words <= 8192:
        raise ValueError("use from 2 to 1,024 classes and from 2 to 8,192 core words")
    broadcast = tasks.configure_arrow_workers(docs.sparkSession).sparkContext.broadcast
    texts = docs.select("text")
    partial_counts = tasks.map_batches(texts, _count_words, "word string, count long")
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    words, counts = _select_frequent_words(vocabulary, frequent_words)

    n_core = min(core_words, len(words))
    pools = core_words // 2
    core = _Lexicon(
        pa.concat_arrays([words[:n_core]]),
        counts[:n_core],
        pools,
        np.arange(n_core + pools),
    )
    bigrams = _count_class_transitions(texts, broadcast(core), n_core + pools)
    core_classes = exchange_clustering(bigrams, classes)
    initial_classes = np.append(
        core_classes[core.entries(Texts.of(words))], core_classes[n_core:]
    )
    lexicon = _Lexicon(words, counts, pools, initial_classes)
    class_bigrams = count_class_bigrams(bigrams, core_classes, classes)
    initial_lexicon = broadcast(lexicon)
    final_lexicon = broadcast(
        _exchange_non_core_words(texts, initial_lexicon, n_core, class_bigrams)
    )
    moves = _exchange_out_of_lexicon_words(
        texts, vocabulary, initial_lexicon, final_lexicon, class_bigrams
    )

    transitions = _count_class_transitions(texts, final_lexicon, classes) + SMOOTHING
    vocabulary = tasks.with_computed_columns(
        vocabulary,
        partial(_assign_word_classes, final_lexicon),
        ["word"],
        "word_class int",
    )
    if moves is not None:
        deltas = _compute_transition_deltas(texts, final_lexicon, moves, classes)
        for cell, delta in deltas.groupBy("step").agg(F.sum("change")).collect():
            transitions.flat[cell] += delta
        reassigned = no_broadcast(moves.selectExpr("word", "word_class AS best"))
        vocabulary = vocabulary.join(reassigned, "word", "left").select(
            "word", "count", F.coalesce("best", "word_class").alias("word_class")
        )
    token_counts, distinct_counts = np.zeros((2, classes), np.int64)
    class_stats = vocabulary.groupBy("word_class").agg(F.sum("count"), F.count("*"))
    for class_id, *sizes in class_stats.collect():
        token_counts[class_id], distinct_counts[class_id] = sizes
    return ClassModel(
        vocabulary=vocabulary,
        tokens=int(token_counts.sum()),
        distinct_tokens=int(distinct_counts.sum()),
        log_transitions=np.log10(transitions / transitions.sum(axis=1, keepdims=True)),
        log_class_sizes=np.log10(token_counts + SMOOTHING * (distinct_counts + 1)),
        lexicon=final_lexicon,
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each row's full `text` and replace that column with the scores.

    The new columns are `n_tokens`; `n_known`, the number of tokens seen in training; `score`, the
    log10 probability of the text; `perplexity`, per token; and `base_score`, the log10 probability
    under a unigram model, as a baseline for the effect of word order. A null text is scored as just
    the end token. Rows are scored independently, regardless of their other columns.
    """
    passthrough_names = [name for name in docs.columns if name.lower() != "text"]
    rows = docs.select(
        F.struct(*(docs[f"`{name}`"] for name in passthrough_names), F.lit(0)).alias(
            "own"
        ),
        "text",
    )
    log_steps = model.log_transitions - model.log_class_sizes
    score_batch = partial(_score_texts, model.lexicon, log_steps)
    schema = (
        "n_tokens long, n_known long, by_counts double, by_classes double, "
        "rare array<struct<word string, context long>>"
    )
    log_tokens = log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))

    def build() -> DataFrame:
        scanned = tasks.with_computed_columns(
            rows, score_batch, ["text"], schema, _BYTES_AT_ONCE
        ).drop("text")
        scanned = materialize(
            scanned.withColumn("row", F.monotonically_increasing_id())
        )
        # Rare words were scored as unknown; correct the scores of those found in the vocabulary.
        rare_words = scanned.select("row", F.inline("rare"))
        corrections = tasks.map_groups(
            lookup(rare_words, no_broadcast(model.vocabulary), "word", "inner").drop(
                "word"
            ),
            ["row"],
            ["context"],
            partial(_rare_word_corrections, log_steps),
            "row long, more_known long, more double, gain double",
        )
        scored = scanned.drop("rare").join(corrections, "row", "left")
        return scored.fillna(0, ["more_known", "more", "gain"])

    count_score = F.col("by_counts") + F.col("more")
    model_score = count_score + F.col("by_classes") + F.col("gain")
    scores = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_known") + F.col("more_known"),
        "base_score": count_score - F.col("n_tokens") * log_tokens,
        "score": model_score,
        "perplexity": F.pow(10, -model_score / F.col("n_tokens")),
    }
    passthrough = {
        name: F.col("own")[name]
        for name in passthrough_names
        if name.lower() not in scores
    }
    result = materialize_result(docs.sparkSession, build)
    return result.select(
        *(value.alias(name) for name, value in (passthrough | scores).items())
    )


def _tokenize(column: pa.Array) -> tuple[Texts, np.ndarray]:
    """Return the tokens of a text column, including end tokens, and each text's token offset."""
    words = Words.of(Texts.of(column), WHITE_SPACE)
    byte_offsets = words.spellings.offsets
    text_ends = words.offsets[1:]
    tokens = Texts(
        words.spellings.data,
        np.insert(byte_offsets, text_ends, byte_offsets[text_ends]),
    )
    return tokens, sizes_to_offsets(words.counts + 1)


def _iter_token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Texts]:
    for batch in batches:
        for row_slice in tasks.iter_slices(batch["text"], _BYTES_AT_ONCE):
            yield _tokenize(batch["text"][row_slice])[0]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for tokens in _iter_token_batches(batches):
        word_counts = tokens.to_arrow().value_counts()
        yield {
            "word": word_counts.field("values"),
            "count": word_counts.field("counts"),
        }


def _select_frequent_words(
    vocabulary: DataFrame, max_words: int
) -> tuple[pa.Array, np.ndarray]:
    """Return `END` and the short words with relative frequency >= 1 / `max_words`, with counts.

    The frequency threshold limits the result to at most `max_words` words.
    """
    end_count = F.when(F.col("word") == END, F.col("count"))
    n_tokens, n_texts = vocabulary.agg(F.sum("count"), F.sum(end_count)).first()
    frequent = vocabulary.filter(
        (F.col("count") >= max(_LEAST_FREQUENT, (n_tokens or 0) / max_words))
        & F.octet_length("word").between(1, _LONGEST_FREQUENT)
    )
    table = frequent.toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    words = pa.concat_arrays([pa.array([END]), *table["word"].cast(pa.string()).chunks])
    return words.cast(pa.large_binary()), np.append(
        n_texts or 0, table["count"].to_numpy()
    )


def _count_class_transitions(
    texts: DataFrame, lexicon: Broadcast, classes: int
) -> np.ndarray:
    """Count class bigrams over the corpus, treating each text as preceded by an end token."""

    def transition_cells(tokens: Texts) -> np.ndarray:
        class_ids = lexicon.value.classes[lexicon.value.entries(tokens)]
        return np.roll(class_ids, 1) * classes + class_ids

    def to_dense_rows(rows: np.ndarray, counts: np.ndarray) -> Columns:
        return {
            "row": rows,
            "counts": list_array(np.arange(len(rows) + 1) * classes, counts.ravel()),
        }

    schema = "row int, counts array<long>"
    totals = _aggregate_count_matrix(
        texts, transition_cells, (classes, classes), to_dense_rows, schema
    ).toArrow()
    matrix = np.zeros((classes, classes))
    flat_counts = pc.list_flatten(totals["counts"]).to_numpy()
    matrix[totals["row"].to_numpy()] = flat_counts.reshape(-1, classes)
    return matrix


def _exchange_non_core_words(
    texts: DataFrame, shared: Broadcast, n_core: int, table: np.ndarray
) -> _Lexicon:
    """Reassign each non-core lexicon word to the class that best fits its context counts."""
    classes = len(table)

    def context_cells(tokens: Texts) -> np.ndarray:
        entries = shared.value.entries(tokens)
        class_ids = shared.value.classes[entries]
        positions = np.flatnonzero(
            (entries >= n_core) & (entries < len(shared.value.words))
        )
        row_start = entries[positions] * 2 * classes
        return np.append(
            row_start + class_ids[positions + 1],
            row_start + classes + class_ids[positions - 1],
        )

    def select_classes(rows: np.ndarray, counts: np.ndarray) -> Columns:
        return {"word": rows, "best": find_best_classes(table, *np.hsplit(counts, 2))}

    shape = len(shared.value.words), 2 * classes
    moves = _aggregate_count_matrix(
        texts, context_cells, shape, select_classes, "word int, best int"
    ).toArrow()
    assignments = shared.value.classes.copy()
    assignments[moves["word"].to_numpy()] = moves["best"].to_numpy()
    return replace(shared.value, classes=assignments)


def _exchange_out_of_lexicon_words(
    texts: DataFrame,
    vocabulary: DataFrame,
    initial_lexicon: Broadcast,
    shared: Broadcast,
    table: np.ndarray,
) -> DataFrame | None:
    """Reassign frequent words that are not in the lexicon, or return None if there are none.

    Each `_MOVES` row holds either a word reassigned from its pool's class (`own`), or the summed
    transition count deltas (`changes`) of many such moves. Each delta assumes that the adjacent
    words keep their classes.
    """
    out_of_lexicon = F.octet_length("word") > _LONGEST_FREQUENT
    lexicon_counts = shared.value.counts[1:]
    out_of_lexicon |= (
        F.col("count") < int(lexicon_counts[-1]) if len(lexicon_counts) else F.lit(True)
    )
    candidates = vocabulary.filter(
        out_of_lexicon & (F.col("count") >= _LEAST_FREQUENT) & (F.col("word") != END)
    ).select("word")
    if candidates.isEmpty():
        return None
    classes = len(table)

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _iter_token_batches(batches):
            entries = shared.value.entries(tokens)
            positions = np.flatnonzero(entries >= len(shared.value.words))
            adjacent_classes = [
                lexicon.value.classes[entries[positions + shift]]
                for lexicon in (initial_lexicon, shared)
                for shift in (1, -1)
            ]
            context_ids = (
                np.column_stack(adjacent_classes) + classes * np.arange(4)
            ).ravel()
            words = tokens.to_arrow().take(positions)
            pool_classes = shared.value.classes[entries[positions]]
            yield _aggregate_contexts_by_word(
                words,
                pool_classes,
                np.arange(len(context_ids)) // 4,
                context_ids,
                None,
                classes,
            )

    def build() -> DataFrame:
        contexts = tasks.map_batches(texts, count_contexts, _NEIGHBOURS).repartition(
            "word"
        )
        return tasks.map_batches(
            contexts.sortWithinPartitions("word"),
            partial(_compute_class_moves, table),
            _MOVES,
        )

    return materialize_result(texts.sparkSession, build, narrow=True)


def _aggregate_contexts_by_word(
    words: pa.Array,
    own: np.ndarray,
    rows: np.ndarray,
    sides: np.ndarray,
    counts: np.ndarray | None,
    classes: int,
) -> pa.RecordBatch:
    """Sum context counts into one `_NEIGHBOURS` row per distinct word.

    `sides` holds context ids, and `rows` the index in `words` that each belongs to. The ids form
    four ranges of size `classes`: the next and previous token's class while non-core lexicon words
    still have their pool's class, and the same two after those words are reassigned.
    """
    encoded = words.dictionary_encode()
    width = 4 * classes
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    cells, inverse = np.unique(word_ids[rows] * width + sides, return_inverse=True)
    offsets = run_offsets(cells // width)
    context_ids = (cells % width).astype(_context_dtype(classes))
    pool_classes = np.zeros(len(encoded.dictionary), np.int32)
    pool_classes[word_ids] = own
    return pa.record_batch(
        {
            "word": encoded.dictionary,
            "own": pool_classes,
            "sides": Texts(
                context_ids.view(np.uint8), offsets * context_ids.itemsize
            ).to_arrow(),
            "counts": list_array(
                offsets, np.bincount(inverse, counts).astype(np.int64)
            ),
        }
    )


def _context_dtype(classes: int) -> np.dtype:
    return np.min_scalar_type(4 * classes - 1)


def _unpack_context_counts(
    words: pa.RecordBatch, classes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten `_NEIGHBOURS` rows into parallel arrays of row index, context id and count."""
    context_ids = Texts.of(words["sides"]).data.view(_context_dtype(classes))
    counts = words["counts"]
    return (
        pc.list_parent_indices(counts).to_numpy(),
        context_ids,
        counts.flatten().to_numpy(),
    )


def _merge_sorted_word_rows(
    batches: Iterator[pa.RecordBatch], classes: int
) -> Iterator[pa.RecordBatch]:
    """Merge a sorted stream of `_NEIGHBOURS` rows by word, even when a word spans many batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        merged = _aggregate_contexts_by_word(
            rows["word"],
            rows["own"].to_numpy(),
            *_unpack_context_counts(rows, classes),
            classes,
        )
        pending = [merged.take([len(merged) - 1]).cast(batch.schema)]
        if len(merged) > 1:
            yield merged.slice(0, len(merged) - 1)
    yield from pending


def _compute_class_moves(
    table: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Compute `_MOVES` rows from `_NEIGHBOURS` rows sorted by word."""
    classes = len(table)
    deltas = np.zeros((classes, classes), np.int64)
    chunk_size = _CELLS_AT_ONCE // (4 * classes)
    for words in _merge_sorted_word_rows(batches, classes):
        rows, _, counts = _unpack_context_counts(words, classes)
        frequent = words.filter(np.bincount(rows, counts) >= 4 * _LEAST_FREQUENT)
        for start in range(0, len(frequent), chunk_size):
            chunk = frequent.slice(start, chunk_size)
            rows, context_ids, counts = _unpack_context_counts(chunk, classes)
            context_counts = np.zeros((len(chunk), 4 * classes), np.int64)
            context_counts[rows, context_ids] = counts
            *initial_counts, next_counts, prev_counts = np.hsplit(context_counts, 4)
            pool_classes = chunk["own"].to_numpy()
            best_classes = find_best_classes(table, *initial_counts)
            for word_class, sign in ((pool_classes, -1), (best_classes, 1)):
                np.add.at(deltas, word_class, sign * next_counts)
                np.add.at(deltas.T, word_class, sign * prev_counts)
            reassigned = np.flatnonzero(best_classes != pool_classes)
            yield {
                "word": chunk["word"].take(reassigned),
                "own": pool_classes[reassigned],
                "word_class": best_classes[reassigned],
                "changes": pa.nulls(len(reassigned)),
            }
    yield dict.fromkeys(("word", "own", "word_class"), [None]) | {
        "changes": [deltas.ravel()]
    }


def _compute_transition_deltas(
    texts: DataFrame, shared: Broadcast, moves: DataFrame, classes: int
) -> DataFrame:
    """Return the transition count deltas from `moves`, as a flat index `step` and a `change`.

    Only adjacent pairs of out-of-lexicon words need a lookup, in case both were reassigned.
    """

    def find_rare_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tokens in _iter_token_batches(batches):
            is_rare = shared.value.entries(tokens) >= len(shared.value.words)
            words = tokens.to_arrow()
            positions = np.flatnonzero(is_rare[:-1] & is_rare[1:])
            yield {"previous": words.take(positions), "word": words.take(positions + 1)}

    def sum_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        deltas = np.zeros((classes, classes), np.int64)
        for batch in batches:
            joint_moves = (column.to_numpy() for column in batch.drop_null().columns)
            for cell, sign in _joint_move_corrections(*joint_moves):
                np.add.at(deltas, cell, sign)
        yield {"changes": [deltas.ravel()]}

    reassigned = no_broadcast(moves.select("word", "own", "word_class"))
    pairs = tasks.map_batches(texts, find_rare_bigrams, "previous string, word string")
    pairs = lookup(
        pairs, reassigned.toDF("previous", "before", "before_now"), "previous"
    )
    pairs = lookup(pairs, reassigned, "word").select(
        "before", "before_now", "own", "word_class"
    )
    corrections = tasks.map_batches(pairs, sum_corrections, "changes array<long>")
    deltas = corrections.union(moves.select("changes"))
    return deltas.select(F.posexplode("changes").alias("step", "change"))


def _joint_move_corrections(
    first_old: np.ndarray,
    first_new: np.ndarray,
    second_old: np.ndarray,
    second_new: np.ndarray,
) -> list[tuple[tuple[np.ndarray, np.ndarray], int]]:
    """Return (transition, sign) corrections for adjacent words that were both reassigned.

    These are needed because each move was counted as if the other word kept its class.
    """
    return [
        ((first_new, second_new), 1),
        ((first_old, second_old), 1),
        ((first_new, second_old), -1),
        ((first_old, second_new), -1),
    ]


def _aggregate_count_matrix(
    texts: DataFrame,
    extract_cells: Callable[[Texts], np.ndarray],
    shape: tuple[int, int],
    finalize: Callable[[np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Build a count matrix over the corpus and pass each stripe's non-zero rows to `finalize`.

    Tasks pre-aggregate their cells before the shuffle. Each stripe's packets are then summed in a
    streaming, two-stage aggregation, salted so that even a small matrix uses all executors.
    """
    height, width = shape
    n_stripes = height * width // _STRIPE_CELLS + 1
    n_partitions = tasks.get_shuffle_partitions(texts.sparkSession)

    def pack_cells(row: np.ndarray, column: np.ndarray, count: np.ndarray) -> Columns:
        records = make_structured_array(
            _CELL, len(row), row=row, column=column, count=count
        )
        return tasks.pack_records(records, row << 32, n_stripes)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for cells in rebatch(
            map(extract_cells, _iter_token_batches(batches)), _CELLS_AT_ONCE
        ):
            cells.sort()
            runs = run_offsets(cells)
            yield pack_cells(*np.divmod(cells[runs[:-1]], width), np.diff(runs))

    def sum_stripes(
        emit: Callable, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        packets = (row for batch in batches for row in batch.to_pylist())
        for stripe, rows in groupby(packets, itemgetter("bucket")):
            counts = np.zeros((height // n_stripes + 1, width), np.int64)
            for records in (np.frombuffer(row["packet"], _CELL) for row in rows):
                counts[records["row"] // n_stripes, records["column"]] += records[
                    "count"
                ]
            nonzero_rows = np.flatnonzero(counts.any(axis=1))
            yield emit(nonzero_rows * n_stripes + stripe, counts[nonzero_rows])

    def repack(rows: np.ndarray, counts: np.ndarray) -> Columns:
        row_index, column = counts.nonzero()
        return pack_cells(rows[row_index], column, counts[row_index, column])

    salt = F.crc32("packet") % (n_partitions // n_stripes + 1)
    salted = tasks.map_batches(texts, pre_aggregate, tasks.PACKETS).repartition(
        n_partitions, "bucket", salt
    )
    partial_sums = tasks.map_batches(
        salted.sortWithinPartitions("bucket"),
        partial(sum_stripes, repack),
        tasks.PACKETS,
    )
    sums_by_stripe = partial_sums.repartition("bucket").sortWithinPartitions("bucket")
    return tasks.map_batches(sums_by_stripe, partial(sum_stripes, finalize), schema)


def _assign_word_classes(lexicon: Broadcast, words: pa.Array) -> Columns:
    return {"word_class": lexicon.value.classes[lexicon.value.entries(Texts.of(words))]}


def _score_texts(shared: Broadcast, log_steps: np.ndarray, column: pa.Array) -> Columns:
    """Return each text's token counts, word-count and class score terms, and rare words."""
    lexicon = shared.value
    tokens, offsets = _tokenize(column)
    entries = lexicon.entries(tokens)
    counts = np.append(lexicon.counts, np.zeros(lexicon.pools, np.int64))[entries]
    class_ids = lexicon.classes[entries]
    is_rare = entries >= len(lexicon.words)
    positions = np.flatnonzero(is_rare)
    rare_words = {
        "word": tokens.to_arrow().take(positions),
        "context": _encode_contexts(class_ids, positions, offsets),
    }
    sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
    return {
        "n_tokens": np.diff(offsets),
        "n_known": sum_per_text((counts > 0).astype(np.int64)),
        "by_counts": sum_per_text(np.log10(counts + SMOOTHING)),
        "by_classes": sum_per_text(log_steps[np.roll(class_ids, 1), class_ids]),
        "rare": list_array(
            sizes_to_offsets(is_rare)[offsets],
            pa.record_batch(rare_words).to_struct_array(),
        ),
    }


def _encode_contexts(
    class_ids: np.ndarray, at: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Bit-pack each token's position in its text with the previous, current and next class."""
    contexts = at - offsets[np.searchsorted(offsets, at, "right") - 1]
    for shift in (-1, 0, 1):
        contexts = contexts << _CLASS_BITS | class_ids[at + shift]
    return contexts


def _rare_word_corrections(
    log_steps: np.ndarray, found: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Compute per-text score corrections from the actual `count` and `word_class` of rare words.

    Each text's rare words must be sorted by position.
    """
    row, context, count, new_class = (
        found[name].to_numpy() for name in ("row", "context", "count", "word_class")
    )
    prev_class, old_class, next_class = (
        (context >> _CLASS_BITS * shift) % 2**_CLASS_BITS for shift in (2, 1, 0)
    )
    gain = log_steps[prev_class, new_class] - log_steps[prev_class, old_class]
    gain += log_steps[new_class, next_class] - log_steps[old_class, next_class]
    adjacent = np.flatnonzero(
        (np.diff(context >> 3 * _CLASS_BITS) == 1) & (np.diff(row) == 0)
    )
    for cell, sign in _joint_move_corrections(
        old_class[adjacent],
        new_class[adjacent],
        old_class[adjacent + 1],
        new_class[adjacent + 1],
    ):
        gain[adjacent] += sign * log_steps[cell]
    yield {
        "row": row[offsets[:-1]],
        "more_known": np.diff(offsets),
        "more": np.add.reduceat(np.log10(count / SMOOTHING + 1), offsets[:-1]),
        "gain": np.add.reduceat(gain, offsets[:-1]),
    }
