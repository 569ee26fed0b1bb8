"""Score documents with a byte-level language model trained on the corpus itself.

Spark counts the distinct pieces in the texts, then the distinct byte-context pairs within them (see ``pieces``). Only
those are run through the mixer (see ``context_mixing``), and their costs are aggregated per document. This is
equivalent to running the trained model over every bit, at a fraction of the cost. Finally, each token's cost is
refined using the preceding word as context (see ``word_pairs``).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyweave.llm.blocks import Arrays, Blocks, BlockEntries, build_block_entries
from tallyweave.llm.context_mixing import compute_step_costs
from tallyweave.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, Corpus
from tallyweave.llm.parcels import PARCEL_SCHEMA, RecordBuckets, Records, unpack_records
from tallyweave.llm.pieces import Tokens, encode_texts, spell
from tallyweave.llm.staging import run_staged
from tallyweave.llm.word_pairs import compute_contexts, count_pairs, refine_token_costs
from tallyweave.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

TEXT_BLOCK_BYTES = 8 * 2**20
PIECE_BLOCK_BYTES = 2**19
# Each mixer shard processes the steps for this many bytes of pieces.
SHARD_BYTES = 2**19

SCORE_COLUMNS = (
    "n_tokens",
    "n_known",
    "train_tokens",
    "unigram_log10",
    "model_log10",
    "bits_per_byte",
)


def score_documents(docs: DataFrame, training: Column | None = None) -> DataFrame:
    """Train on the rows where ``training`` is true (all rows by default) and score every row's full ``text``.

    Tokens are words split on ASCII whitespace, with ASCII letters lowercased, plus one end-of-text token. Adds or
    replaces these columns on every row:

    - ``n_tokens``, ``n_known``: the text's token count and how many were seen in training;
    - ``train_tokens``: the total number of training tokens;
    - ``unigram_log10``: the text's log10 probability under a baseline unigram model with add-one smoothing;
    - ``model_log10``: its log10 probability under the context-mixing model, which also encodes unknown words;
    - ``bits_per_byte``: the model's total cost in bits divided by the number of encoded bytes.

    Null texts are treated as empty and have only the end-of-text token. A null ``training`` value is treated as false.
    With no training rows, each input bit costs one bit. Duplicate rows each count in training. Ids do not affect
    scores and may be null or duplicated.
    """
    corpus = Corpus(docs)
    scores = run_staged(corpus.spark, lambda: _score_texts(corpus.texts(training)))
    return corpus.attach(
        scores,
        lambda result: {name: result[name] for name in SCORE_COLUMNS},
        for_all=True,
    )


def _score_texts(texts: DataFrame) -> DataFrame:
    doc_blocks = Blocks(texts, "text", TEXT_BLOCK_BYTES, encode_texts)
    vocabulary = Observation()
    pairs, repeats = count_pairs(doc_blocks)
    piece_stats = materialize_with_cleanup(
        texts.sparkSession,
        lambda: _distribute_piece_stats(doc_blocks, repeats, vocabulary),
    )
    schema = f"{KEY_SCHEMA}, tokens double, known double, log_counts double, bytes double, bits double"
    doc_totals = doc_blocks.revisit([piece_stats, pairs], _sum_tokens, schema)

    train_doc_count = texts.agg(F.sum("weight")).first()[0] or 0
    train_tokens, vocabulary_size = (
        (vocabulary.get["words"] + train_doc_count, vocabulary.get["distinct"] + 1)
        if train_doc_count
        else (0, 0)
    )
    unigram_log10 = (
        F.col("log_counts")
        + math.log10(train_doc_count + 1)
        - F.col("tokens") * math.log10(train_tokens + vocabulary_size + 1)
    )
    return doc_totals.select(
        *KEY_COLUMNS,
        F.col("tokens").cast("long").alias("n_tokens"),
        (F.col("known").cast("long") + int(train_doc_count > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        unigram_log10.alias("unigram_log10"),
        (-F.col("bits") * math.log10(2)).alias("model_log10"),
        (F.col("bits") / F.col("bytes")).alias("bits_per_byte"),
    )


def _distribute_piece_stats(
    doc_blocks: Blocks, repeats: DataFrame, vocabulary: Observation
) -> DataFrame:
    """Return packed records for each block with its pieces' corpus-wide weights and a (cost, repeats) payload.

    Also collects training vocabulary metrics in the ``vocabulary`` observation.
    """
    block_buckets = doc_blocks.buckets
    piece_buckets = RecordBuckets(doc_blocks.buckets.count)

    def emit_pieces(block: int, arrays: Arrays) -> pa.Table:
        pieces, weights = Tokens(arrays).pieces()
        return piece_buckets.send(
            build_block_entries(block, weights, pieces), compute_contexts(pieces)
        )

    def lookup_piece_stats(packed_records: pa.Table, piece_stats: pa.Table) -> pa.Table:
        entries = BlockEntries(*unpack_records(packed_records))
        matched_stats = piece_stats.drop_columns("piece").take(
            pc.index_in(entries.payload, piece_stats["piece"])
        )
        payload = np.column_stack(
            [matched_stats["bits"].to_numpy(), matched_stats["repeats"].to_numpy()]
        ).view(np.uint64)
        return entries._replace(
            weight=matched_stats["weight"].to_numpy(), payload=payload
        ).sent_back(block_buckets)

    piece_records = materialize(doc_blocks.visit(emit_pieces, PARCEL_SCHEMA))
    word_weight = F.when(F.contains(F.col("piece"), F.lit(b" ")), 0).otherwise(
        F.col("weight")
    )
    piece_counts = piece_buckets.receive(
        piece_records, _count_pieces, "piece binary, weight long"
    ).observe(
        vocabulary,
        F.sum(word_weight).alias("words"),
        F.count_if(word_weight > 0).alias("distinct"),
    )
    piece_stats = (
        materialize_with_cleanup(
            piece_records.sparkSession, lambda: _compute_piece_costs(piece_counts)
        )
        .join(repeats.hint("shuffle_hash"), "context", "left")
        .withColumns(
            {
                "bucket": F.col("context") % piece_buckets.count,
                "repeats": F.zeroifnull("repeats").cast("float"),
            }
        )
        .drop("context")
    )
    return (
        piece_buckets.relayed(piece_records)
        .groupBy("address")
        .cogroup(piece_stats.groupBy("bucket"))
        .applyInArrow(lookup_piece_stats, PARCEL_SCHEMA)
    )


def _count_pieces(_bucket: int, records: Records) -> Iterator[pa.Table]:
    pieces = records.payload.dictionary_encode()
    weights = np.bincount(
        pieces.indices.to_numpy(), BlockEntries(*records).weight
    ).astype(np.int64)
    yield pa.table({"piece": pieces.dictionary, "weight": weights})


def _compute_piece_costs(piece_counts: DataFrame) -> DataFrame:
    """Return each piece with its ``weight``, its cost in ``bits`` and its ``context`` key."""
    pieces, metrics = materialize_with_metrics(
        piece_counts, trained=F.sum(F.when(F.col("weight") > 0, F.length("piece")))
    )
    # Adjacent pieces in sort order share most of their steps, which are deduplicated within each block.
    piece_blocks = Blocks(pieces.orderBy("piece"), "piece", PIECE_BLOCK_BYTES)
    step_costs = compute_step_costs(
        piece_blocks,
        spell,
        shards=max(1, math.ceil((metrics["trained"] or 0) / SHARD_BYTES)),
    )
    return piece_blocks.revisit(
        [step_costs], _sum_steps, "piece binary, weight long, bits float, context long"
    )


def _sum_steps(block: Arrays, steps: BlockEntries) -> pa.Table:
    rows, slots = spell(block["piece"])[1]
    bits = np.bincount(rows, steps.by_slot(steps.payload[:, 0].view(float))[slots])
    return pa.table(
        {
            **block,
            "bits": bits.astype(np.float32),
            "context": compute_contexts(block["piece"]),
        }
    )


def _sum_tokens(block: Arrays, pieces: BlockEntries, pairs: BlockEntries) -> pa.Table:
    """Sum token statistics per text, treating the end-of-text token as unseen in training."""
    tokens = Tokens(block)
    vocabulary_size = len(block["vocabulary"])
    costs, repeats = (
        pieces.by_slot(column.astype(float))
        for column in pieces.payload.view(np.float32).T
    )
    train_counts = np.append(pieces.by_slot(pieces.weight)[:vocabulary_size], 0)
    bits = (
        np.append(costs[:vocabulary_size], 0)[tokens.slots]
        + costs[vocabulary_size:][tokens.junctions()[1].slots]
    )
    bits = refine_token_costs(
        bits, tokens, train_counts[:vocabulary_size], repeats[:vocabulary_size], pairs
    )

    text_starts = np.flatnonzero(~tokens.follows_word)
    word_lengths = np.append(pc.binary_length(tokens.vocabulary).to_numpy(), 0)
    stats_by_slot = {
        "tokens": np.ones(vocabulary_size + 1),
        "known": train_counts > 0,
        "log_counts": np.log10(train_counts + 1),
        "bytes": word_lengths + 1,
    }
    totals = {
        name: np.add.reduceat(values.astype(float)[tokens.slots], text_starts)
        for name, values in stats_by_slot.items()
    }
    return pa.table(
        {
            **{name: block[name] for name in KEY_COLUMNS},
            **totals,
            "bits": np.add.reduceat(bits, text_starts),
        }
    )
