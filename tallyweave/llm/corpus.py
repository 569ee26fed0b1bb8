"""Document table wrapper that lets operators process texts in blocks and join their results back."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.arrays import split_by_weight
from tallyweave.llm.words import text_or_empty

KEY_COLUMNS = ["doc_id", "edition"]
KEY_SCHEMA = "doc_id long, edition long"

# A task holds this much text at a time, or a single text if that is larger.
BLOCK_BYTES = 2 * 2**20

# Size of the broadcast bitmap that lets most documents without results skip the shuffle.
BITMAP_BITS = 2**27


class Corpus:
    """Documents with an integer ``doc_id`` and a ``text``. They are read several times, so materialize them first.

    Results are keyed by ``doc_id`` and ``edition``. The edition distinguishes texts with a duplicate or null id.
    When all ids are unique it is the constant 0, which costs nothing to compute or shuffle.
    """

    def __init__(self, docs: DataFrame):
        self.docs, self.spark = docs, docs.sparkSession
        size = F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
        num_rows, num_ids, self.n_bytes = docs.agg(
            F.count("*"), F.count_distinct("doc_id"), size + F.count("*")
        ).first()
        self._has_unique_ids = num_rows == num_ids

    def blocks(self) -> int:
        """Return the number of blocks needed to hold the texts."""
        return max(1, math.ceil(self.n_bytes / BLOCK_BYTES))

    def texts(self, condition: Column | None = None) -> DataFrame:
        """Return one row per key with a non-null ``text`` and a ``weight`` counting its rows matching ``condition``."""
        weight = (
            F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
        )
        rows = self.docs.select(
            *self._key(),
            text_or_empty("text").alias("text"),
            weight.cast("long").alias("weight"),
        )
        return (
            rows
            if self._has_unique_ids
            else rows.groupBy(*KEY_COLUMNS, "text").agg(F.sum("weight").alias("weight"))
        )

    def numbered_texts(self) -> DataFrame:
        """Return the texts with a non-null id, which can therefore be ordered."""
        return self.texts().filter(F.isnotnull("doc_id")).drop("weight")

    def texts_for(self, results: DataFrame) -> DataFrame:
        """Add the document ``text`` to results that cover a minority of the documents."""
        joined, name = self._joined(results, for_all=False)
        return self.without_repeats(
            joined.filter(F.isnotnull(name)).select(
                f"{name}.*", text_or_empty("text").alias("text")
            )
        )

    def attach(
        self,
        results: DataFrame,
        build_columns: Callable[[Column], dict[str, Column]],
        *,
        for_all: bool = False,
    ) -> DataFrame:
        """Left-join results to the documents and add columns built from the result struct, which is null if unmatched.

        The new columns replace any with the same name. Set ``for_all`` if every document has a result.
        """
        joined, name = self._joined(results, for_all)
        return joined.withColumns(build_columns(F.col(name))).drop(name)

    def without(self, keys: DataFrame) -> DataFrame:
        """Return the document rows whose key is not in ``keys`` (an anti join)."""
        joined, name = self._joined(keys.select(*KEY_COLUMNS), for_all=False)
        return joined.filter(F.isnull(name)).drop(name)

    def without_repeats(self, rows: DataFrame) -> DataFrame:
        """Deduplicate a subset of the documents by id and text."""
        return rows if self._has_unique_ids else rows.dropDuplicates(["doc_id", "text"])

    def _joined(self, results: DataFrame, for_all: bool) -> tuple[DataFrame, str]:
        """Left-join the results as one struct column, with a name that cannot collide with the document columns.

        Results grow with the corpus, so only a bitmap of their hashed ids is broadcast. Documents whose bit is
        unset have no results and skip the shuffle. The rest are joined on the exact key.
        """
        name = f"findings_{uuid.uuid4().hex}"
        struct_col, (doc_id, edition) = F.col(name), self._key()
        join_condition = doc_id.eqNullSafe(struct_col["doc_id"]) & (
            edition == struct_col["edition"]
        )
        lookup = results.select(F.struct("*").alias(name)).hint("shuffle_hash")
        if for_all:
            return self.docs.join(lookup, join_condition, "left"), name

        position = F.pmod(F.xxhash64(doc_id), F.lit(BITMAP_BITS))
        word = F.shiftright(position, 6)
        bit = (position % 64).cast("int")
        bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        bitmap = (
            results.groupBy(word.alias("word"))
            .agg(bits.alias("bits"))
            .select(F.struct("*").alias(name))
        )
        with_bitmap = self.docs.join(
            F.broadcast(bitmap), word == struct_col["word"], "left"
        )
        is_set = F.bit_get(struct_col["bits"], bit).eqNullSafe(1)
        unmatched = with_bitmap.filter(~is_set).withColumn(name, F.lit(None))
        return (
            with_bitmap.filter(is_set)
            .drop(name)
            .join(lookup, join_condition, "left")
            .union(unmatched),
            name,
        )

    def _key(self) -> tuple[Column, Column]:
        text = text_or_empty("text")
        edition = F.when(F.isnull("doc_id"), F.xxhash64(text)).otherwise(F.hash(text))
        edition = F.lit(0) if self._has_unique_ids else edition
        return F.col("doc_id").cast("long").alias("doc_id"), edition.cast("long").alias(
            "edition"
        )


def map_blocks(
    texts: DataFrame, func: Callable[[pa.Table], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each partition, in blocks of about BLOCK_BYTES of ``text``."""
    block_bytes = BLOCK_BYTES

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in split_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), block_bytes
            ):
                for table in func(pa.Table.from_batches([batch[rows]])):
                    yield from table.to_batches()

    return texts.mapInArrow(map_partition, schema)
