"""Map-side word lookups against a lexicon of any size.

A shuffle join would have to move every text, and the texts are many times larger than their vocabulary. The lexicon
is distributed instead: a small one is serialized with the tasks, and a large one is sent as files, once per executor.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from cartcast import storage
from cartcast.session import release_finished_jobs

# A worker unpacks one shard at a time, using 10 bytes per word.
SHARD_WORDS = 2_000_000


@dataclass(frozen=True)
class Lexicon:
    """An in-memory lexicon. Each entry encodes the language where a word is most frequent and how dominant it is."""

    terms: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> "Lexicon":
        """Build a sorted in-memory lexicon from a table of ``term`` and ``entry``, using 10 bytes per word."""
        terms = entries["term"].to_numpy()
        order = np.argsort(terms, kind="stable")
        return cls(terms[order], entries["entry"].to_numpy()[order])

    def entries_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry for each word hash, or 0 if it is unknown."""
        return _lookup_entries(
            hashes, [(self.terms, self.entries)] if len(self.terms) else []
        )


@dataclass(frozen=True)
class ShardedLexicon:
    """A lexicon in sorted, memory-mapped shards that an executor's workers share and search without loading them."""

    shards: tuple[str, ...]

    @classmethod
    def of(cls, entries_df: DataFrame) -> "ShardedLexicon":
        """Write staged ``term`` and ``entry`` rows as sorted shards and distribute them to every executor."""
        partitioned_df = entries_df.repartitionByRange(
            max(1, math.ceil(entries_df.count() / SHARD_WORDS)), "term"
        )
        files = storage.stage_to_parquet(
            partitioned_df.sortWithinPartitions("term"), "lexicon-shards"
        ).inputFiles()
        # Release the shuffle files from building the shards to free disk space for the executors' copies.
        release_finished_jobs(entries_df.sparkSession)
        for path in files:
            entries_df.sparkSession.sparkContext.addFile(path)
        return cls(tuple(path.rpartition("/")[2] for path in files))

    def entries_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry for each word hash, or 0 if it is unknown. For use inside Spark tasks."""
        return _lookup_entries(hashes, _memory_map_shards(self.shards))


def _lookup_entries(
    hashes: np.ndarray, sorted_runs: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Binary search sorted (terms, entries) runs for each hash, returning 0 if absent. Runs must be non-empty."""
    order = np.argsort(hashes.view(np.int64))
    keys = hashes.view(np.int64)[order]
    result = np.zeros(len(hashes), np.uint64)
    for terms, entries in sorted_runs:
        key_range = slice(
            np.searchsorted(keys, terms[0]), np.searchsorted(keys, terms[-1], "right")
        )
        positions = np.searchsorted(terms, keys[key_range])
        result[order[key_range]] = np.where(
            terms[positions] == keys[key_range], entries[positions], 0
        )
    return result


@lru_cache(maxsize=4)
def _memory_map_shards(shards: tuple[str, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Memory-map the shards and return sorted (terms, entries) runs as zero-copy views."""
    tables = [
        pa.ipc.open_file(pa.memory_map(_unpack_shard(SparkFiles.get(name)))).read_all()
        for name in shards
    ]
    batches = [batch for table in tables for batch in table.to_batches() if len(batch)]
    return [(batch["term"].to_numpy(), batch["entry"].to_numpy()) for batch in batches]


def _unpack_shard(shard_path: str) -> str:
    """Convert a Parquet shard to an Arrow IPC file next to Spark's local copy and return its path.

    Concurrent workers write identical bytes to the same file and never truncate or replace it. A replaced file
    would stay on disk for as long as a worker has it mapped.
    """
    arrow_path = Path(f"{shard_path}.arrow")
    success_marker = Path(f"{shard_path}.finished")
    if not success_marker.exists():
        table = pq.ParquetFile(shard_path).read(use_threads=False)
        arrow_path.touch()
        with arrow_path.open("r+b") as sink, pa.ipc.new_file(
            sink, table.schema
        ) as writer:
            writer.write_table(table.combine_chunks())
        success_marker.touch()
    return str(arrow_path)
