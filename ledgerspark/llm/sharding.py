"""Sharding with Maglev consistent hashing.

Follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Each shard
has its own preference order over the slots of a prime-sized lookup table, and shards claim their next
free slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a
shard reassigns little more than that shard's share of the rows.
"""

import hashlib
import math
from collections.abc import Collection, Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from ledgerspark.llm.columns import row_as_struct

DEFAULT_SLOTS = 65_537
# Caps the broadcast size while still allowing 100 slots per shard for 10,000 shards.
MAX_SLOTS = 2**20


def build_slot_lookup_table(
    shards: Collection[int], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard assigned to each slot. The result does not depend on the order of ``shards``."""
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError(
            "there must be between one shard and one per slot, all different"
        )
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _iter_slot_preferences(shard, slots)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, slots):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: Collection[int],
    keys: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add each row's ``slot``, a hash of its ``keys``, and the corresponding ``shard``, without a shuffle.

    Every row is preserved. Rows with equal keys, including null keys, go to the same shard. Only the key
    columns are read; existing ``slot`` and ``shard`` columns are replaced. Empty input gives empty output.
    """
    columns = {"slot": range(slots), "shard": build_slot_lookup_table(shards, slots)}
    lookup_df = df.sparkSession.createDataFrame(
        pa.table(columns), "slot int, shard int"
    )
    slot = pmod(xxhash64(*keys), lit(slots)).cast("int")
    sharded_df = df.select(row_as_struct(df, columns), slot.alias("slot")).join(
        broadcast(lookup_df), "slot"
    )
    return sharded_df.select("row.*", *columns)


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new ``path``, partitioned by shard, and read it back.

    The rebalance hint splits large shards across files, so a hot key does not overload a single task.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _iter_slot_preferences(shard: int, slots: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. ``slots`` is prime, so any step visits each slot once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:16]) % slots
    step = int.from_bytes(digest[16:]) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))
