"""Log-structured tables that store each streaming micro-batch incrementally."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from monthcast.sinks.versioned import VersionedTable

# Number of layers in one tier that are compacted into a single layer of the next tier.
FAN_IN = 16


class _Layer(NamedTuple):
    """Layer metadata encoded in a partition name: first batch ID, key range and row kind."""

    first_batch: int
    lowest: int
    highest: int
    kind: str

    @classmethod
    def named(cls, name: str) -> "_Layer":
        *numeric_parts, kind = name.split("_")
        return cls(*map(int, numeric_parts), kind)


class LayeredTable(VersionedTable):
    """A versioned table that stores each batch as a *layer* and periodically compacts the layers.

    ``merge`` must reduce any consecutive layers to a single equivalent layer. Compaction is tiered, so both the
    layer count and write amplification grow logarithmically with the number of batches. ``kind`` is a label that
    routes rows to separate partitions. A suffix after a hyphen subdivides a kind.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        kind: Column | None = None,
    ):
        super().__init__(spark, path)
        self._merge = merge
        self._kind = lit("all") if kind is None else kind

    def holds(self, batch_id: int) -> bool:
        return self.version().rank >= batch_id

    def append(
        self, df: DataFrame, batch_id: int, key_range: tuple[int, int] = (0, 0)
    ) -> None:
        """Append a batch unless it is already committed. ``layers`` uses ``key_range`` for partition pruning."""
        if self.holds(batch_id):
            return
        n_batches = 1
        while (batch_id + 1) % (n_batches * FAN_IN) == 0:
            n_batches *= FAN_IN
        first_batch = batch_id + 1 - n_batches
        to_compact = {
            name: layer
            for name, layer in self._layers().items()
            if layer.first_batch >= first_batch
        }
        if to_compact:
            df = self._merge(df.union(self.read(to_compact, schema=df.schema)))
        bounds = [
            *key_range,
            *(
                bound
                for layer in to_compact.values()
                for bound in (layer.lowest, layer.highest)
            ),
        ]
        staged = self.stage(
            df, concat(lit(f"{first_batch}_{min(bounds)}_{max(bounds)}_"), self._kind)
        )
        self.publish(staged, staged.partitions | to_compact.keys(), batch_id)

    def layers(
        self, kind: str | None = None, overlapping: tuple[int, int] | None = None
    ) -> list[str]:
        """Return partition names, optionally filtered by kind and by overlap with a key range."""
        return [
            name
            for name, layer in self._layers().items()
            if kind in (None, layer.kind, layer.kind.partition("-")[0])
            and (
                overlapping is None
                or (layer.lowest <= overlapping[1] and layer.highest >= overlapping[0])
            )
        ]

    def merged(self) -> DataFrame:
        return self._merge(self.read())

    def _layers(self) -> dict[str, _Layer]:
        return {name: _Layer.named(name) for name in self.version().entries}
